"""Incremental loads that apply changes to existing tables."""

from wardledger.plans.incremental.jobs import (
    extend_dimension_keys,
    reload_service_days,
    resolve_late_patients,
    restate_monthly_revenue,
    update_warehouse,
    upsert_transactions,
)

__all__ = [
    "extend_dimension_keys",
    "reload_service_days",
    "resolve_late_patients",
    "restate_monthly_revenue",
    "update_warehouse",
    "upsert_transactions",
]
