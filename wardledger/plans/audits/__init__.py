"""Source data audits and anomaly detection for charges and providers."""

from wardledger.plans.audits.jobs import (
    audit_sample,
    charge_outliers,
    duplicate_charges,
    encounter_billing_gaps,
    patient_field_quality,
    profile_transaction_columns,
    provider_billing_anomalies,
    reconcile_claims,
    reconcile_warehouse,
    row_count_audit,
)

__all__ = [
    "audit_sample",
    "charge_outliers",
    "duplicate_charges",
    "encounter_billing_gaps",
    "patient_field_quality",
    "profile_transaction_columns",
    "provider_billing_anomalies",
    "reconcile_claims",
    "reconcile_warehouse",
    "row_count_audit",
]
