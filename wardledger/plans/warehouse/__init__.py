"""Star schema jobs: warehouse loads, single-table loads and referential integrity checks."""

from wardledger.plans.warehouse.jobs import (
    build_warehouse,
    check_referential_integrity,
    dim_patients_snapshot,
    fact_claims,
    fact_transactions,
    load_dim_date,
    load_dim_procedures,
    load_dim_providers,
    load_fact_claims,
    load_fact_transactions,
    refresh_warehouse,
    resume_warehouse_load,
)

__all__ = [
    "build_warehouse",
    "check_referential_integrity",
    "dim_patients_snapshot",
    "fact_claims",
    "fact_transactions",
    "load_dim_date",
    "load_dim_procedures",
    "load_dim_providers",
    "load_fact_claims",
    "load_fact_transactions",
    "refresh_warehouse",
    "resume_warehouse_load",
]
