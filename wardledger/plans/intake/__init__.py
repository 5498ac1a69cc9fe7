"""Ingestion, standardization and cleaning of hospital source data."""

from wardledger.plans.intake.jobs import (
    claims_file_report,
    claims_heading_drift,
    clean_patients,
    clean_transactions,
    dedup_claim_rows,
    dedup_patients_keep_first,
    extract_transactions_range,
    read_claims_folder,
    standardize_procedure_lookup,
    type_claims_for_load,
    validate_business_rules,
    validate_emails,
    write_partitioned_clustered,
)

__all__ = [
    "claims_file_report",
    "claims_heading_drift",
    "clean_patients",
    "clean_transactions",
    "dedup_claim_rows",
    "dedup_patients_keep_first",
    "extract_transactions_range",
    "read_claims_folder",
    "standardize_procedure_lookup",
    "type_claims_for_load",
    "validate_business_rules",
    "validate_emails",
    "write_partitioned_clustered",
]
