"""Patient history as a Type 2 slowly changing dimension (SCD2)."""

from wardledger.plans.history.jobs import (
    audit_patient_history,
    backfill_patient_history,
    compact_patient_history,
    detect_patient_changes,
    first_patient_load,
    merge_patient_history,
    patient_attribute_changes,
    patients_as_of,
    repair_patient_history,
    transactions_at_patient_version,
)

__all__ = [
    "audit_patient_history",
    "backfill_patient_history",
    "compact_patient_history",
    "detect_patient_changes",
    "first_patient_load",
    "merge_patient_history",
    "patient_attribute_changes",
    "patients_as_of",
    "repair_patient_history",
    "transactions_at_patient_version",
]
