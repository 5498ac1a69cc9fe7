"""Entity resolution for patient records."""

from wardledger.plans.identity.jobs import (
    golden_patient_records,
    learned_patient_matching,
    master_patient_index,
    similar_patient_pairs,
)

__all__ = [
    "golden_patient_records",
    "learned_patient_matching",
    "master_patient_index",
    "similar_patient_pairs",
]
