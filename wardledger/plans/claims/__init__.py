"""Claim lifecycle and procedure bundle analytics."""

from wardledger.plans.claims.jobs import (
    claim_first_pass_rate,
    claim_resubmission_chains,
    denial_recovery,
    frequent_procedure_sets,
    latest_claim_state,
)

__all__ = [
    "claim_first_pass_rate",
    "claim_resubmission_chains",
    "denial_recovery",
    "frequent_procedure_sets",
    "latest_claim_state",
]
