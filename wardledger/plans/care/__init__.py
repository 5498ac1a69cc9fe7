"""Hospital utilization analytics."""

from wardledger.plans.care.jobs import (
    care_episodes,
    patient_cohorts,
    provider_referral_rank,
    readmissions,
    visit_revenue_cycle,
)

__all__ = [
    "care_episodes",
    "patient_cohorts",
    "provider_referral_rank",
    "readmissions",
    "visit_revenue_cycle",
]
