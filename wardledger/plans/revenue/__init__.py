"""Revenue cycle reports."""

from wardledger.plans.revenue.jobs import (
    approx_amount_quantiles,
    approx_distinct_patients,
    approx_heavy_accounts,
    collection_triangle,
    credit_balances,
    daily_receivables,
    hospital_price_comparison,
    patient_ledger,
    payment_lag_percentiles,
    payor_payment_status,
    provider_scorecard,
    receivables_aging,
    revenue_by_age_and_gender,
    revenue_rollup,
    spend_deciles,
    top_procedures_by_department,
)

__all__ = [
    "approx_amount_quantiles",
    "approx_distinct_patients",
    "approx_heavy_accounts",
    "collection_triangle",
    "credit_balances",
    "daily_receivables",
    "hospital_price_comparison",
    "patient_ledger",
    "payment_lag_percentiles",
    "payor_payment_status",
    "provider_scorecard",
    "receivables_aging",
    "revenue_by_age_and_gender",
    "revenue_rollup",
    "spend_deciles",
    "top_procedures_by_department",
]
