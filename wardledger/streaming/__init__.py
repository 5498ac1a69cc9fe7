"""Structured Streaming jobs.

Each `start_...` function consumes live streams and keeps warehouse tables up to date. Each `stream_...` job
replays an extract directory through one of those functions.
"""

from wardledger.streaming.jobs import (
    stream_claim_matching,
    stream_claims_folder,
    stream_daily_revenue,
    stream_fact_transactions,
    stream_patient_history,
    stream_rule_monitor,
    stream_transaction_state,
)

__all__ = [
    "stream_claim_matching",
    "stream_claims_folder",
    "stream_daily_revenue",
    "stream_fact_transactions",
    "stream_patient_history",
    "stream_rule_monitor",
    "stream_transaction_state",
]
