"""Incremental maintenance of transactions and their summaries from the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from wardledger import schemas
from wardledger.functions.money import to_cents, total
from wardledger.operators.joins import union_by_name
from wardledger.operators.upsert import upsert_rows, select_newer_updates
from wardledger.scratch import materialize
from wardledger.sources.keyed_tables import KeyedTable

TRANSACTION_KEY = ("source", "transaction_id")
# Full extract rows have a null update id, so an update with the same modified date takes precedence.
RECENCY_COLUMNS = ("modified_date", "update_id")

_MONTH_KEY = ("source", "month")
_MEASURES = ("rows", "billed_cents", "paid_cents")


def prepare_baseline(transactions: DataFrame) -> DataFrame:
    """Prepare a full extract as a merge target, with a null `update_id` and `outcome` set to `kept`."""
    return transactions.select("source", *schemas.TRANSACTIONS.names).withColumns(
        {"update_id": lit(None).cast("long"), "outcome": lit("kept")}
    )


def get_changed_transactions(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update for each transaction that is missing or outdated in the baseline."""
    return select_newer_updates(baseline, updates, TRANSACTION_KEY, RECENCY_COLUMNS)


def get_current_transactions(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current state of the source systems by upserting the updates into the baseline."""
    return upsert_rows(
        baseline, get_changed_transactions(baseline, updates), TRANSACTION_KEY
    )


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert only updates newer than the stored rows. The merge is idempotent and order-independent."""
    stored = table.read()
    table.put(get_changed_transactions(stored, updates).select(*stored.columns))


def _build_monthly_entries(transactions: DataFrame, sign: int = 1) -> DataFrame:
    values = (lit(1).cast("long"), to_cents("amount"), to_cents("paid_amount"))
    return transactions.select(
        "source",
        trunc("service_date", "month").alias("month"),
        *[(value * sign).alias(name) for name, value in zip(_MEASURES, values)],
    )


def _sum_monthly_entries(*entries: DataFrame) -> DataFrame:
    totals = (
        union_by_name(entries)
        .groupBy(*_MONTH_KEY)
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )
    return totals.where(col("rows") > 0)


def build_monthly_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate `rows`, `billed_cents` and `paid_cents` by hospital and service month."""
    return _sum_monthly_entries(_build_monthly_entries(transactions))


def restate_monthly_summary(
    summary: DataFrame, baseline: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply the updates to the baseline's summary from `build_monthly_summary`.

    Only deltas are applied: each changed transaction's latest update is added and the superseded row is subtracted.
    """
    projected_updates = updates.select(
        *TRANSACTION_KEY, *RECENCY_COLUMNS, "service_date", "amount", "paid_amount"
    )
    changes = materialize(get_changed_transactions(baseline, projected_updates))
    superseded = baseline.join(changes, list(TRANSACTION_KEY), "left_semi")
    return _sum_monthly_entries(
        summary, _build_monthly_entries(changes), _build_monthly_entries(superseded, -1)
    )


def compare_monthly_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two monthly summaries into `old_` and `new_` columns, using 0 where a month is missing on one side."""
    prefixed_summaries = [
        summary.withColumnsRenamed({name: f"{prefix}_{name}" for name in _MEASURES})
        for prefix, summary in (("old", old), ("new", new))
    ]
    columns = [f"{prefix}_{name}" for name in _MEASURES for prefix in ("old", "new")]
    return (
        union_by_name(prefixed_summaries)
        .groupBy(*_MONTH_KEY)
        .agg(*[total(name).alias(name) for name in columns])
    )
