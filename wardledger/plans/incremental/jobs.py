"""Incremental load jobs that read from an extract directory."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardledger.functions.money import sum_billed_cents, sum_paid_cents
from wardledger.operators.joins import union_by_name
from wardledger.operators.star import TRANSACTION_FACT_COLUMNS
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.incremental import dimensions, facts, transactions
from wardledger.plans.warehouse.load import load_warehouse, get_extract_sources
from wardledger.plans.warehouse.model import Warehouse
from wardledger.session import run_in_parallel
from wardledger.sources.extracts import read_extract, read_patients, read_transactions
from wardledger.sources.keyed_tables import KeyedTable
from wardledger.sources.tables import TableLayout


def _read_baseline_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    baseline = transactions.prepare_baseline(read_transactions(spark, data_dir))
    return baseline, read_extract(spark, data_dir, "transaction_updates")


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Apply the update feed to the stored star schema between full loads, and return `fact_transactions`.

    Existing keys are preserved, only changed rows are written, and stale updates never overwrite stored rows. An
    empty warehouse gets a full load first.
    """
    warehouse = Warehouse(spark, location)
    table = warehouse.table("fact_transactions")
    if not table.exists():
        load_warehouse(
            spark, get_extract_sources(spark, data_dir), warehouse.location, as_of
        )
    updates, procedure_lookup = (
        read_extract(spark, data_dir, name)
        for name in ("transaction_updates", "procedure_lookup")
    )
    facts.apply_updates(warehouse, updates, procedure_lookup)
    return table.read().select(*TRANSACTION_FACT_COLUMNS)


def upsert_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the update feed into the `transactions` table, which is initialized from the full extract.

    `update_id` and `outcome` (`kept`, `updated` or `inserted`) record each row's lineage.
    """
    baseline, updates = _read_baseline_and_updates(spark, data_dir)
    table = KeyedTable(
        Warehouse(spark, location).table("transactions"), transactions.TRANSACTION_KEY
    )
    if not table.exists():
        table.put(baseline)
    transactions.merge_updates(table, updates)
    value_columns = ("patient_id", "service_date", "paid_date", "amount", "paid_amount")
    return table.read().select(
        *transactions.TRANSACTION_KEY,
        *value_columns,
        *transactions.RECENCY_COLUMNS,
        "outcome",
    )


def reload_service_days(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Overwrite a range of service date partitions in `transactions_by_day` and return totals for every stored day.

    Partitions outside the range are not rewritten, even if their source rows have changed or moved to another date.
    """
    baseline, updates = _read_baseline_and_updates(spark, data_dir)
    table = Warehouse(spark, location).table(
        "transactions_by_day", TableLayout(partition_by="service_date")
    )
    if not table.exists():
        table.replace(baseline)
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    stored = table.replace_days(
        transactions.get_current_transactions(baseline, updates), days
    ).read()
    return stored.groupBy("source", "service_date").agg(
        count("*").alias("n_rows"), sum_billed_cents(), sum_paid_cents()
    )


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write `monthly_revenue` from the full extract, restate it with the update feed and return old and new totals."""
    baseline, updates = _read_baseline_and_updates(spark, data_dir)
    table = Warehouse(spark, location).table("monthly_revenue")
    old = table.replace(transactions.build_monthly_summary(baseline)).read()
    new = table.replace(
        transactions.restate_monthly_summary(old, baseline, updates)
    ).read()
    return transactions.compare_monthly_summaries(old, new)


def extend_dimension_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append surrogate keys for the feed's new providers, procedures and dates, preserving existing keys.

    The `provider_keys`, `procedure_keys` and `date_keys` tables are initialized from the full extract.
    """
    warehouse = Warehouse(spark, location)
    baseline_keys, update_keys = map(
        dimensions.natural_keys, _read_baseline_and_updates(spark, data_dir)
    )

    def extend_dimension(dimension: str) -> DataFrame:
        table = warehouse.table(f"{dimension}_keys")
        if not table.exists():
            dimensions.register_members(table, baseline_keys[dimension])
        members = dimensions.register_members(table, update_keys[dimension]).read()
        return members.select(lit(dimension).alias("dimension"), "*")

    return union_by_name(
        run_in_parallel(
            spark,
            *[partial(extend_dimension, dimension) for dimension in baseline_keys],
        )
    )


def resolve_late_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify billed patients missing from both hospitals' patient tables as historical, late-arriving or unknown."""
    return dimensions.find_unregistered_patients(
        read_transactions(spark, data_dir),
        read_patients(spark, data_dir),
        read_extract(spark, data_dir, "patient_history"),
        read_extract(spark, data_dir, "patient_updates"),
    )
