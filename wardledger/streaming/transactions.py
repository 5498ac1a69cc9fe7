"""Streaming queries over charges and transaction updates.

Billing records can arrive months late and must still be included, so these queries set no watermark.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, datediff, when, window
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.money import sum_billed_cents, sum_paid_cents
from wardledger.operators import star
from wardledger.operators.cleaning import add_payment_status
from wardledger.operators.dedup import keep_last
from wardledger.operators.quality import violates_any_rule, get_business_rules
from wardledger.plans.incremental.transactions import RECENCY_COLUMNS, TRANSACTION_KEY
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize
from wardledger.session import run_in_parallel
from wardledger.sources.keyed_tables import KeyedTable
from wardledger.streaming.sinks import start_foreach_batch

LATE_AFTER_DAYS = 7
REVENUE_KEY = ("source", "dept_id", "service_date")
ROUTES = {
    "fact": "fact_transaction_updates",
    "quarantine": "quarantined_transaction_updates",
}


def transaction_states(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `start_transaction_states`."""
    return KeyedTable(warehouse.table("transaction_states"), TRANSACTION_KEY)


def start_transaction_states(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each transaction's latest state into `transaction_states`; stale updates never overwrite it."""
    columns = (*TRANSACTION_KEY, "update_id", "modified_date", "amount", "paid_amount")
    deduplicated = updates.select(*columns).dropDuplicates(["update_id"])
    latest_updates = keep_last(
        deduplicated, TRANSACTION_KEY, RECENCY_COLUMNS, n_updates=count("*")
    )
    states = add_payment_status(latest_updates).select(
        *columns, "payment_status", "n_updates"
    )
    checkpoint = warehouse.checkpoint("transaction_states")
    return start_foreach_batch(
        states, checkpoint, transaction_states(warehouse).put, every, "update"
    )


def start_transaction_routing(
    updates: DataFrame,
    patient_keys: DataFrame,
    descriptions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate updates, enrich them with patient and procedure data, and route them to the fact or quarantine table.

    Rows that violate a business rule are quarantined with all their columns so they can be fixed and resubmitted.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE in stateful streams, so salt the joins to handle skewed patient keys and procedure codes.
        batch = materialize(batch)
        routed = materialize(
            batch.transform(
                star.describe_procedures, descriptions, row_id=["update_id"]
            )
            .transform(star.add_patient_sk, patient_keys, row_id=["update_id"])
            .withColumn(
                "route", when(violates_any_rule(batch), "quarantine").otherwise("fact")
            )
        )
        append_tasks = [
            partial(
                warehouse.table(table).append,
                routed.where(col("route") == route),
                batch_id,
            )
            for route, table in ROUTES.items()
        ]
        run_in_parallel(warehouse.spark, *append_tasks)

    checkpoint = warehouse.checkpoint("transaction_routing")
    return start_foreach_batch(
        updates.dropDuplicates(["update_id"]), checkpoint, process_batch, every
    )


def daily_revenue(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `start_daily_revenue`."""
    return KeyedTable(warehouse.table("daily_revenue"), REVENUE_KEY)


def start_daily_revenue(
    charges: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert totals per hospital, department and service date into `daily_revenue`. The query holds no other state."""
    totals = charges.groupBy(*REVENUE_KEY).agg(
        count("*").alias("n_transactions"),
        count_if(datediff("insert_date", "service_date") > LATE_AFTER_DAYS).alias(
            "n_late"
        ),
        sum_billed_cents(),
        sum_paid_cents(),
    )
    return start_foreach_batch(
        totals,
        warehouse.checkpoint("daily_revenue"),
        daily_revenue(warehouse).put,
        every,
        "update",
    )


def rule_monitor(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `start_rule_monitor`."""
    return KeyedTable(warehouse.table("rule_monitor"), ["source", "window_start"])


def start_rule_monitor(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert rule violation and denial metrics into `rule_monitor`, using 24-hour windows that slide every six hours."""
    rules = get_business_rules(updates)
    flags = updates.select(
        "update_id",
        "source",
        "extracted_at",
        rules["invalid_amount"].alias("invalid_amount"),
        rules["invalid_service_date"].alias("invalid_date"),
        (col("paid_amount") == 0).alias("denied"),
        violates_any_rule(updates).cast("double").alias("invalid"),
    )
    flag_columns = ("invalid_amount", "invalid_date", "denied")
    window_metrics = (
        flags.dropDuplicates(["update_id"])
        .groupBy(
            "source",
            window("extracted_at", "24 hours", "6 hours").alias("window_start"),
        )
        .agg(
            count("*").alias("n_updates"),
            *[count_if(flag).alias(f"n_{flag}") for flag in flag_columns],
            avg("invalid").alias("invalid_share"),
        )
        .withColumn("window_start", col("window_start.start"))
    )
    return start_foreach_batch(
        window_metrics,
        warehouse.checkpoint("rule_monitor"),
        rule_monitor(warehouse).put,
        every,
        "update",
    )
