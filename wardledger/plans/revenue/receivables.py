"""Accounts receivable balances and collection speed.

Transactions are pre-aggregated by day, month or lag, so every window partition is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from wardledger.functions.dates import calendar_months_between
from wardledger.functions.money import (
    sum_billed_cents,
    to_cents,
    days_to_payment,
    outstanding_cents,
    sum_paid_cents,
    total,
)
from wardledger.operators.joins import union_by_name

LAG_PERCENTILES = (50, 90, 99)


def compute_receivables_aging(transactions: DataFrame, as_of: date) -> DataFrame:
    """Sum outstanding balances per hospital, payor and aging `bucket` (days since service), with each bucket's share."""
    age_days = datediff(lit(as_of), "service_date")
    bucket = (
        when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over_90")
    )
    payor_total = F.sum("open_cents").over(Window.partitionBy("source", "payor_id"))
    return (
        transactions.withColumn("balance", outstanding_cents())
        .where(col("balance") > 0)
        .groupBy("source", "payor_id", bucket.alias("bucket"))
        .agg(F.count("*").alias("n_open"), F.sum("balance").alias("open_cents"))
        .withColumn("share", col("open_cents") / payor_total)
    )


def compute_daily_balances(
    transactions: DataFrame,
    sources: Sequence[str],
    first_day: date,
    last_day: date,
    trailing_days: int,
) -> DataFrame:
    """Compute daily billing, collections and running balance for each of `sources`, including days with no activity.

    Activity before `first_day` counts towards the balance. `days_in_receivables` is the balance divided by
    the average daily billing over the last `trailing_days`.
    """
    billing = struct(col("service_date"), to_cents("amount"), lit(0))
    payment = struct(col("paid_date"), lit(0), to_cents("paid_amount"))
    entry_type = "struct<day: date, billed: bigint, collected: bigint>"
    entries = (
        transactions.where(isnotnull("service_date"))
        .select(
            "source", inline(array(billing.cast(entry_type), payment.cast(entry_type)))
        )
        .where(col("day") <= last_day)
    )
    date_spine = transactions.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        explode(lit(list(sources))).alias("source"),
        date_add(lit(first_day), col("id").cast("int")).alias("day"),
    )
    daily_window = Window.partitionBy("source").orderBy(unix_date("day"))
    balance = F.sum(col("billed_cents") - col("collected_cents")).over(daily_window)
    trailing_billed = F.sum("billed_cents").over(
        daily_window.rangeBetween(1 - trailing_days, Window.currentRow)
    )
    days_outstanding = when(
        trailing_billed > 0, balance * float(trailing_days) / trailing_billed
    )
    return (
        union_by_name([entries, date_spine])
        .groupBy("source", "day")
        .agg(
            total("billed").alias("billed_cents"),
            total("collected").alias("collected_cents"),
        )
        .withColumns(
            {"balance_cents": balance, "days_in_receivables": days_outstanding}
        )
        .where(col("day") >= first_day)
    )


def compute_payment_lag_distribution(transactions: DataFrame) -> DataFrame:
    """Compute the mean, exact `LAG_PERCENTILES` and maximum of days to payment per payor and service year."""
    payor_year_window = Window.partitionBy("payor_id", "year")
    lag, count = col("lag"), col("count")
    histogram = (
        transactions.select(
            "payor_id",
            year("service_date").alias("year"),
            days_to_payment().alias("lag"),
        )
        .where(lag.isNotNull())
        .groupBy("payor_id", "year", "lag")
        .count()
        .withColumns(
            {
                "n_so_far": F.sum(count).over(payor_year_window.orderBy(lag)),
                "n_payments": F.sum(count).over(payor_year_window),
            }
        )
    )
    percentiles = [
        F.min(when(col("n_so_far") * 100 >= col("n_payments") * percent, lag)).alias(
            f"p{percent}_days"
        )
        for percent in LAG_PERCENTILES
    ]
    return histogram.groupBy("payor_id", "year", "n_payments").agg(
        (F.sum(lag * count) / F.sum(count)).alias("mean_days"),
        *percentiles,
        F.max(lag).alias("max_days"),
    )


def compute_cohort_collections(
    transactions: DataFrame, horizon_months: int
) -> DataFrame:
    """Compute collections per hospital and service month at lags of 0 to `horizon_months` calendar months."""
    cohort_keys = ["source", "service_month"]
    months_to_payment = calendar_months_between("service_date", "paid_date")
    lag = when(months_to_payment < 0, 0).when(
        months_to_payment <= horizon_months, months_to_payment
    )
    collections = [
        total(when(col("lag") == n, col("paid_cents")))
        for n in range(horizon_months + 1)
    ]
    cumulative_collected = F.sum("collected_cents").over(
        Window.partitionBy(*cohort_keys).orderBy("months_after")
    )
    return (
        transactions.where(isnotnull("service_date"))
        .groupBy(
            "source",
            trunc("service_date", "month").alias("service_month"),
            lag.alias("lag"),
        )
        .agg(sum_billed_cents(), sum_paid_cents())
        .groupBy(*cohort_keys)
        .agg(
            F.sum("billed_cents").alias("billed_cents"),
            array(*collections).alias("collections"),
        )
        .select("*", posexplode("collections").alias("months_after", "collected_cents"))
        .select(
            *cohort_keys,
            "months_after",
            "billed_cents",
            "collected_cents",
            when(
                col("billed_cents") > 0, cumulative_collected / col("billed_cents")
            ).alias("cumulative_share"),
        )
    )
