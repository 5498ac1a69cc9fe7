"""Billing and collections by period, provider, department and procedure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lag,
    lit,
    rank,
    row_number,
    trunc,
    try_divide,
    when,
)

from wardledger.functions.identity import patient_key
from wardledger.functions.money import (
    sum_billed_cents,
    denial_rate,
    is_valid_charge,
    sum_paid_cents,
    total,
)
from wardledger.functions.text import normalize_text
from wardledger.operators.cleaning import add_calendar_fields
from wardledger.operators.medians import compute_median_bounds
from wardledger.operators.star import (
    add_specialization,
    describe_procedures,
    get_procedure_descriptions,
)

ROLLUP_COLUMNS = ("source", "year", "quarter", "month")


def _aggregate_by_patient_month(transactions: DataFrame) -> DataFrame:
    """Aggregate by patient and service month, flagging each patient's first month overall, per year and per quarter."""
    month_start = col("month_start")
    patient_window = Window.partitionBy("source", "patient_key").orderBy(month_start)
    is_first = row_number().over(patient_window) == 1

    def is_first_in_period(period: str) -> Column:
        return is_first | ~trunc(month_start, period).eqNullSafe(
            trunc(lag(month_start).over(patient_window), period)
        )

    return (
        transactions.groupBy(
            "source", patient_key(), trunc("service_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("n"),
            F.sum("amount").alias("amount"),
            F.sum("paid_amount").alias("paid"),
        )
        .withColumns(
            {
                "is_first": is_first,
                "opens_year": is_first_in_period("year"),
                "opens_quarter": is_first_in_period("quarter"),
            }
        )
    )


def compute_period_totals(transactions: DataFrame) -> DataFrame:
    """Compute totals and exact distinct patient counts at every rollup `level`, from month to grand total.

    A distinct count in a rollup shuffles every patient once per level. To avoid this, each patient is counted
    only in their first month of each period, which makes the counts additive.
    """
    count_flags = {
        "total": col("is_first"),
        "source": col("is_first"),
        "year": col("opens_year"),
        "quarter": col("opens_quarter"),
        "month": lit(True),
    }
    monthly_totals = (
        _aggregate_by_patient_month(transactions)
        .groupBy("source", "month_start")
        .agg(
            *[F.sum(name).alias(name) for name in ("n", "amount", "paid")],
            *[
                count_if(flag & isnotnull("patient_key")).alias(f"in_{level}")
                for level, flag in count_flags.items()
            ],
        )
        .transform(add_calendar_fields, "month_start")
    )
    depth = len(ROLLUP_COLUMNS) - bit_count(grouping_id())
    return (
        monthly_totals.rollup(*ROLLUP_COLUMNS)
        .agg(
            lit(list(count_flags))[depth].alias("level"),
            F.sum("n").alias("n_transactions"),
            array(*[F.sum(f"in_{level}") for level in count_flags])[depth].alias(
                "n_patients"
            ),
            total("amount").alias("billed"),
            total("paid").alias("collected"),
        )
        .select(
            "level",
            *ROLLUP_COLUMNS,
            "n_transactions",
            "n_patients",
            "billed",
            "collected",
        )
        .withColumn("collection_rate", try_divide("collected", "billed"))
    )


def rank_providers(transactions: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank providers by billing within hospital and specialization, with charge and patient counts and denial rate."""
    activity = (
        transactions.where(isnotnull("provider_id"))
        .groupBy("source", "provider_id")
        .agg(
            count("*").alias("n_transactions"),
            count_distinct(normalize_text("patient_id")).alias("n_patients"),
            sum_billed_cents(),
            sum_paid_cents(),
            denial_rate(),
        )
    )
    rank_window = Window.partitionBy("source", "specialization").orderBy(
        desc("billed_cents")
    )
    return add_specialization(activity, providers).select(
        "source",
        "provider_id",
        "specialization",
        "n_transactions",
        "n_patients",
        "billed_cents",
        "paid_cents",
        "denial_rate",
        rank().over(rank_window).alias("billing_rank"),
    )


def get_top_procedures(
    transactions: DataFrame, procedure_lookup: DataFrame, top_n: int
) -> DataFrame:
    """Return each department's `top_n` procedures by billing, with descriptions. Ties are broken by ascending code."""
    rank_window = Window.partitionBy("source", "dept_id").orderBy(
        desc("billed_cents"), "procedure_code"
    )
    top_procedures = (
        transactions.where(isnotnull("dept_id") & isnotnull("procedure_code"))
        .groupBy("source", "dept_id", "procedure_code")
        .agg(count("*").alias("n_transactions"), sum_billed_cents())
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    return describe_procedures(
        top_procedures, get_procedure_descriptions(procedure_lookup)
    ).select(
        "source",
        "dept_id",
        "place",
        "procedure_code",
        "procedure_description",
        "n_transactions",
        "billed_cents",
    )


def compare_median_prices(
    transactions: DataFrame, hospitals: Mapping[str, str]
) -> DataFrame:
    """Pivot each procedure's charge count and median price into `n_<label>` and `median_<label>` columns per hospital."""
    charges = transactions.where(is_valid_charge() & isnotnull("procedure_code"))
    median_bounds = compute_median_bounds(
        charges, ["source", "procedure_code"], "amount"
    )
    median = (col("lower") + col("upper")) / 2
    hospital_filters = {
        label: col("source") == name for label, name in hospitals.items()
    }
    return median_bounds.groupBy(
        col("procedure_code").cast("string").alias("procedure_code")
    ).agg(
        *[
            total(when(condition, col("n"))).alias(f"n_{label}")
            for label, condition in hospital_filters.items()
        ],
        *[
            F.max(when(condition, median)).alias(f"median_{label}")
            for label, condition in hospital_filters.items()
        ],
    )
