"""Sketch-based approximate aggregations. Each needs one scan, and shuffle size does not grow with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from wardledger.functions.identity import patient_key
from wardledger.functions.money import is_finite

# 2^15 buckets give a standard error of about 0.6% using at most 32 KB per sketch.
SKETCH_LOG_BUCKETS = 15

AMOUNT_PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Tracking this many accounts bounds the error of each count to 0.03% of the hospital's row count.
ACCOUNTS_TRACKED = 10_000


def build_monthly_patient_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact charge count and a mergeable HyperLogLog sketch of `patients` per hospital and service month."""
    return (
        transactions.where(isnotnull("patient_id") & isnotnull("service_date"))
        .groupBy("source", trunc("service_date", "month").alias("month"))
        .agg(
            count("*").alias("n_transactions"),
            hll_sketch_agg(patient_key(), SKETCH_LOG_BUCKETS).alias("patients"),
        )
    )


def estimate_patients_per_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches from `build_monthly_patient_sketches` to estimate distinct patients per month, year and overall."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("source", "period")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate `AMOUNT_PERCENTILES` of the finite amounts, one row per hospital, line of business and percentile."""
    fractions = [percent / 100 for percent in AMOUNT_PERCENTILES]
    quantiles = percentile_approx("amount", fractions, QUANTILE_ACCURACY)
    return (
        transactions.where(is_finite("amount"))
        .groupBy("source", "line_of_business")
        .agg(
            count("*").alias("n_amounts"),
            map_from_arrays(lit(list(AMOUNT_PERCENTILES)), quantiles).alias("amounts"),
        )
        .select("*", explode("amounts").alias("pct", "approx_amount"))
        .select("source", "line_of_business", "pct", "n_amounts", "approx_amount")
    )


def find_heavy_hitter_accounts(transactions: DataFrame, min_share: float) -> DataFrame:
    """Return accounts whose estimated charge count is at least `min_share` of their hospital's total."""
    max_tracked = lit(ACCOUNTS_TRACKED)
    top_accounts = call_function(
        "approx_top_k", patient_key(), max_tracked, max_tracked
    )
    return (
        transactions.where(isnotnull("patient_id"))
        .groupBy("source")
        .agg(top_accounts.alias("accounts"), count("*").alias("n_total"))
        .select(
            "source", inline("accounts").alias("patient_key", "approx_count"), "n_total"
        )
        .where(col("approx_count") >= col("n_total") * min_share)
    )
