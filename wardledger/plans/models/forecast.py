"""Daily cash collection forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from wardledger.functions.money import to_cents

SERIES_KEY = ("source", "payor_id")
# Weights are integers that decay from about this value for the most recent day down to 1.
_WEIGHT_SCALE = 2**20


def forecast_by_weekday_median(
    transactions: DataFrame, first_day: date, horizon_days: int, half_life_weeks: int
) -> DataFrame:
    """Return `forecast_cents` and `actual_cents` per hospital, payor and day, starting at `first_day`.

    Payors remit on fixed weekdays and single payments can be large outliers, so each forecast is the weighted
    median of the same weekday over all weeks since the payor's first payment. Days without payments count as 0,
    and weights decay exponentially with a half-life of `half_life_weeks`.
    """
    day = col("day")
    last_day = first_day + timedelta(days=horizon_days - 1)
    payments = (
        transactions.where(isnotnull("payor_id") & (col("paid_date") <= last_day))
        .groupBy(*SERIES_KEY, col("paid_date").alias("day"))
        .agg(F.sum(to_cents("paid_amount")).alias("actual_cents"))
    )
    date_spine = (
        payments.where(day < first_day)
        .groupBy(*SERIES_KEY)
        .agg(F.min(day).alias("since"))
        .select(*SERIES_KEY, explode(sequence("since", lit(last_day))).alias("day"))
    )
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday(day))
    half_lives = datediff(lit(first_day), day) / (7 * half_life_weeks)
    weight = floor(_WEIGHT_SCALE * F.pow(0.5, F.abs(half_lives))) + 1
    weighted_median = percentile(
        when(day < first_day, col("actual_cents")), 0.5, weight
    ).over(weekday_window)
    return (
        date_spine.join(payments, [*SERIES_KEY, "day"], "left")
        .fillna({"actual_cents": 0})
        .withColumn("forecast_cents", greatest(weighted_median, lit(0.0)))
        .where(day >= first_day)
    )
