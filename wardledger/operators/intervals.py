"""Point-in-interval range joins on dates that avoid a Cartesian product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from wardledger.functions.columns import to_comparable_struct
from wardledger.operators.joins import lookup, union_by_name
from wardledger.scratch import materialize

# Block lengths, in days, used to decompose intervals. The longest extends past the year 9999.
_BLOCK_LENGTHS = [2**power for power in range(23)]
_UNBOUNDED_DAY = _BLOCK_LENGTHS[-1]


def find_max_covering_value(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """For each distinct `key` and `day` in `points`, return the maximum `value` of the intervals containing it.

    `intervals` has `key`, a `start` date (inclusive, null never matches), an `end` date (exclusive, null if
    open-ended) and a `value` that must increase with `start`. The result has `key`, `day` and `value`, which
    is null if no interval contains the day. Keys with no intervals are dropped.

    A single sweep finds the latest start on or before each day. The block join is only needed as a fallback
    when that interval has ended but an earlier, overlapping one is still open.
    """
    bounded_intervals = intervals.select(
        key,
        "start",
        coalesce(unix_date("end"), lit(_UNBOUNDED_DAY)).alias("end"),
        "value",
    )
    sweep_results = materialize(_match_by_sweep(points, bounded_intervals, key))
    needs_fallback = col("covered") & isnull("value")
    fallback_results = _match_by_blocks(
        sweep_results.where(needs_fallback).select(key, "day"), bounded_intervals, key
    )
    return (
        sweep_results.where(~needs_fallback)
        .drop("covered")
        .unionByName(fallback_results)
    )


def _match_by_sweep(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Return whether each point is `covered`, and the `value` of the most recently started interval if still open.

    Both inputs are aggregated to one row per key and day, so the number of days bounds each window partition.
    """
    query_points = points.dropna(subset=key).select(
        key, "day", lit(True).alias("asked")
    )
    start_event = when(isnotnull("day") & isnotnull("end"), struct("value", "end"))
    daily_events = (
        union_by_name([intervals.withColumnRenamed("start", "day"), query_points])
        .groupBy(key, "day")
        .agg(
            F.max(start_event).alias("latest"),
            F.max(start_event["end"]).alias("reach"),
            count("end").alias("n_intervals"),
            bool_or("asked").alias("asked"),
        )
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    epoch_day = unix_date("day")
    latest_interval = F.max("latest").over(running_window)
    return (
        daily_events.withColumns(
            {
                "value": when(
                    latest_interval["end"] > epoch_day, latest_interval["value"]
                ),
                "covered": coalesce(
                    F.max("reach").over(running_window) > epoch_day, lit(False)
                ),
                "n_intervals": F.sum("n_intervals").over(Window.partitionBy(key)),
            }
        )
        .where(col("asked") & (col("n_intervals") > 0))
        .select(key, "day", "value", "covered")
    )


def _match_by_blocks(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Return the maximum `value` of the intervals containing each point, using an equi-join linear in both inputs.

    Dates are bucketed into blocks of 1, 2, 4, ... days. An interval is covered exactly by its first and last
    complete block of each length, and a day falls in exactly one block of each length.
    """
    lengths = explode(lit(_BLOCK_LENGTHS))
    length = col("length")
    first_block = ceil(unix_date("start") / length)
    last_block = floor(col("end") / length) - 1
    # Group by a single struct instead of the key column so Spark can distribute a hot key's blocks across tasks.
    block_key = to_comparable_struct([key, "length", "number"]).alias("block")
    max_per_block = (
        lookup(intervals, points.select(key).distinct(), [key], "left_semi")
        .withColumn("length", lengths)
        .where(first_block <= last_block)
        .withColumn("number", explode(array(first_block, last_block)))
        .groupBy(block_key)
        .agg(F.max("value").alias("value"))
    )
    return (
        points.withColumn("length", lengths)
        .withColumn("number", floor(unix_date("day") / length))
        .select(key, "day", block_key)
        .join(max_per_block, "block")
        .groupBy(key, "day")
        .agg(F.max("value").alias("value"))
    )
