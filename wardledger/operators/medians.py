"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from wardledger.operators.joins import lookup
from wardledger.operators.ordering import OrderedGroups
from wardledger.scratch import materialize


def compute_median_bounds(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the non-null count `n` and the two middle values, `lower` and `upper`, for each key.

    The two values are equal when `n` is odd. Spark's built-in `median` holds all of a group's distinct values
    in one task's memory; this counts each value and computes a distributed running sum of the counts instead.
    """
    value_counts = materialize(
        df.where(isnotnull(column)).groupBy(*keys, column).count()
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("n"))
    ranked = (
        OrderedGroups.of(value_counts, keys, [column])
        .with_running_sums(rank=col("count"))
        .rows()
    )
    rank = col("rank")
    n = col("n")
    value = col(column)
    return (
        lookup(ranked, group_sizes, keys, match_nulls=True)
        .groupBy(*keys, "n")
        .agg(
            F.min(when(rank * 2 >= n, value)).alias("lower"),
            F.min(when(rank * 2 > n, value)).alias("upper"),
        )
    )
