"""Deduplicate rows by key.

These operators use aggregations instead of window functions. With map-side partial aggregation, a hot key
shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct, xxhash64

from wardledger.functions.columns import ColumnOrName, to_comparable_struct
from wardledger.operators.joins import lookup
from wardledger.scratch import materialize


def deduplicate_with_counts(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize and return all rows with duplicate keys, plus rare false positives from hash collisions.

    When most keys are unique, counting 8-byte hashes first leaves few rows for the exact comparison.
    """
    hashed = materialize(df).withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().where(col("count") > 1)
    return materialize(
        lookup(hashed, duplicate_hashes, ["_hash"], "left_semi").drop("_hash")
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first full row by `order_by` (nulls first), plus `aggregates` over all its rows."""
    return _deduplicate_by_key(min_by, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's last full row by `order_by` (nulls first), plus `aggregates` over all its rows."""
    return _deduplicate_by_key(max_by, df, keys, order_by, aggregates)


def _deduplicate_by_key(
    select_row: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = [name for name in df.columns if name not in aggregates]
    row_struct = struct(*[name for name in columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        select_row(row_struct, to_comparable_struct(order_by)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in columns], *aggregates
    )
