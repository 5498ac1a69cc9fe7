"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardledger.operators.ordering import get_rows_per_slice
from wardledger.scratch import compute_metrics
from wardledger.session import SHUFFLE_PARTITIONS

# Fraction of rows sampled to detect hot keys. Missing one affects join performance, not correctness.
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    grouped: bool = True,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has at most one row per join key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits hot keys across
    tasks, but only when both sides read directly from a shuffle. A table just `grouped` by the join key does
    not, so it is rebalanced (as the smaller side) to re-enable the skew join optimization.
    """
    table = table.hint("rebalance") if grouped else table
    if not match_nulls:
        return rows.join(table, list(on), how)
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_with_hash_prefix(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with a leading hash key to speed up sorting keys with a common prefix, such as a hospital name.

    Spark sorts by the first eight bytes of the first key and fetches the full rows on ties. Prepending a hash
    of the string keys avoids most ties; the original keys are still compared.
    """
    string_keys = [
        name
        for name in on
        if (name, "string") in rows.dtypes and (name, "string") in table.dtypes
    ]
    if not string_keys:
        return rows.join(table, list(on), how)
    rows, table = (
        df.withColumn("_key_hash", xxhash64(*string_keys)) for df in (rows, table)
    )
    return rows.join(table, ["_key_hash", *on], how).drop("_key_hash")


def select_hot_keys(
    spark: SparkSession, top_key_counts: Iterable[tuple[int, int]], n_sampled: float
) -> list[int]:
    """Return the key hashes whose sampled counts imply more rows than both an average shuffle partition and a slice."""
    threshold = max(
        n_sampled / int(spark.conf.get(SHUFFLE_PARTITIONS)),
        get_rows_per_slice(spark) * SAMPLE_FRACTION,
    )
    return [key_hash for key_hash, n_rows in top_key_counts if n_rows > threshold]


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Sample the join key columns and return the hashes of the hot keys."""
    top_key_counts = call_function("approx_top_k", xxhash64(*on), lit(MAX_HOT_KEYS))
    metrics = compute_metrics(
        rows.select(*on).sample(SAMPLE_FRACTION, seed=0),
        heaviest=top_key_counts,
        n_rows=count("*"),
    )
    return select_hot_keys(rows.sparkSession, metrics.heaviest, metrics.n_rows)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    hot_keys: list[int] | None = None,
) -> DataFrame:
    """Perform a left `lookup`, salting hot keys to spread them across all partitions regardless of Spark settings.

    Only the lookup rows for hot keys are replicated. The salt is a hash of `row_id`, so a retried task sends
    each row to the same partition. If `hot_keys` is None, they are detected with `find_hot_keys`.
    """
    n_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    hot_keys = find_hot_keys(rows, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return join_with_hash_prefix(rows, table.hint("rebalance"), on, "left")
    n_salts = when(xxhash64(*on).isin(hot_keys), n_partitions).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*row_id), n_salts))
    replicated_table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join_with_hash_prefix(
        salted_rows, replicated_table, [*on, "_salt"], "left"
    ).drop("_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
