"""Seeded shuffle keys that distribute rows evenly across size-bounded buckets, even when duplicates cause skew.

Hashing sends all duplicates of a row to the same bucket. If they would take up a large fraction of it, the key
is salted with each duplicate's row number. The duplicates are identical, so their numbering order is irrelevant.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from wardledger.llm.rows import MAX_BROADCAST_IDS, tiebreaker_hash, text_or_empty
from wardledger.operators.ordering import OrderedGroups
from wardledger.scratch import materialize, compute_metrics

# A key is salted only if its duplicate rows exceed this fraction of the target bucket size.
_MAX_KEY_FRACTION = 1 / 8


class ShuffleKeyedRows(NamedTuple):
    """Input rows as `row` structs with a shuffle key (`lot`) and tiebreaker (`tie`), plus their total size in bytes."""

    rows: DataFrame
    n_bytes: int


def _salt_hot_keys(keyed_rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    # Materialize the arrival order so that a retried task assigns each duplicate the same row number.
    hot_rows = materialize(
        keyed_rows.join(hot_keys, "lot", "left_semi").withColumn(
            "at", monotonically_increasing_id()
        )
    )
    numbered_rows = (
        OrderedGroups.of(hot_rows, ["lot"], ["at"])
        .with_running_sums(number=lit(1))
        .rows()
    )
    salted_rows = numbered_rows.select(
        xxhash64("lot", "number").alias("lot"), "tie", "row"
    )
    return keyed_rows.join(hot_keys, "lot", "left_anti").unionByName(salted_rows)


def assign_shuffle_keys(
    docs: DataFrame, group_bytes: int, row_bytes: int, seed: int = 0
) -> ShuffleKeyedRows:
    """Assign shuffle keys that, taken modulo the bucket count, produce buckets of about `group_bytes`.

    A row's size is its text size plus `row_bytes`; an empty table has size 0. All rows are preserved unchanged,
    including those with nulls. Keys depend only on the rows and the arguments, not on partitioning.
    """
    tiebreaker = tiebreaker_hash(docs)
    shuffle_key = xxhash64(lit(seed).cast("long"), "text", tiebreaker)
    keyed_rows = docs.select(
        shuffle_key.alias("lot"), tiebreaker.alias("tie"), struct("*").alias("row")
    )
    key_stats = docs.groupBy(shuffle_key.alias("lot")).agg(
        count("*").alias("n_rows"),
        F.sum(octet_length(text_or_empty()) + row_bytes).alias("n_bytes"),
    )
    is_hot_key = (col("n_rows") > 1) & (
        col("n_bytes") > _MAX_KEY_FRACTION * group_bytes
    )
    totals = compute_metrics(
        key_stats, n_bytes=F.sum("n_bytes"), n_heavy=count_if(is_hot_key)
    )
    if totals.n_heavy:
        hot_keys = materialize(key_stats.where(is_hot_key).select("lot"))
        # If there are too many hot keys to broadcast, rely on AQE to split the skewed join partitions.
        keyed_rows = _salt_hot_keys(
            keyed_rows,
            broadcast(hot_keys) if totals.n_heavy <= MAX_BROADCAST_IDS else hot_keys,
        )
    return ShuffleKeyedRows(keyed_rows, totals.n_bytes or 0)
