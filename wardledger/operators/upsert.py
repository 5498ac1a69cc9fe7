"""Operators for upserting newer row versions into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from wardledger.functions.columns import to_comparable_struct
from wardledger.operators.dedup import keep_last
from wardledger.operators.joins import join_with_hash_prefix
from wardledger.scratch import materialize


def select_newer_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest update per key if it is newer than the target row. Nulls sort as oldest.

    `outcome` is `inserted` if the key is not in `target`, otherwise `updated`. Only the key and version
    columns are read from `target`.
    """
    target_versions = target.select(
        *keys, to_comparable_struct(version_columns).alias("_stored")
    )
    is_new = isnull("_stored")
    return (
        join_with_hash_prefix(
            keep_last(updates, keys, version_columns), target_versions, keys, "left"
        )
        .where(is_new | (to_comparable_struct(version_columns) > col("_stored")))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
        .drop("_stored")
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows into `target`. If `updates` is small, it is broadcast and `target` is not shuffled."""
    updates = materialize(updates.select(*target.columns))
    return updates.unionByName(
        join_with_hash_prefix(target, updates, keys, "left_anti")
    )
