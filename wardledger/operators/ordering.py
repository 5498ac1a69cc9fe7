"""Skew-resistant row numbers, running sums and lag/lead.

A window sends all rows of a key to one task, and an unpartitioned window does so for the entire table. This
module range-partitions the rows into slices of similar size, runs the window within each slice, and uses
small per-slice aggregates to carry results across slice boundaries.

Boundaries are sampled once and embedded in the plan as literals, so a row's slice depends only on its values
and task retries are deterministic. The input is scanned more than once: materialize it first if it is
expensive to compute or can change between scans.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardledger.functions.columns import (
    ColumnOrName,
    json_literal,
    to_comparable_struct,
)

ROWS_PER_SLICE_SETTING = "spark.wardledger.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 200_000
# Slices shrink to keep all cores busy, but below this size the overhead outweighs the extra parallelism.
MIN_ROWS_PER_SLICE = 20_000
# Together these limit the size of the sample, the boundary literals in the plan and the broadcast aggregates.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single group or table."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def _count_slices(spark: SparkSession, n_rows: int) -> int:
    slices_for_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_SLICE
    )
    return min(
        max(math.ceil(n_rows / get_rows_per_slice(spark)), slices_for_parallelism),
        MAX_SLICES,
    )


def _compute_slice_boundaries(
    df: DataFrame, sort_key: Column, group: Column
) -> list[Row]:
    """Return sorted boundaries for slices of similar size, each with its sort key as `json` and its `group`."""
    n_rows = df.count()
    n_slices = _count_slices(df.sparkSession, n_rows)
    if n_slices <= 1:
        return []
    stride = min(SAMPLES_PER_SLICE, n_rows // n_slices)
    candidate = struct(sort_key, to_json(sort_key).alias("json"), group.alias("group"))
    boundaries = F.filter(
        sort_array(collect_list(candidate)), lambda _, i: (i + 1) % stride == 0
    )
    sample = df.sample(n_slices * stride / n_rows, seed=0)
    return (
        sample.agg(boundaries.alias("cuts"))
        .select(inline("cuts"))
        .select("json", "group")
        .collect()
    )


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Row]
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before the row's sort key, or 0 if the sort key is null.

    Uses a binary search with one projection per level to stay within generated code. The first level holds
    the median boundary, the second the two quartile boundaries, and so on; each adds one bit to `_slice`.
    """
    sliced = df.withColumns({"_position": sort_key, "_slice": lit(0)})
    array_type = ArrayType(sliced.schema["_position"].dataType)
    for power in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(
            boundary.json for boundary in boundaries[2**power - 1 :: 2 ** (power + 1)]
        )
        midpoint = get(json_literal(f"[{level_json}]", array_type), "_slice")
        upper_half = when(midpoint <= col("_position"), 1).otherwise(0)
        sliced = sliced.withColumn("_slice", col("_slice") * 2 + upper_half)
    return sliced.drop("_position")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1, in ascending order with nulls first.

    Rows that tie on `order_by` share a slice, so add a tie-breaker if there can be very many of them.
    """
    sort_key = to_comparable_struct(order_by)
    boundaries = _compute_slice_boundaries(df, sort_key, group=lit(0))
    sliced = _with_slice_id(df, sort_key, boundaries)
    slice_sizes = dict(sliced.groupBy("_slice").count().collect()) if boundaries else {}
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(len(boundaries))), initial=after
        )
    )
    offset = json_literal(json.dumps(offsets), "array<bigint>")[col("_slice")]
    local_row_number = row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced.withColumn(name, offset + local_row_number).drop("_slice")


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over each key's rows, ascending with nulls first. Chained steps share one shuffle.

    >>> ledger = OrderedGroups.of(charges, ["account"], ["day", "charge_id"])
    >>> ledger.with_running_sums(balance=F.col("cents")).rows()
    """

    _sliced: DataFrame
    _keys: Sequence[str]
    _order_by: Sequence[ColumnOrName]
    _has_hot_keys: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group `df` by `keys`, splitting hot keys into slices. `order_by` must be unique within each key."""
        sort_key = to_comparable_struct([*keys, *order_by])
        key_hash = xxhash64(*keys)
        boundaries = _compute_slice_boundaries(df, sort_key, key_hash)
        # A key with two or more boundaries fills at least one slice. Other keys are too small to need splitting.
        hot_keys = {
            key
            for key, count in Counter(boundary.group for boundary in boundaries).items()
            if count > 1
        }
        flagged = df.withColumn("_is_hot", key_hash.isin(hot_keys))
        hot_boundaries = [
            boundary for boundary in boundaries if boundary.group in hot_keys
        ]
        return cls(
            _with_slice_id(flagged, when(col("_is_hot"), sort_key), hot_boundaries),
            keys,
            order_by,
            bool(hot_keys),
        )

    def rows(self) -> DataFrame:
        """Return the input rows with the columns added so far."""
        return self._sliced.drop("_slice", "_is_hot")

    def with_running_sums(self, **exprs: Column) -> OrderedGroups:
        """Add a per-key running sum of each integer expression, including the current row. Nulls count as 0."""
        exprs = {
            name: coalesce(expr.cast("long"), lit(0)) for name, expr in exprs.items()
        }
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summed = self._sliced.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
        )
        if self._has_hot_keys:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            slice_totals = self._summaries(
                *[F.sum(expr).alias(name) for name, expr in exprs.items()]
            )
            carry = struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in exprs]
            )
            adjusted_sums = {
                name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in exprs
            }
            summed = (
                self._with_carry(summed, slice_totals, carry)
                .withColumns(adjusted_sums)
                .drop("_carry")
            )
        return replace(self, _sliced=summed)

    def with_previous(self, *columns: ColumnOrName) -> OrderedGroups:
        """Add a `previous` struct with `columns` from the preceding row, or null for a key's first row."""
        return self._with_neighbour(
            "previous", struct(*columns), shift=lag, edge_row=max_by
        )

    def with_next(self, *columns: ColumnOrName) -> OrderedGroups:
        """Add a `next` struct with `columns` from the following row, or null for a key's last row."""
        return self._with_neighbour(
            "next", struct(*columns), shift=lead, edge_row=min_by
        )

    def with_last_known(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` from the key's preceding rows, excluding the current row."""
        frame = (Window.unboundedPreceding, -1)
        filled = self._sliced.withColumn(
            name, last(value, True).over(self._within_slice().rowsBetween(*frame))
        )
        if self._has_hot_keys:
            edge_values = self._summaries(
                max_by(
                    value, when(value.isNotNull(), to_comparable_struct(self._order_by))
                ).alias("_edge")
            )
            carry = last("_edge", True).over(self._across_slices().rowsBetween(*frame))
            filled = (
                self._with_carry(filled, edge_values, carry)
                .withColumn(name, coalesce(name, "_carry"))
                .drop("_carry")
            )
        return replace(self, _sliced=filled)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        shift: Callable[..., Column],
        edge_row: Callable[..., Column],
    ) -> OrderedGroups:
        shifted = self._sliced.withColumn(name, shift(value).over(self._within_slice()))
        if self._has_hot_keys:
            edge_values = self._summaries(
                edge_row(value, to_comparable_struct(self._order_by)).alias("_edge")
            )
            shifted = (
                self._with_carry(
                    shifted, edge_values, shift("_edge").over(self._across_slices())
                )
                .withColumn(name, coalesce(name, "_carry"))
                .drop("_carry")
            )
        return replace(self, _sliced=shifted)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy(*self._order_by)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _summaries(self, *aggregates: Column) -> DataFrame:
        return (
            self._sliced.where("_is_hot")
            .groupBy(*self._keys, "_slice")
            .agg(*aggregates)
        )

    def _with_carry(
        self, df: DataFrame, summaries: DataFrame, carry: Column
    ) -> DataFrame:
        # A hot key with n boundaries has n + 1 slices, so the broadcast has fewer than two rows per boundary.
        join_key = to_comparable_struct([*self._keys, "_slice"])
        carry_by_slice = summaries.select(
            join_key.alias("_piece"), carry.alias("_carry")
        )
        return df.join(
            broadcast(carry_by_slice), join_key == col("_piece"), "left"
        ).drop("_piece")
