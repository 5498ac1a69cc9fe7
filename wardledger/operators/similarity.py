"""An exact edit-distance join that avoids all-pairs comparison within a block.

Strings are compared only if they share a signature, of which there are two kinds. Segment signatures split a
string into `max_edits` + 1 segments, at least one of which is unchanged in any match. They are cheap, but a hot
segment would produce too many candidate pairs. Those strings use deletion signatures instead: every variant with
up to `max_edits` characters deleted. These are more numerous but produce very few false positives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from wardledger.operators.joins import union_by_name
from wardledger.scratch import materialize_with_metrics

HOT_SEGMENT_THRESHOLD = 32


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    max_edits: int,
    hot_threshold: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Find all pairs of `left` and `right` `text` values that match on `block_keys` and are within `max_edits`.

    The result has the `block_keys` columns, `left_text`, `right_text` and their Levenshtein `distance`.
    """
    left, right = (
        side.select(*block_keys, "text").distinct() for side in (left, right)
    )
    index_positions = [(0, segment, 0) for segment in range(max_edits + 1)]
    indexed = _build_segment_signatures(left, block_keys, max_edits, index_positions)
    probes = _build_segment_signatures(
        right, block_keys, max_edits, _enumerate_segment_positions(max_edits)
    )

    hot_signatures, metrics = materialize_with_metrics(
        indexed.groupBy("signature").count().where(col("count") > hot_threshold),
        n_crowded=count("*"),
    )
    candidates = [
        _join_on_signature(
            indexed.join(hot_signatures, "signature", "left_anti"), probes, block_keys
        )
    ]
    if metrics.n_crowded:
        hot_sides = [
            side.join(hot_signatures, "signature", "left_semi")
            for side in (indexed, probes)
        ]
        candidates.append(
            _join_on_signature(
                *[
                    _build_deletion_signatures(side, block_keys, max_edits)
                    for side in hot_sides
                ],
                block_keys
            )
        )
    return (
        union_by_name(candidates)
        .withColumn("distance", levenshtein("left_text", "right_text", max_edits))
        .where(col("distance") >= 0)
        .distinct()
    )


def _enumerate_segment_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length difference, segment, shift) at which a match's unchanged segment can occur."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _build_segment_signatures(
    texts: DataFrame,
    block_keys: Sequence[str],
    max_edits: int,
    positions: Sequence[tuple[int, int, int]],
) -> DataFrame:
    length_diff, segment, shift = (col("place")[i] for i in range(3))
    length = F.length("text") - length_diff
    start, end = (
        floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    signature = xxhash64(
        *block_keys, length, segment, substr("text", start + shift + 1, end - start)
    )
    return (
        texts.withColumn(
            "place", explode(lit([list(position) for position in positions]))
        )
        .where((length >= 0) & (start + shift >= 0) & (end + shift <= F.length("text")))
        .select(*block_keys, "text", signature.alias("signature"))
    )


def _build_deletion_signatures(
    texts: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    variants = (
        texts.select(*block_keys, "text")
        .distinct()
        .withColumns({"variant": col("text"), "at": lit(0)})
    )
    delete_pos = col("at")
    for _ in range(max_edits):
        # Deleting at the position past the end is a no-op.
        variants = variants.withColumn(
            "at", explode(sequence(delete_pos, F.length("variant")))
        ).withColumn(
            "variant",
            concat(F.left("variant", delete_pos), substr("variant", delete_pos + 2)),
        )
    return variants.select(
        *block_keys, "text", xxhash64(*block_keys, "variant").alias("signature")
    ).distinct()


def _join_on_signature(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the signature fan-out and would broadcast millions of rows.
    return (
        left.withColumnRenamed("text", "left_text")
        .join(
            right.withColumnRenamed("text", "right_text").hint("merge"),
            [*block_keys, "signature"],
        )
        .drop("signature")
    )
