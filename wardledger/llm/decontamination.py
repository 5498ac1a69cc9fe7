"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that appear in a document. MinHash estimates Jaccard
similarity instead, which is near zero between a short item and a long document. Items are therefore
partitioned by size (following Zhu et al., "LSH Ensemble", 2016), and for each partition, document signatures
are computed over windows of that size.

If a document contains a fraction t of an item's q shingles, at any positions, a single permutation gives the
item and some window of w shingles the same MinHash value with probability at least t q / (q + w). Each
partition uses this bound to choose enough single-row bands to meet the target false negative rate. Candidates
are then verified against the full document by comparing words rather than hashes. The search only scans the
corpus, once per block of items.
"""

import math
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardledger.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from wardledger.llm.rows import document_key, text_or_empty
from wardledger.llm.tasks import make_batched_udf
from wardledger.llm.words import normalize_texts, hash_ngrams, hash_words
from wardledger.operators.joins import lookup, union_by_name
from wardledger.scratch import materialize, materialize_with_metrics

# Bounds the size of each broadcast: this much item text produces an index of about 30 MB.
ITEM_BLOCK_BYTES = 4 << 20
_INDEX_BYTES_PER_ITEM = 200
_MIN_WINDOW_SIZE = 16
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Shingle size, match threshold and acceptable false negative rate for the containment search."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    def n_bands(self, min_item_size: int, window_size: int) -> int:
        """Return the number of bands needed to meet `miss_rate` for items with at least `min_item_size` shingles."""
        collision_prob = (
            self.min_containment * min_item_size / (min_item_size + window_size)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def _generate_hash_multipliers(n: int) -> np.ndarray:
    """Generate `n` odd multipliers, each defining a permutation of the 64-bit shingle hashes."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def _chunk_rows(size: int, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks and return the value indices (one column per chunk) and per-row chunk offsets.

    The last chunk of each row is padded with the row's last value, which does not affect its minimum.
    """
    n_chunks = -(-rows.lengths // size)
    chunk_starts = np.repeat(rows.offsets[:-1], n_chunks) + size * concat_ranges(
        0, n_chunks
    )
    row_last_indices = np.repeat(rows.offsets[1:] - 1, n_chunks)
    return np.minimum(
        chunk_starts + np.arange(size)[:, None], row_last_indices
    ), lengths_to_offsets(n_chunks)


def _compute_window_signatures(shingles: RaggedArray, n_bands: int) -> RaggedArray:
    """Compute the MinHash signature of every minimum-size window in each text."""
    indices, offsets = _chunk_rows(_MIN_WINDOW_SIZE, shingles)
    windows = shingles.values[indices]
    return RaggedArray(
        np.array(
            [
                (windows * factor).min(axis=0)
                for factor in _generate_hash_multipliers(n_bands)
            ]
        ).T.copy(),
        offsets,
    )


def _merge_adjacent_signatures(signatures: RaggedArray) -> RaggedArray:
    """Merge adjacent pairs of signatures, doubling the window size."""
    (left, right), offsets = _chunk_rows(2, signatures)
    return RaggedArray(
        np.minimum(signatures.values[left], signatures.values[right]), offsets
    )


class _SizePartition:
    """LSH band index for items that have at most `window_size` shingles and do not fit a smaller partition."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: RaggedArray,
        window_size: int,
        rule: ContainmentConfig,
    ):
        self.items, self.window = items, window_size
        self.n_bands = rule.n_bands(shingles.lengths.min(), window_size)
        minhashes = [
            np.minimum.reduceat(shingles.values * f, shingles.offsets[:-1])
            for f in _generate_hash_multipliers(self.n_bands)
        ]
        self._bands = HashIndex(np.concatenate(minhashes))

    def candidates(self, signatures: RaggedArray) -> list[tuple[int, int]]:
        """Return the (text index, item index) pairs where a window of the text collides with the item in any band."""
        probes, entries = self._bands.matches(
            signatures.values[:, : self.n_bands].ravel()
        )
        n_items = len(self.items)
        pairs = np.unique(
            signatures.owners()[probes // self.n_bands] * n_items + entries % n_items
        )
        return list(
            zip((pairs // n_items).tolist(), self.items[pairs % n_items].tolist())
        )


def _build_shingle_set(
    normalized_text: np.ndarray, width: int
) -> set[tuple[bytes, ...]]:
    words = normalized_text.tobytes().split()
    return set(zip(*[words[offset:] for offset in range(width)]))


class BenchmarkIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: ContainmentConfig):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._texts = normalize_texts(items["text"])
        word_hashes = hash_words(self._texts)
        widths = np.minimum(word_hashes.lengths, rule.shingle_words)
        self._partitions: dict[int, list[_SizePartition]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            shingles = hash_ngrams(
                word_hashes.take(item_indices), range(width)
            ).distinct()
            window_sizes = np.maximum(
                _MIN_WINDOW_SIZE, 2 ** np.ceil(np.log2(shingles.lengths)).astype(int)
            )
            rows_by_size = {
                size: np.flatnonzero(window_sizes == size)
                for size in np.unique(window_sizes).tolist()
            }
            self._partitions[width] = [
                _SizePartition(item_indices[rows], shingles.take(rows), size, rule)
                for size, rows in rows_by_size.items()
            ]

    def _candidates(
        self, word_hashes: RaggedArray, width: int
    ) -> list[tuple[int, int]]:
        partitions = self._partitions[width]
        signatures = _compute_window_signatures(
            hash_ngrams(word_hashes, range(width)),
            max(part.n_bands for part in partitions),
        )
        window_size, pairs = _MIN_WINDOW_SIZE, []
        for partition in partitions:
            while window_size < partition.window:
                window_size = 2 * window_size
                signatures = _merge_adjacent_signatures(signatures)
            pairs += partition.candidates(signatures)
        return sorted(pairs)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the `item_id` and exact `containment` of the matching items for each text."""
        normalized = normalize_texts(texts)
        word_hashes = hash_words(normalized)
        matches = [[] for _ in range(len(normalized))]
        for width in self._partitions:
            for text_idx, pairs in groupby(
                self._candidates(word_hashes, width), itemgetter(0)
            ):
                text_shingles = _build_shingle_set(normalized[text_idx], width)
                for _, item_idx in pairs:
                    item_shingles = _build_shingle_set(self._texts[item_idx], width)
                    containment = len(item_shingles & text_shingles) / len(
                        item_shingles
                    )
                    if containment >= self._rule.min_containment:
                        matches[text_idx].append((self._ids[item_idx], containment))
        return pa.array(matches, _MATCHES_TYPE)


def _search_block(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(BenchmarkIndex(items.toArrow(), rule))
    search_udf = make_batched_udf(
        spark,
        lambda texts: index.value.search(texts),
        "array<struct<item_id:long,containment:double>>",
    )
    return docs.select(
        document_key().alias("document"), search_udf(text_or_empty()).alias("found")
    ).select("document", inline("found"))


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Add a `contaminated` flag, the sorted matching `item_ids`, and their maximum `containment` (0 if none).

    `items` must have an integer `item_id` and a `text` column. Matching ignores case and punctuation. An item
    shorter than one shingle must appear in full, and an item with no words never matches. A matching item with
    a null ID flags the document but is omitted from `item_ids`. Null and empty documents are never flagged, and
    nothing is flagged if `items` is empty. Documents are searched in full and all rows are preserved, so
    duplicate rows get identical results. Existing columns with these three names are replaced.
    """
    items, metrics = materialize_with_metrics(
        items.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct(),
        n_bytes=F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM),
    )
    n_blocks = math.ceil((metrics.n_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    matches = materialize(
        union_by_name(
            _search_block(docs, items.where(block_id == i), rule)
            for i in range(n_blocks)
        )
        .groupBy("document")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    output_cols = {
        "contaminated": isnotnull("containment"),
        "item_ids": coalesce("item_ids", array().cast("array<long>")),
        "containment": coalesce("containment", lit(0.0)),
    }
    keyed_docs = docs.drop(*output_cols).select(
        document_key().alias("document"), struct("*").alias("row")
    )
    return lookup(keyed_docs, matches, ["document"]).select(
        "row.*", *[expr.alias(name) for name, expr in output_cols.items()]
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows flagged by `mark_contamination` and return the rest unchanged."""
    marked = mark_contamination(
        docs.select("doc_id", "text", struct("*").alias("whole")), items, rule
    )
    return marked.where(~col("contaminated")).select("whole.*")
