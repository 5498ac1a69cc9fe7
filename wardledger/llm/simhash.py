"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are read once. Fingerprints are then deduplicated before the search, so the search cost of a group of
exact duplicates does not depend on its size.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from wardledger.llm.arrays import RaggedArray
from wardledger.llm.rows import document_key, tiebreaker_hash, text_or_empty
from wardledger.llm.tasks import make_batched_udf
from wardledger.llm.vantage_trees import find_spanning_edges
from wardledger.operators.dedup import keep_first
from wardledger.operators.graphs import connected_components
from wardledger.operators.joins import salted_lookup
from wardledger.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = [
            words[batch_start + offset : batch_start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(width)
        ]
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.tobytes(), shingle_words)
        for text in RaggedArray.of_bytes(texts)
    )
    return pa.array(np.frombuffer(packed, np.int64))


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace `fingerprint`, a long holding the bits set in more than half of the text's shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are joined with spaces,
    weighted by frequency and hashed with XXH64. A text shorter than `shingle_words` forms a single shingle, and
    null or blank text gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    fingerprint_udf = make_batched_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    return docs.withColumn("fingerprint", fingerprint_udf(text_or_empty()))


def _compute_keyed_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return add_fingerprints(docs, shingle_words).select(
        document_key().alias("document"), "fingerprint"
    )


def _find_canonical_documents(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest document key (`first`) and its group's (`leader`)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    canonical_df = members_df.groupBy("component").agg(F.min("first").alias("leader"))
    mapping_df = salted_lookup(
        members_df, canonical_df, ["component"], row_id=["fingerprint"]
    ).select("fingerprint", "leader")
    return distinct_df.join(mapping_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts all have
    fingerprint 0 and so share a group. Rows with a null or duplicate id are grouped by text like any other;
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints_df = materialize(_compute_keyed_fingerprints(docs, shingle_words))
    grouped_df = salted_lookup(
        fingerprints_df,
        _find_canonical_documents(fingerprints_df, max_distance),
        ["fingerprint"],
        row_id=["document"],
    )
    return grouped_df.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the smallest-id row of each `find_near_duplicate_groups` group unchanged, breaking ties by hash."""
    canonical_df = _find_canonical_documents(
        _compute_keyed_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys_df = canonical_df.where(col("first") == col("leader")).select(
        col("leader").alias("document")
    )
    keyed_df = docs.select(
        document_key().alias("document"),
        tiebreaker_hash(docs).alias("tie"),
        struct("*").alias("row"),
    )
    return (
        keep_first(keyed_df, ["document"], ["tie"])
        .join(canonical_keys_df, "document", "left_semi")
        .select("row.*")
    )
