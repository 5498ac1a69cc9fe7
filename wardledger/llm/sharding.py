"""Two-pass shuffle of a corpus too large for one machine into shards with equal row counts.

The first pass partitions the rows by a seeded hash into buckets that fit in memory, and the second shuffles
each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of the corpus
(Rao, 1961; Sandelius, 1962), which is then split into shards. The texts cross the network once, and no global
sort is needed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from wardledger.files import write_parquet
from wardledger.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from wardledger.llm.lots import assign_shuffle_keys
from wardledger.llm.tasks import apply_per_group

BUCKET_BYTES = 32 << 20
# One integer per bucket is collected and broadcast. At the default bucket size, this limit allows 280 TB.
MAX_BUCKETS = 1 << 23

_BYTES_PER_ROW = 128


def fisher_yates(n_rows: int, seed: int, bucket: int) -> np.ndarray:
    """Return a random permutation of `n_rows` indices. Uses SplitMix64 to stay stable across library upgrades."""
    rng_state = mix64(
        mix64(np.array([seed % 2**64], np.uint64) + GOLDEN_GAMMA) + bucket
    )
    upper_bounds = np.arange(1, n_rows + 1, dtype=np.uint64)
    swap_indices = (
        mix64(rng_state + upper_bounds * GOLDEN_GAMMA) % upper_bounds
    ).tolist()
    permutation = list(range(n_rows))
    for i in range(n_rows - 1, 0, -1):
        j = swap_indices[i]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add or replace `shard` and `slot`, the row's consecutive index within its shard. Both are zero-based.

    Shard sizes differ by at most one row, and with fewer rows than shards the last shards are empty. The order
    depends on the rows, the seed and `bucket_bytes`, not on partitioning or task retries. All rows are kept,
    including those with a null id or text. Rows with a duplicate text or id are distributed like any other.
    Fully identical rows share a bucket, unless they would fill an eighth of it. `docs` is read multiple times
    and must be deterministic.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    result_schema = StructType.fromDDL("shard int, slot long")
    docs = docs.drop(*result_schema.names)
    keyed_docs = assign_shuffle_keys(docs, bucket_bytes, _BYTES_PER_ROW, seed)
    n_buckets = max(math.ceil(keyed_docs.n_bytes / bucket_bytes), n_shards)
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"this takes {n_buckets} buckets, over {MAX_BUCKETS}; raise bucket_bytes"
        )

    bucketed_df = keyed_docs.rows.withColumn(
        "bucket", pmod("lot", n_buckets).cast("int")
    )
    bucket_counts = bucketed_df.groupBy("bucket").count().toArrow()
    bucket_sizes = np.zeros(n_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_offsets = docs.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(bucket_sizes)
    )
    rows_per_shard, n_larger_shards = divmod(int(bucket_sizes.sum()), n_shards)

    def shuffle_bucket(bucket: int, rows: pa.Table) -> pa.Table:
        global_indices = np.arange(*bucket_offsets.value[bucket : bucket + 2])
        if len(global_indices) != len(rows):
            raise RuntimeError("the documents changed between two passes over them")
        # Input row order is nondeterministic, so sort first to make the shuffle reproducible.
        sorted_indices = pc.sort_indices(
            rows, [("lot", "ascending"), ("tie", "ascending")]
        ).to_numpy()
        shuffled_rows = rows["row"].take(
            sorted_indices[fisher_yates(len(rows), seed, bucket)]
        )
        shard_offsets = lengths_to_offsets(
            rows_per_shard + (np.arange(n_shards) < n_larger_shards)
        )
        shard_ids = np.searchsorted(shard_offsets, global_indices, "right") - 1
        return pa.table(
            {
                "row": shuffled_rows,
                "shard": shard_ids,
                "slot": global_indices - shard_offsets[shard_ids],
            }
        )

    output_schema = StructType([bucketed_df.schema["row"], *result_schema])
    partitioned_df = bucketed_df.repartitionById(n_buckets, "bucket")
    return apply_per_group(
        [partitioned_df], "bucket", shuffle_bucket, output_schema
    ).select("row.*", *result_schema.names)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to the new directory `path`, and read it back.

    Each shard is a `shard=N` partition directory. Reading its files in part-number order yields rows by slot.
    """
    shuffled_df = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    write_parquet(
        shuffled_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)
