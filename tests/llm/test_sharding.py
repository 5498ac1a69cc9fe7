from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    records,
)
from tests.support import get_executed_plan, collect_sorted_rows
from wardledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards

ROWS = [(i, "a copy" if i % 3 == 0 else f"text {i}") for i in range(2_000)]


def test_fisher_yates_permutations_are_approximately_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(3, seed, bucket))
        for seed in range(-30, 30)
        for bucket in range(100)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1_120 for count in permutation_counts.values()
    )


@pytest.mark.parametrize(
    "rows", [[*ROWS, *EDGE_CASE_DOCUMENTS], ROWS[:3], []], ids=["many", "few", "none"]
)
def test_written_shards_are_balanced_with_contiguous_sorted_slots(
    spark, tmp_path, rows
):
    docs = create_documents_df(spark, rows).withColumn("slot", lit("stale"))
    written_rows = records(
        write_shards(docs, str(tmp_path / "shards"), 8, bucket_bytes=40_000)
    )
    assert get_id_text_pairs(written_rows) == sorted(rows, key=repr)
    for shard in range(8):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(rows) // 8 + (shard < len(rows) % 8)))


def test_shuffle_is_well_mixed_and_deterministic_per_seed(spark):
    def get_shuffle_order(docs, seed):
        return collect_sorted_rows(
            shuffle_into_shards(docs, 4, seed, bucket_bytes=30_000),
            "shard",
            "slot",
            "doc_id",
        )

    docs = create_documents_df(spark, ROWS)
    baseline = get_shuffle_order(docs, 1)
    assert (
        baseline
        == get_shuffle_order(docs.repartition(7), 1)
        != get_shuffle_order(docs, 2)
    )
    assert (
        abs(np.corrcoef(range(len(ROWS)), [doc_id for *_, doc_id in baseline])[0, 1])
        < 0.08
    )
    assert (
        min(Counter(shard for shard, _, doc_id in baseline if doc_id % 3 == 0).values())
        > 130
    )


def test_plan_has_single_shuffle_exchange(spark):
    assert (
        get_executed_plan(
            shuffle_into_shards(create_documents_df(spark, ROWS), 4)
        ).count("Exchange")
        == 1
    )


def test_duplicate_rows_spread_across_shards_regardless_of_partitioning(spark):
    def get_shuffle_order(docs):
        return collect_sorted_rows(
            shuffle_into_shards(docs, 4, bucket_bytes=30_000), "shard", "slot", "doc_id"
        )

    docs = create_documents_df(spark, [*ROWS, *[(-1, "again")] * 1_000])
    baseline = get_shuffle_order(docs)
    assert baseline == get_shuffle_order(docs.repartition(7))
    assert sorted(row[:2] for row in baseline) == [
        (shard, slot) for shard in range(4) for slot in range(750)
    ]
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in baseline if doc_id == -1
    )
    assert duplicates_per_shard.total() == 1_000 and all(
        200 < duplicates_per_shard[shard] < 300 for shard in range(4)
    )
