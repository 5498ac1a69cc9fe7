from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import collect_sorted_rows
from wardledger.llm.lots import assign_shuffle_keys

DISTINCT_ROWS = [(i, f"text {i}") for i in range(2_000)]


def get_max_bucket_size(keyed_docs):
    return max(
        Counter(
            shuffle_key % 16
            for (shuffle_key,) in collect_sorted_rows(keyed_docs.rows, "lot")
        ).values()
    )


@pytest.mark.parametrize(
    "repeated", [(7, generate_text(7, 10)), (None, None)], ids=["a document", "nulls"]
)
def test_heavily_duplicated_row_does_not_cause_skew(spark, small_slices, repeated):
    rows = [*DISTINCT_ROWS, *[repeated] * 1_000]
    keyed_docs = assign_shuffle_keys(
        create_documents_df(spark, rows), group_bytes=20_000, row_bytes=100
    )
    assert get_id_text_pairs(records(keyed_docs.rows.select("row.*"))) == sorted(
        rows, key=repr
    )
    assert keyed_docs.n_bytes == sum(
        100 + len((text or "").encode()) for _, text in rows
    )
    assert get_max_bucket_size(keyed_docs) < 1.3 * len(rows) / 16


def test_distinct_rows_with_same_id_and_text_do_not_cause_skew(spark):
    docs = spark.range(3_000).select(
        lit(7).alias("doc_id"), lit("same").alias("text"), "id"
    )
    assert (
        get_max_bucket_size(
            assign_shuffle_keys(docs, group_bytes=20_000, row_bytes=100)
        )
        < 1.3 * 3_000 / 16
    )


def test_assign_shuffle_keys_handles_empty_input(spark):
    keyed_docs = assign_shuffle_keys(
        create_documents_df(spark, []), group_bytes=20_000, row_bytes=100
    )
    assert (keyed_docs.rows.count(), keyed_docs.n_bytes) == (0, 0)
