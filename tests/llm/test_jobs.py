import hashlib
import html
import os
import re
import struct
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    records,
)
from tests.support import create_df, collect_sorted_rows, get_sample_extract_path
from wardledger.llm import jobs
from wardledger.scratch import materialize


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(spark, output_dir, docs, labels, items):
    create_documents_df(spark, docs).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold", "least_f1"),
    [
        (jobs.toxicity_scores, "toxic", 5, 0, 0.9),
        (jobs.quality_scores, "quality", 4, 2, 0.99),
    ],
)
def test_held_out_f1_meets_threshold(spark, job, label, n_folds, fold, least_f1):
    data_dir = get_sample_extract_path("sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_sorted_rows(job(spark, data_dir), "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, held_out, _ in rows
    )
    eval_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= least_f1


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, label):
    data_dir = get_sample_extract_path("sf0.001")
    baseline = collect_sorted_rows(job(spark, data_dir))
    held_out = col("doc_id").isin(
        [doc_id for doc_id, is_held_out, *_ in baseline if is_held_out]
    )
    flipped_label = when(held_out, 1 - col(label)).otherwise(col(label))
    jobs.read_table(spark, data_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted_rows(job(spark, str(tmp_path))) == baseline


def test_token_digests_match_reference_tokenizer(spark):
    data_dir = get_sample_extract_path("sf0.001")
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert collect_sorted_rows(jobs.token_digests(spark, data_dir)) == sorted(expected)


def test_page_texts_match_sample_articles(spark):
    data_dir = get_sample_extract_path("sf0.1")
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, data_dir)) == sorted(expected)


def test_each_pipeline_stage_changes_only_expected_documents(spark, tmp_path):
    # The insults are synthetic test data.
    base_rows = [
        (i, generate_text(i) + (" grobnik dunkwit" if i % 4 == 0 else ""))
        for i in range(200)
    ]
    long_text = generate_text(500, 3_000)
    passage = generate_text(501, 60)
    item = generate_text(502, 30)
    injected_rows = [
        (300, long_text),
        (301, long_text + " more"),
        (302, f"{generate_text(302)} ({passage})"),
        (303, f"[{passage}] {generate_text(303)}"),
        (304, f"{generate_text(304)} {item}"),
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(150)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*base_rows, *injected_rows, *EDGE_CASE_DOCUMENTS],
        labels,
        [(1, item)],
    )

    docs = jobs.read_table(spark, data_dir, "documents")
    snapshots = [dict([*base_rows, *injected_rows])]
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        rows = records(docs)
        snapshots.append(
            {
                row["doc_id"]: row["text"]
                for row in rows
                if row["doc_id"] in snapshots[0]
            }
        )
    changed_ids = [
        {i for i in before if after.get(i) != before[i]}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert changed_ids == [set(range(0, 200, 4)), {301}, {303}, {304}, set()]
    assert snapshots[-1][303] == f"[] {generate_text(303)}"
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_tokens"] > 0
        for row in rows
        if row["text"]
    )
    assert all(row["round_trips"] for row in rows)
    assert [row["token_ids"] for row in rows if row["doc_id"] == 9001] == [[]]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.near_duplicates])
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    result_df = job(spark, get_sample_extract_path("sf0.01"))
    baseline = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == baseline
