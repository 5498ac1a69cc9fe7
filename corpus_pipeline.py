"""Preprocess raw documents into training token IDs using the `wardledger.llm` operators.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Each result is materialized
as Parquet in shared storage before the next stage starts, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from wardledger.cli import run_jobs_cli
from wardledger.llm import bpe, jobs
from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.rows import text_or_empty
from wardledger.llm.simhash import drop_near_duplicates
from wardledger.llm.substring_dedup import remove_repeated_passages
from wardledger.llm.toxicity import drop_toxic
from wardledger.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the corpus labels. Keep all rows if there are no labels."""
    return drop_toxic(docs, jobs.train_toxicity(docs, sf_dir), jobs.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each SimHash group.

    Null texts and texts with no words form a single group. Duplicate rows also share a group.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents left empty, and recompute `n_chars` if present.

    Null and empty input texts pass through unchanged. `n_chars` is null for null text.
    """
    deduped_df = remove_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `round_trips` (whether the IDs decode back to the text).

    Null and empty texts produce no tokens.
    """
    vocabulary = jobs.load_vocabulary()
    round_trip_col = bpe.encode_and_decode(
        spark, vocabulary, bpe.compile_lexicon(docs, vocabulary)
    )
    ids = col("token_ids.token_ids")
    decoded = col("token_ids.decoded")
    return docs.withColumn("token_ids", round_trip_col).withColumns(
        {
            "token_ids": ids,
            "n_tokens": size(ids).cast("long"),
            "round_trips": decoded == text_or_empty(),
        }
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("bpe_encoding", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the retained documents with cleaned text and token IDs."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_jobs_cli([run], "corpus_pipeline.py", __doc__)
