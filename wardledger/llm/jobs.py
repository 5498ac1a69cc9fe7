"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `<name>.parquet`. Each job reads only the tables it needs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from wardledger.llm import bpe
from wardledger.llm.decontamination import mark_contamination
from wardledger.llm.html_extraction import extract_main_text
from wardledger.llm.quality_classifier import fit_quality_classifier, score_quality
from wardledger.llm.quality_rules import (
    apply_quality_rules,
    fit_likelihood_ratios,
    mark_trusted,
)
from wardledger.llm.rows import text_or_empty, expand_struct
from wardledger.llm.sharding import write_shards
from wardledger.llm.simhash import find_near_duplicate_groups
from wardledger.llm.substring_dedup import find_repeated_passages
from wardledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wardledger.llm.url_filters import (
    ALLOW,
    BLOCK,
    BLOCKLIST_PATTERNS,
    SiteRule,
    build_rule_index,
    apply_url_rules,
)
from wardledger.llm.vocabulary import Vocabulary
from wardledger.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 8
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# Allow and block rules by domain and path prefix. These take precedence over the blocklist patterns.
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_holdout)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using documents labeled high quality as trusted text."""
    docs = _read_documents(spark, data_dir)
    positive_labels = read_table(spark, data_dir, "labels").where(col("quality") == 1)
    evaluated_docs = apply_quality_rules(
        docs, fit_likelihood_ratios(mark_trusted(docs, positive_labels))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% containment over five-word shingles."""
    return mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a digest of the remaining text.

    A passage counts as a duplicate if it is at least 50 bytes long and appears in an earlier document.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    return find_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `data_dir`, excluding the 20% holdout set."""
    return fit_toxicity(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "toxic", _is_toxicity_holdout()
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of `held_out` documents are not trained on and form the test set."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        score_toxicity(docs, train_toxicity(docs, data_dir)),
        _is_toxicity_holdout(),
        TOXICITY_THRESHOLD,
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = _read_documents(spark, data_dir)
    vocabulary = load_vocabulary(tokenizer_dir)
    round_trip = bpe.encode_and_decode(
        spark, vocabulary, bpe.compile_lexicon(docs, vocabulary), packed=True
    )
    return expand_struct(docs, round_trip).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the documents in random order to eight shards (in scratch space by default) and return a manifest.

    `size` includes one separator byte after each text. `law` is the balancing strategy: `rows` means shard row
    counts differ by at most one. `grown_shard` is null because changing the shard count would reassign all rows.
    """
    docs = read_table(spark, data_dir, "documents")
    text = text_or_empty().cast("binary")
    return write_shards(
        docs, location or new_scratch_path(spark, "shards"), N_SHARDS
    ).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, applying the site rules first and then the blocklist patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, build_rule_index([*SITE_RULES, *BLOCKLIST_PATTERNS], pages)
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. Labels of `held_out` documents are not trained on and form the test set."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _in_fold(2, 4)
    model = fit_quality_classifier(
        docs, _read_training_labels(spark, data_dir, "quality", is_holdout)
    )
    return _select_predictions(
        score_quality(docs, model), is_holdout, QUALITY_THRESHOLD
    )
