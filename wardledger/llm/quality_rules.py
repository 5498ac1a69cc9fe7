"""Quality filtering using heuristic rules and the likelihood ratio of trusted text to raw text.

Unigrams and bigrams are hashed into buckets. The trusted documents and the full corpus each define a
multinomial over the buckets, and a document's score is the mean log ratio of the two over its n-grams (as in
Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Only built-in Spark
expressions are used: counting shuffles one row per bucket per task, and scoring requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.rows import MAX_BROADCAST_IDS, text_or_empty, expand_struct
from wardledger.operators.joins import salted_lookup
from wardledger.scratch import materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Log ratios are stored as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log ratio of trusted to raw probability, in thousandths of a nat."""

    by_bucket: Sequence[int]

    def as_array(self) -> Column:
        """Return the ratios as an array. Spark constant-folds this once; a list literal would be sent per element."""
        return split(lit(",".join(map(str, self.by_bucket))), ",").cast("array<int>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element in each higher-order function."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _drop_last(items: Column, n: int) -> Column:
    return F.slice(items, 1, greatest(size(items) - n, lit(0)))


def _hash_bigrams(words: Column) -> Column:
    return transform(_drop_last(words, 1), lambda word, i: xxhash64(word, words[i + 1]))


def _count_duplicates(items: Column) -> Column:
    return _evaluate_once(items, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_ngram_words(words: Column, bigram_hashes: Column) -> Column:
    """Count words covered by a repeated window. The text sort is skipped unless two windows match on three bigrams."""
    last_bigram_offset = REPEAT_WINDOW - 2
    window_hashes = transform(
        _drop_last(bigram_hashes, last_bigram_offset),
        lambda bigram_hash, i: xxhash64(
            bigram_hash,
            bigram_hashes[i + last_bigram_offset // 2],
            bigram_hashes[i + last_bigram_offset],
        ),
    )
    windows = transform(
        _drop_last(words, REPEAT_WINDOW - 1),
        lambda _, i: struct(
            concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW)).alias("text"),
            i.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["text"] == get(sorted_windows, i - 1)["text"]) | (
                window["text"] == get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    return when(_count_duplicates(window_hashes) == 0, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def _mean_log_ratio(
    words: Column, bigram_hashes: Column, ratios: LikelihoodRatios
) -> Column:
    ratio_lookup = ratios.as_array()
    n_buckets = len(ratios.by_bucket)
    ngram_hashes = concat(transform(words, lambda word: xxhash64(word)), bigram_hashes)
    total = aggregate(
        ngram_hashes,
        lit(0).cast("long"),
        lambda acc, ngram_hash: acc + ratio_lookup[pmod(ngram_hash, n_buckets)],
    )
    return total / greatest(size(words) + size(bigram_hashes), lit(1)) / _UNITS_PER_NAT


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return each document's `text` and a `trusted` flag, true if its `doc_id` is non-null and in `trusted_ids`."""
    ids_df, metrics = materialize_with_metrics(
        trusted_ids.select("doc_id").distinct(), n_ids=F.count("*")
    )
    ids_df = ids_df.withColumn("listed", lit(True))
    texts_df = docs.select("doc_id", "text")
    if metrics.n_ids <= max_broadcast_ids:
        joined_df = texts_df.join(broadcast(ids_df), "doc_id", "left")
    else:
        joined_df = salted_lookup(texts_df, ids_df, ["doc_id"], row_id=["text"])
    return joined_df.select("text", isnotnull("listed").alias("trusted"))


def fit_likelihood_ratios(
    corpus: DataFrame, n_buckets: int = 1 << 18, prior_count: float = 4.0
) -> LikelihoodRatios:
    """Fit the ratios in one pass by counting `text` n-grams over all of `corpus` and over its `trusted` rows.

    A bucket's ratio is its trusted count divided by the count expected under the raw multinomial for the same
    amount of text. `prior_count` is added to both (additive smoothing), which shrinks the log ratios of rare
    buckets towards zero. If there are no trusted words, all log ratios are zero.
    """
    next_word = get("words", col("place") + 1)
    bigram_hash = when(isnotnull(next_word), xxhash64("word", next_word))
    ngrams_df = (
        corpus.select("trusted", _split_words(text_or_empty()).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select(
            "trusted",
            stack(lit(2), when(isnotnull("word"), xxhash64("word")), bigram_hash).alias(
                "gram"
            ),
        )
        .dropna(subset="gram")
    )
    counts_df, metrics = materialize_with_metrics(
        ngrams_df.groupBy(pmod("gram", n_buckets).cast("int").alias("bucket")).agg(
            F.count("*").alias("n_raw"), count_if("trusted").alias("n_trusted")
        ),
        trusted_share=F.sum("n_trusted") / F.sum("n_raw"),
    )
    expected_count = col("n_raw") * (metrics.trusted_share or 0.0)
    log_ratio = log((col("n_trusted") + prior_count) / (expected_count + prior_count))
    by_bucket = [0] * n_buckets
    for bucket, ratio in counts_df.select(
        "bucket", rint(log_ratio * _UNITS_PER_NAT).cast("int")
    ).collect():
        by_bucket[bucket] = ratio
    return LikelihoodRatios(by_bucket)


def apply_quality_rules(
    docs: DataFrame, ratios: LikelihoodRatios, min_log_ratio: float = -0.25
) -> DataFrame:
    """Add quality metrics and filter flags to each document. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters matching `SYMBOL_PATTERN`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once;
    - `base_failed`: fewer than 20 words, or more than 30% of them repeated;
    - `log_ratio`: mean nats per n-gram, about 0 for typical text and lower for text less similar to trusted text;
    - `kept`: the base rules pass and `log_ratio` is at least `min_log_ratio`.

    Null text is treated as empty: all metrics are 0 and `kept` is false. Texts are processed in full, in
    O(n log n) time. Rows are evaluated independently, so duplicate rows get identical results. Input columns
    with these names are replaced.
    """
    text = text_or_empty()

    def build_metrics(words: Column, bigram_hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words, bigram_hashes),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            _mean_log_ratio(words, bigram_hashes, ratios).alias("log_ratio"),
        )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    metrics = _evaluate_once(
        _split_words(text),
        lambda words: _evaluate_once(
            _hash_bigrams(words),
            lambda bigram_hashes: build_metrics(words, bigram_hashes),
        ),
    )
    return expand_struct(docs, metrics).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )
