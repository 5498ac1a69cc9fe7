import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows
from wardledger.llm.quality_rules import (
    LikelihoodRatios,
    apply_quality_rules,
    fit_likelihood_ratios,
    mark_trusted,
)

NEUTRAL_RATIOS = LikelihoodRatios([0])


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def compute_base_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def compute_ngram_buckets(text, n_buckets):
    words = [word.encode() for word in split_words(text)]
    unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
    return [
        ngram_hash % n_buckets
        for ngram_hash in unigram_hashes
        + list(map(xxh64_intdigest, words[1:], unigram_hashes))
    ]


def test_base_metrics_match_brute_force(spark):
    twelve_words = " ".join("abcdefghijkl")
    texts = [
        "a\n\n \n \na\na \na\r\n#*$%&|<>!",
        "go " * 8,
        "go " * 9,
        "a b 1 c d 2 e f a b 3 c d 4 e f",
        generate_text(1, 19),
        generate_text(1, 20),
        f"{twelve_words} {generate_text(2, 56)} {twelve_words}",
        f"{twelve_words} {generate_text(2, 55)} {twelve_words}",
        generate_text(3, 9_000) * 2,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result = records(
        apply_quality_rules(
            create_documents_df(spark, rows).withColumn("N_WORDS", lit("stale")),
            NEUTRAL_RATIOS,
        )
    )
    assert get_id_text_pairs(result) == sorted(rows, key=repr)
    for row in result:
        assert compute_base_metrics(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]
    assert [row["kept"] for row in result[4:8]] == [False, True, True, False]


def test_log_ratios_match_brute_force_and_reject_out_of_distribution_text(spark):
    clean_rows = [(i, generate_text(i, 150)) for i in range(200)]
    noisy_rows = [
        (i, generate_text(i, 150).replace(" ", "### ")) for i in range(200, 220)
    ]
    rows = [*clean_rows, *noisy_rows, (None, None), (220, "")]
    n_buckets = 1 << 14
    docs = create_documents_df(spark, rows)
    ratios = fit_likelihood_ratios(
        mark_trusted(docs, docs.where("doc_id < 100")), n_buckets
    )
    scored_df = apply_quality_rules(docs, ratios)

    raw_counts, trusted_counts = (
        Counter(b for _, text in subset for b in compute_ngram_buckets(text, n_buckets))
        for subset in (rows, clean_rows[:100])
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    for row in records(scored_df):
        log_ratios = [
            math.log((trusted_counts[b] + 4) / (raw_counts[b] * trusted_fraction + 4))
            for b in compute_ngram_buckets(row["text"], n_buckets)
        ]
        assert row["log_ratio"] == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=5e-4
        )
        assert row["kept"] == (row["doc_id"] in range(200))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scored_df))


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_mark_trusted_does_not_drop_or_duplicate_rows(spark, max_broadcast):
    docs = create_documents_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    marked_df = mark_trusted(
        docs, create_df(spark, "doc_id long", [(1,), (1,), (None,)]), max_broadcast
    )
    assert collect_sorted_rows(marked_df) == [
        ("a", True),
        ("b", True),
        ("c", False),
        ("d", False),
    ]


def test_empty_corpus_yields_zero_log_ratios(spark):
    empty_df = create_documents_df(spark, [])
    ratios = fit_likelihood_ratios(mark_trusted(empty_df, empty_df), n_buckets=4)
    assert ratios.by_bucket == [0, 0, 0, 0]
    assert records(apply_quality_rules(empty_df, ratios)) == []
