import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    create_labels_df,
    generate_text,
    records,
)
from tests.support import collect_sorted_rows
from wardledger.llm.additive_model import BoostingConfig, fit_additive_model
from wardledger.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    extract_text_features,
)
from wardledger.llm.rows import sample_labelled_documents
from wardledger.llm.toxicity import (
    FtrlProximal,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Synthetic insults used only for testing.
TOXIC_WORDS = ["grobnik", "Snarfle", "dunkwit", "flarp!"]


def generate_text_with_insertions(seed, *insertions):
    words = generate_text(seed).split()
    rng = random.Random(seed)
    for insertion in insertions:
        words.insert(rng.randrange(len(words)), insertion)
    return " ".join(words)


def test_toxicity_model_learns_sparse_weights_from_unigrams_and_skip_grams(spark):
    def make_text(i):
        if i % 8 == 0:
            return generate_text_with_insertions(
                i, *random.Random(i).sample(TOXIC_WORDS, 2)
            )
        return (
            generate_text_with_insertions(i, f"you w{i} turnip")
            if i % 8 == 1
            else generate_text_with_insertions(i, f"turnip w{i} you")
        )

    docs = create_documents_df(
        spark,
        [
            *((i, make_text(i)) for i in range(1_000)),
            (2_000, generate_text(1, 50_000) + " grobnik SNARFLE"),
        ],
    )
    labels_df = create_labels_df(spark, [(i, int(i % 8 < 2)) for i in range(800)])
    config = TrainingConfig(shard_bytes=250_000)
    model = fit_toxicity(docs, labels_df, config)
    held_out_rows = records(score_toxicity(docs.where("doc_id >= 800"), model))
    assert (
        sum((row["score"] >= 0.5) != (row["doc_id"] % 8 < 2) for row in held_out_rows)
        <= 1
    )
    assert held_out_rows[-1]["score"] > 0.5
    assert len(model.weights) < 500
    assert (
        fit_toxicity(docs.repartition(5), labels_df, config).weights.tolist()
        == model.weights.tolist()
    )


def test_ftrl_updates_match_closed_form():
    optimizer = FtrlProximal(
        np.array([0.0, 2.0]), TrainingConfig(alpha=1, beta=1, l2=0)
    )
    indices = np.arange(2)
    optimizer.learn(indices, np.ones(2), 1)
    assert optimizer.weights(indices) == pytest.approx([0.5 / 1.5, 0])
    optimizer.learn(indices, np.ones(2), 1)
    gradient = 1 - 1 / (1 + math.exp(-1 / 3))
    assert optimizer.weights(indices) == pytest.approx(
        [1 / 3 + gradient / (1 + math.hypot(0.5, gradient)), 0]
    )


def test_quality_classifier_detects_corrupted_text(spark):
    # Corrupt some texts to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 12,
    ]
    rows = [(i, generate_text(i, 40 + i % 90)) for i in range(700)]
    docs = create_documents_df(
        spark,
        [(i, corruptions[i % 10](text) if i % 10 < 3 else text) for i, text in rows],
    )
    model = fit_quality_classifier(
        docs, create_labels_df(spark, [(i, int(i % 10 >= 3)) for i in range(500)])
    )
    for row in records(score_quality(docs.where("doc_id >= 500"), model)):
        assert (row["score"] >= 0.7) == (row["doc_id"] % 10 >= 3)


def test_text_features_match_hand_computed_values():
    features = extract_text_features(
        pa.array(["Go go go 42!\nGo go go 42!\nstop", None])
    )
    assert all(values[1] == 0 for values in features.values())
    expected = {
        "digits": 4 / 30,
        "stuttered_words": 2 / 9,
        "repeated_words": 5 / 9,
        "finished_lines": 2 / 3,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).normal(size=(3_000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    accuracy = {}
    for n_pairs in (0, 1):
        model = fit_additive_model(
            features[:2_000], labels[:2_000], BoostingConfig(n_pairs=n_pairs)
        )
        accuracy[n_pairs] = np.mean(
            (model.predict(features[2_000:]) > 0.5) == labels[2_000:]
        )
    assert (1, 3) in model.tables
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity, score_toxicity), (fit_quality_classifier, score_quality)],
)
def test_handles_edge_cases_and_missing_labels(spark, fit, score):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "score", lit("stale")
    )
    model = fit(
        docs,
        create_labels_df(
            spark,
            [
                (9001, 1),
                (9002, 0),
                (9006, 0),
                (9008, 1),
                (9008, 0),
                (None, 1),
                (9004, None),
            ],
        ),
    )
    scored_rows = records(score(docs, model))
    assert get_id_text_pairs(scored_rows) == sorted(EDGE_CASE_DOCUMENTS, key=repr)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if not row["text"]}) == 1

    untrained_model = fit(create_documents_df(spark, []), create_labels_df(spark, []))
    assert {row["score"] for row in records(score(docs, untrained_model))} == {0.5}
    assert records(score(create_documents_df(spark, []), model)) == []


def test_drop_toxic_keeps_all_rows_without_labels(spark):
    docs = create_documents_df(spark, [(1, generate_text(1)), (2, None)])
    assert (
        len(records(drop_toxic(docs, fit_toxicity(docs, create_labels_df(spark, [])))))
        == 2
    )


def test_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = create_documents_df(spark, [(i % 20, str(i)) for i in range(200)])
    sample = collect_sorted_rows(
        sample_labelled_documents(
            docs,
            create_labels_df(spark, [(i % 20, i // 20) for i in range(40)]),
            max_rows=7,
        )
    )
    assert len(sample) == 7 and {label for _, label, _ in sample} == {1}
