"""Quality classifier based on structural text features: length, character distribution and repetition.

The features are vocabulary-independent and are extracted on the executors. The additive model is fitted on a
bounded sample of the small feature vectors, and scoring is a single scan that sums lookup table entries.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardledger.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from wardledger.llm.arrays import RaggedArray, mark_run_starts
from wardledger.llm.rows import sample_labelled_documents, text_or_empty
from wardledger.llm.tasks import make_batched_udf
from wardledger.llm.words import (
    NON_ASCII_BYTES,
    build_byte_mask,
    find_runs,
    hash_ngrams,
    hash_runs,
)

MAX_TRAINING_ROWS = 50_000

_PUNCTUATION = ".,;:?'\"()-"
_WHITESPACE_BYTES = build_byte_mask(string.whitespace)
_UPPERCASE_BYTES = build_byte_mask(string.ascii_uppercase)
_LETTER_BYTES = build_byte_mask(string.ascii_letters) | NON_ASCII_BYTES
_BYTE_CLASSES = {
    "capitals": _UPPERCASE_BYTES,
    "digits": build_byte_mask(string.digits),
    "sentence_marks": build_byte_mask(_PUNCTUATION),
    "symbols": build_byte_mask(string.punctuation) & ~build_byte_mask(_PUNCTUATION),
}
_TERMINAL_PUNCTUATION_BYTES = build_byte_mask(".!?\"'")
_SHORT_WORD_BYTES = 3


def _compute_fraction(rows: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return rows.count(mask) / np.maximum(rows.lengths, 1)


def _compute_duplicate_fraction(rows: RaggedArray) -> np.ndarray:
    return (rows.lengths - rows.distinct().lengths) / np.maximum(rows.lengths, 1)


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the features by name, in model order. Most are fractions, and all are 0 for an empty text."""
    data = RaggedArray.of_bytes(texts)
    word_runs = find_runs(data, ~_WHITESPACE_BYTES[data.values])
    line_runs = find_runs(data, data.values != ord("\n"))
    words = hash_runs(data, word_runs)
    lines = hash_runs(data, line_runs)
    first_bytes = data.values[word_runs.starts]
    last_bytes = data.values[word_runs.starts + word_runs.lengths - 1]
    doc_indices = words.owners()
    return {
        "log_words": np.log1p(words.lengths),
        "log_words_per_line": np.log1p(words.lengths / np.maximum(lines.lengths, 1)),
        "bytes_per_word": np.bincount(doc_indices, word_runs.lengths, len(words))
        / np.maximum(words.lengths, 1),
        **{
            name: _compute_fraction(data, byte_mask[data.values])
            for name, byte_mask in _BYTE_CLASSES.items()
        },
        "short_words": _compute_fraction(
            words, (word_runs.lengths <= _SHORT_WORD_BYTES) & _LETTER_BYTES[first_bytes]
        ),
        "capitalised_words": _compute_fraction(words, _UPPERCASE_BYTES[first_bytes]),
        "words_starting_oddly": _compute_fraction(words, ~_LETTER_BYTES[first_bytes]),
        "words_ending_oddly": _compute_fraction(words, ~_LETTER_BYTES[last_bytes]),
        "stuttered_words": _compute_fraction(
            words, ~(mark_run_starts(words.values) | mark_run_starts(doc_indices))
        ),
        "repeated_words": _compute_duplicate_fraction(words),
        "repeated_pairs": _compute_duplicate_fraction(hash_ngrams(words, range(2))),
        "repeated_phrases": _compute_duplicate_fraction(hash_ngrams(words, range(5))),
        "repeated_lines": _compute_duplicate_fraction(lines),
        "finished_lines": _compute_fraction(
            lines,
            _TERMINAL_PUNCTUATION_BYTES[
                data.values[line_runs.starts + line_runs.lengths - 1]
            ],
        ),
    }


FEATURE_NAMES = tuple(extract_text_features(pa.array([""])))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    return RaggedArray(
        _build_feature_matrix(texts).ravel(),
        len(FEATURE_NAMES) * np.arange(len(texts) + 1),
    ).to_lists()


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the classifier on at most `max_rows` documents selected by `sample_labelled_documents`.

    `labels` has `doc_id` and `label` (1 for high quality). Features are derived from the text only. With no
    labelled documents every text scores 0.5, and with a single class all texts score close to that class.
    """
    features_udf = make_batched_udf(
        docs.sparkSession, _build_feature_lists, "array<double>"
    )
    sample_df = sample_labelled_documents(docs, labels, max_rows).select(
        "doc_id", "label", features_udf(col("text")).alias("features")
    )
    training_table = sample_df.toArrow().sort_by("doc_id")
    features = RaggedArray.of_lists(training_table["features"]).values.reshape(
        -1, len(FEATURE_NAMES)
    )
    return fit_additive_model(features, training_table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace `score`, the predicted probability that the full text is high quality.

    Null text is scored as empty text, using the lowest bin of every feature. Rows are scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: pa.array(
            broadcast_model.value.predict(_build_feature_matrix(texts))
        ),
        "double",
    )
    return docs.withColumn("score", score_udf(text_or_empty()))
