"""A toxicity classifier: logistic regression over hashed n-grams and skip-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Per-coordinate
learning rates let the model learn a rare insult as fast as a common one, and L1 regularization keeps nearly
all weights at exactly zero. Labelled documents are hash-partitioned into shards that train in parallel. Spark
averages their sparse weights, and scoring is a single scan using the broadcast model.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, pmod

from wardledger.llm.arrays import (
    HashIndex,
    RaggedArray,
    sigmoid,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from wardledger.llm.rows import sample_labelled_documents, text_or_empty
from wardledger.llm.tasks import UDF_BATCH_BYTES, apply_per_group, make_batched_udf
from wardledger.llm.words import normalize_texts, hash_ngrams, hash_words
from wardledger.scratch import materialize_with_metrics

# Unigrams, bigrams and 1-skip bigrams. Each type has its own bucket range, so hashes never collide across types.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
BUCKET_BITS = 21
N_FEATURES = len(NGRAM_OFFSETS) << BUCKET_BITS

# Weights are summed as fixed-point integers at this scale, so the model does not depend on task order.
_WEIGHT_SCALE = 1e9
_BIAS_INPUT = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `alpha`, `beta`, `l1` and `l2` are as defined in the FTRL-Proximal paper.

    The model is fitted on at most `max_rows` labelled documents, in shards of about `shard_bytes` of text.
    Each training step drops a `dropout` fraction of the document's features, so the model learns to
    recognise a single insult even though most examples contain several.
    """

    max_rows: int = 40_000
    shard_bytes: int = 16 << 20
    epochs: int = 6
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    dropout: float = 0.4
    prior_count: float = 5.0


def _extract_features(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the sorted, distinct feature ids of each text."""
    word_hashes = hash_words(normalize_texts(texts))
    ngrams_by_type = [hash_ngrams(word_hashes, pattern) for pattern in NGRAM_OFFSETS]
    offsets = lengths_to_offsets(sum(ngrams.lengths for ngrams in ngrams_by_type))
    features = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    for ngram_type, ngrams in enumerate(ngrams_by_type):
        features[concat_ranges(write_offsets, ngrams.lengths)] = (
            ngrams.values >> (64 - BUCKET_BITS)
        ) + (ngram_type << BUCKET_BITS)
        write_offsets = write_offsets + ngrams.lengths
    return RaggedArray(features, offsets).distinct()


class ToxicityModel:
    """A sparse model that stores only nonzero weights: at most `N_FEATURES`, and typically a few thousand."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features = features
        self.weights = weights
        self.bias = bias
        self._index = HashIndex(features.astype(np.uint64))

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_features = _extract_features(texts)
        match_positions, weight_indices = self._index.matches(
            text_features.values.astype(np.uint64)
        )
        text_indices = (
            np.searchsorted(text_features.offsets, match_positions, "right") - 1
        )
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    text_indices, self.weights[weight_indices], len(text_features)
                )
            )
        )


class FtrlProximal:
    """FTRL-Proximal optimizer. Tracks the adjusted gradient sum `z` and squared gradient sum `n` per coordinate."""

    def __init__(self, l1: np.ndarray, training: TrainingConfig):
        self._l1, self._training = l1, training
        self._z = np.zeros(len(l1))
        self._n = np.zeros(len(l1))

    def weights(self, coordinates: np.ndarray) -> np.ndarray:
        """Compute the weights in closed form. A weight is zero unless `|z|` exceeds its L1 penalty."""
        z, config = self._z[coordinates], self._training
        inverse_rates = (config.beta + np.sqrt(self._n[coordinates])) / config.alpha
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self._l1[coordinates], 0)
            / (inverse_rates + config.l2)
        )

    def learn(
        self, coordinates: np.ndarray, feature_values: np.ndarray, label: int
    ) -> None:
        """Apply one update step for a single example. `coordinates` must not contain duplicates."""
        weights = self.weights(coordinates)
        old_n = self._n[coordinates]
        gradients = (sigmoid((weights * feature_values).sum()) - label) * feature_values
        new_n = old_n + gradients**2
        self._z[coordinates] += (
            gradients
            - (np.sqrt(new_n) - np.sqrt(old_n)) / self._training.alpha * weights
        )
        self._n[coordinates] = new_n


def _compute_log_count_ratios(
    examples: list[np.ndarray], labels: list[int], prior_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in at least two examples, and the absolute log-count ratio of each.

    The ratio (Wang and Manning, 2012) measures how unevenly a feature is distributed between the classes. Using it as
    the feature value stops the thousands of ordinary words in a toxic document from absorbing the weight of its few insults.
    """
    counts = np.zeros((2, N_FEATURES), np.min_scalar_type(len(examples)))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    feature_ids = np.flatnonzero(counts[0] + counts[1] > 1)
    counts = counts[:, feature_ids]
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + prior_count)
    return feature_ids, np.abs(log_toxic - log_clean)


def _train_shard(shard: int, rows: pa.Table, training: TrainingConfig) -> pa.Table:
    """Train on one shard and return its nonzero weights, rescaled for binary features. The bias is feature `N_FEATURES`."""
    rows = rows.sort_by("doc_id")
    texts = rows["text"]
    labels = rows["label"].to_pylist()
    sizes = pc.binary_length(texts).to_numpy()
    examples = [
        features
        for batch in iter_batch_slices(sizes, UDF_BATCH_BYTES)
        for features in _extract_features(texts[batch])
    ]
    feature_ids, feature_values = _compute_log_count_ratios(
        examples, labels, training.prior_count
    )
    feature_to_coordinate = np.full(N_FEATURES, -1, np.int32)
    feature_to_coordinate[feature_ids] = np.arange(len(feature_ids))
    examples = [
        coordinates[coordinates >= 0]
        for coordinates in map(feature_to_coordinate.take, examples)
    ]

    bias_index = len(feature_ids)
    feature_values = np.append(feature_values, _BIAS_INPUT)
    optimizer = FtrlProximal(
        np.append(np.full(len(feature_ids), training.l1), 0.0), training
    )
    rng = np.random.default_rng(shard)
    for _ in range(training.epochs):
        for row in rng.permutation(len(examples)):
            active_coordinates = np.append(
                examples[row][rng.random(len(examples[row])) >= training.dropout],
                bias_index,
            )
            optimizer.learn(
                active_coordinates, feature_values[active_coordinates], labels[row]
            )
    weights = np.rint(
        optimizer.weights(np.arange(len(feature_values)))
        * feature_values
        * _WEIGHT_SCALE
    ).astype(np.int64)
    return pa.table(
        {
            "feature": np.append(feature_ids, N_FEATURES)[weights != 0],
            "weight": weights[weights != 0],
        }
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the `docs` selected by `sample_labelled_documents`. `labels` has `doc_id` and `label` (1 for toxic).

    Features come from the text only. With no labelled documents every text scores 0.5, and with a single class
    all texts score close to that class's label.
    """
    sample_df, metrics = materialize_with_metrics(
        sample_labelled_documents(docs, labels, training.max_rows),
        n_bytes=F.sum(octet_length("text")),
    )
    n_shards = math.ceil((metrics.n_bytes or 1) / training.shard_bytes)
    sharded_df = sample_df.withColumn("shard", pmod(F.hash("doc_id"), n_shards))
    weights_df = apply_per_group(
        [sharded_df],
        "shard",
        partial(_train_shard, training=training),
        "feature long, weight long",
    )
    totals = (
        weights_df.groupBy("feature")
        .agg(F.sum("weight").alias("total"), count("*").alias("n_shards"))
        .toArrow()
    )
    features, weight_sums, n_shards = (
        column.to_numpy() for column in totals.sort_by("feature").columns
    )
    # Every non-empty shard emits a bias, so the maximum count is the number of shards that were trained.
    weights = weight_sums / _WEIGHT_SCALE / n_shards.max(initial=1)
    is_bias = features == N_FEATURES
    return ToxicityModel(
        features[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def _score_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_batched_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the text as a whole is toxic.

    Texts that are null or contain no words are scored from the bias alone. Rows are scored independently.
    """
    return docs.withColumn("score", _score_toxicity(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at most `max_score`, unchanged. By default, a model fitted on no data drops no rows."""
    return docs.where(_score_toxicity(docs.sparkSession, model) <= max_score)
