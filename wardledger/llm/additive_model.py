"""A generalized additive model with pairwise interactions (GA2M) for binary classification.

The log odds are a sum of lookup table entries: one table per feature, indexed by the feature's bin, and one
per selected feature pair. Training uses cyclic boosting: a shallow tree is fit to one term at a time and added
to that term's table, so the model stays a few kilobytes in size and is easy to plot (Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from wardledger.llm.arrays import sigmoid

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `l2` regularization shrinks the updates of leaves with little data."""

    n_bins: int = 64
    n_pairs: int = 6
    feature_cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.1
    l2: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with per-feature bin `edges` and log-odds lookup `tables` keyed by feature indices."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index for each feature. The outer bins are unbounded, so every value has a bin."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges midway between adjacent values, at quantiles and in the widest gaps, which often separate classes."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = n_bins // 8
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), n_bins - n_gaps + 1)[1:-1]
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    split_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _compute_gain(hist: np.ndarray, l2: float) -> np.ndarray:
    """Compute a leaf's loss reduction from one Newton step, given its summed residuals and Hessians."""
    return hist[0] ** 2 / (hist[1] + l2)


def _find_best_split(hist: np.ndarray, l2: float) -> int:
    left = hist.cumsum(axis=1)
    return 1 + int(
        np.argmax(_compute_gain(left, l2) + _compute_gain(left[:, -1:] - left, l2))
    )


def _fit_feature_tree(hist: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a single-feature tree of the given depth and return the update for each bin."""
    n_bins = hist.shape[1]
    if not depth or n_bins < 2:
        return np.full(n_bins, hist[0].sum() / (hist[1].sum() + l2))
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1, l2)
            for child in np.hsplit(hist, [_find_best_split(hist, l2)])
        ]
    )


def _compute_quadrant_gains(
    hist: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gains left and right of the first feature's split, for every pair of split points."""
    left = hist.cumsum(axis=1).cumsum(axis=2)
    right = left[:, -1:] - left
    return tuple(
        _compute_gain(child, l2) + _compute_gain(child[:, :, -1:] - child, l2)
        for child in (left, right)
    )


def _fit_pair_tree(hist: np.ndarray, l2: float) -> np.ndarray:
    """Return the updates of the best tree that splits on one feature, then splits each child on the other."""
    transposed = hist.transpose(0, 2, 1)
    gains = [
        sum(child.max(axis=1) for child in _compute_quadrant_gains(view, l2))
        for view in (hist, transposed)
    ]
    root_feature = int(gains[1].max() > gains[0].max())
    children = np.split(
        transposed if root_feature else hist,
        [1 + int(gains[root_feature].argmax())],
        axis=1,
    )
    updates = np.vstack(
        [
            np.tile(_fit_feature_tree(child.sum(axis=1), 1, l2), (child.shape[1], 1))
            for child in children
        ]
    )
    return updates.T if root_feature else updates


def _compute_interaction_strength(hist: np.ndarray, l2: float) -> float:
    """Return the extra gain of the best four-quadrant split over the best single-feature split."""
    gains = sum(_compute_quadrant_gains(hist, l2))
    return gains.max() - max(gains[-1].max(), gains[:, -1].max())


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the pairs that best explain the residuals. With no rows, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(column, config.n_bins) for column in features.T],
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_table_shape(term: Term) -> tuple[int, ...]:
        return tuple(len(model.edges[feature]) + 1 for feature in term)

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] for feature in term], get_table_shape(term)
        )

    def build_histogram(indices: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        probabilities = sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        return np.stack(
            [
                np.bincount(indices, weights, np.prod(shape)).reshape(shape)
                for weights in (residuals, hessians)
            ]
        )

    def boost(terms: Sequence[Term], n_cycles: int) -> None:
        cell_indices = {term: get_cell_indices(term) for term in terms}
        for term in n_cycles * list(terms):
            hist = build_histogram(cell_indices[term], get_table_shape(term))
            tree = (
                _fit_feature_tree(hist, 2, config.l2)
                if len(term) == 1
                else _fit_pair_tree(hist, config.l2)
            )
            updates = config.learning_rate * tree
            model.tables[term] = model.tables.get(term, 0) + updates
            log_odds[:] += updates.ravel()[cell_indices[term]]

    def score_interaction(pair: Term) -> float:
        return _compute_interaction_strength(
            build_histogram(get_cell_indices(pair), get_table_shape(pair)), config.l2
        )

    boost([(feature,) for feature in range(len(bins))], config.feature_cycles)
    pairs = sorted(
        combinations(range(len(bins)), 2), key=score_interaction, reverse=True
    )
    boost(pairs[: config.n_pairs], config.pair_cycles)
    return model
