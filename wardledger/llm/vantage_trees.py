"""Exact search for pairs of 64-bit fingerprints within a given Hamming distance, using vantage-point trees.

Each node splits fingerprints by whether they lie within a boundary distance of its vantage point. By the
triangle inequality, a query only needs to visit both branches if it lies within its search radius of that
boundary (Yianilos, 1993). The top levels of each tree are built from a sample, and their leaves are shards.
Every fingerprint is a member of one shard and is replicated as a query to shards its search radius overlaps.
Each shard's task builds the rest of the tree over its members and queries it.

Distances over all 64 bits concentrate around 32, so a search radius of four would cross two thirds of the boundaries.
The bits are therefore partitioned across enough trees that a close pair differs by at most one bit in at least one
of them. A query then crosses a third of the boundaries, and the cost grows as n^1.4 rather than n^1.75.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from wardledger.llm.arrays import mix64
from wardledger.llm.tasks import apply_per_group, prepare_workers
from wardledger.session import SHUFFLE_PARTITIONS

MIN_SHARD_SIZE = 2_048
MAX_SHARD_SIZE = 500_000
# Fingerprints sampled per shard, up to `MAX_SAMPLE` in total. The sample affects shard boundaries, never the result.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 4_000_000

_ALL_BITS = 2**64 - 1
_MAX_LEAF_SIZE = 128
_NUM_VANTAGE_CANDIDATES = 4
_QUERIES_PER_MEMBER = 3
_QUERY_BATCH_SIZE = 4_096

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance restricted to the bits in `mask`. `reach` is the search radius under this metric."""

    mask: int
    reach: int

    def between(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        return np.bitwise_count((left ^ right) & self.mask)


@dataclass(frozen=True)
class _Node:
    """An internal tree node. Points at most `boundary` from `vantage` belong to `inner`. An integer child is a leaf id."""

    metric: _HammingMetric
    vantage: int
    boundary: int
    inner: _Node | int
    outer: _Node | int


def _build_tree_metrics(radius: int) -> list[_HammingMetric]:
    n_trees = radius // 2 + 1
    return [
        _HammingMetric(
            sum(1 << bit for bit in range(tree_id, 64, n_trees)), radius // n_trees
        )
        for tree_id in range(n_trees)
    ]


def _find_balanced_split(
    points: np.ndarray, metric: _HammingMetric
) -> tuple[int, int, int]:
    """Return the most balanced candidate split as (size of the smaller side, vantage point, boundary)."""
    splits = []
    for vantage in points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)].tolist():
        inner_sizes = np.cumsum(np.bincount(metric.between(points, vantage)))
        smaller_sizes = np.minimum(inner_sizes, len(points) - inner_sizes)
        splits.append((int(smaller_sizes.max()), vantage, int(smaller_sizes.argmax())))
    return max(splits)


def _build_tree(
    points: np.ndarray,
    metric: _HammingMetric,
    radius: int,
    leaf_size: int,
    leaf_ids: Iterator[int],
) -> _Node | int:
    """Build a tree over distinct points. Fall back to all 64 bits where `metric` splits unevenly, as with near-duplicates."""
    if len(points) <= leaf_size:
        return next(leaf_ids)
    for split_metric in (metric, _HammingMetric(_ALL_BITS, radius)):
        n_smaller, vantage, boundary = _find_balanced_split(points, split_metric)
        if 8 * n_smaller >= len(points):
            break
    is_inner = split_metric.between(points, vantage) <= boundary
    children = [
        _build_tree(points[mask], metric, radius, leaf_size, leaf_ids)
        for mask in (is_inner, ~is_inner)
    ]
    return _Node(split_metric, vantage, boundary, *children)


def _route_to_leaves(
    tree: _Node | int, points: np.ndarray, as_queries: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points that belong to it or, if `as_queries`, may have a neighbour in it."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
            continue
        margins = (
            node.metric.between(points[indices], node.vantage).astype(np.int8)
            - node.boundary
        )
        search_radius = node.metric.reach if as_queries else 0
        stack += [
            (node.inner, indices[margins <= search_radius]),
            (node.outer, indices[margins > -search_radius]),
        ]


def _route_to_shards(
    tree: _Node | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard with its members and cross-shard queries. Only a pair's point from the earlier shard is replicated."""
    home_shards = np.empty(len(points), np.int64)
    for shard, indices in _route_to_leaves(tree, points, as_queries=False):
        home_shards[indices] = shard
    for shard, indices in _route_to_leaves(tree, points, as_queries=True):
        yield shard, points[indices[home_shards[indices] == shard]], points[
            indices[home_shards[indices] < shard]
        ]


class _ShardPartitioner:
    """Routes points to tasks using the top levels of the trees.

    To limit skew, a shard with many cross-shard queries splits them across several tasks, each with all its members.
    """

    def __init__(self, sample: np.ndarray, radius: int):
        shard_ids, task_ids = count(), count()
        self._trees = [
            _build_tree(sample, metric, radius, SAMPLE_PER_SHARD, shard_ids)
            for metric in _build_tree_metrics(radius)
        ]
        query_counts = {
            shard: len(queries)
            for tree in self._trees
            for shard, _, queries in _route_to_shards(tree, sample)
        }
        self._tasks = [
            [
                next(task_ids)
                for _ in range(
                    1
                    + query_counts.get(shard, 0)
                    // (_QUERIES_PER_MEMBER * SAMPLE_PER_SHARD)
                )
            ]
            for shard in range(next(shard_ids))
        ]

    def route(self, points: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row per point and destination task."""
        for tree_id, tree in enumerate(self._trees):
            chunks = []
            for shard, members, queries in _route_to_shards(tree, points):
                tasks = np.array(self._tasks[shard], np.int32)
                fingerprints = np.concatenate([np.tile(members, len(tasks)), queries])
                target_tasks = np.concatenate(
                    [np.repeat(tasks, len(members)), tasks[mix64(queries) % len(tasks)]]
                )
                chunks.append(
                    (
                        target_tasks,
                        fingerprints.view(np.int64),
                        np.arange(len(fingerprints)) < len(members) * len(tasks),
                    )
                )
            if chunks:
                target_tasks, fingerprints, is_member = map(
                    np.concatenate, zip(*chunks)
                )
                tree_ids = np.full(len(target_tasks), tree_id, np.int32)
                yield pa.record_batch(
                    {
                        "task": target_tasks,
                        "tree": tree_ids,
                        "fingerprint": fingerprints,
                        "is_member": is_member,
                    }
                )


def _search_shard(
    points: np.ndarray, n_members: int, tree_id: int, radius: int
) -> Pairs:
    """Yield the indices of close pairs that include a shard member and are not found by an earlier tree.

    The first `n_members` entries of `points` are the shard's members.
    """
    *earlier_metrics, metric = _build_tree_metrics(radius)[: tree_id + 1]
    tree = _build_tree(points[:n_members], metric, radius, _MAX_LEAF_SIZE, count())
    members_by_leaf = dict(_route_to_leaves(tree, points[:n_members], as_queries=False))
    for leaf, leaf_queries in (
        _route_to_leaves(tree, points, as_queries=True) if members_by_leaf else ()
    ):
        members = members_by_leaf[leaf]
        for start in range(0, len(leaf_queries), _QUERY_BATCH_SIZE):
            queries = leaf_queries[start : start + _QUERY_BATCH_SIZE]
            matches = np.flatnonzero(
                np.bitwise_count(points[queries, None] ^ points[members]) <= radius
            )
            left = queries[matches // len(members)]
            right = members[matches % len(members)]
            should_emit = (left > right) & (
                metric.between(points[left], points[right]) <= metric.reach
            )
            for earlier_metric in earlier_metrics:
                should_emit &= (
                    earlier_metric.between(points[left], points[right])
                    > earlier_metric.reach
                )
            yield left[should_emit], right[should_emit]


def _build_spanning_forest(pairs: Pairs, n_points: int) -> Pairs:
    """Use union-find to reduce `pairs` to at most one edge per point, preserving connected components."""
    parent = np.arange(n_points)

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while (parent[indices] != indices).any():
            parent[indices] = parent[parent[indices]]
            indices = parent[indices]
        return indices

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    non_roots = np.flatnonzero(parent != np.arange(n_points))
    yield non_roots, find_roots(non_roots)


def _search(
    points_df: DataFrame,
    radius: int,
    shard_size: int | None,
    reduce_pairs: Callable[[Pairs, int], Pairs],
) -> DataFrame:
    if not 0 <= radius < 64:
        raise ValueError(f"a distance is 0 to 63 bits, not {radius}")
    spark = points_df.sparkSession
    points_df = points_df.select("fingerprint").dropna()
    n_points = points_df.count()
    points_per_partition = n_points // int(spark.conf.get(SHUFFLE_PARTITIONS))
    shard_size = shard_size or min(
        max(points_per_partition, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    sample_modulus = max(shard_size // SAMPLE_PER_SHARD, n_points // MAX_SAMPLE + 1)
    sample = (
        points_df.where(pmod(xxhash64("fingerprint"), sample_modulus) == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    prepare_workers(spark)
    broadcast_partitioner = spark.sparkContext.broadcast(
        _ShardPartitioner(np.unique(sample.view(np.uint64)), radius)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_partitioner.value.route(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )

    def search_group(_: int, table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy()
        is_member = table["is_member"].to_numpy()
        members = np.unique(fingerprints[is_member])
        local_points = np.concatenate([members, np.unique(fingerprints[~is_member])])
        pairs = _search_shard(
            local_points.view(np.uint64), len(members), table["tree"][0].as_py(), radius
        )
        endpoints = local_points[
            np.hstack(
                [
                    np.empty((2, 0), int),
                    *map(np.stack, reduce_pairs(pairs, len(local_points))),
                ]
            )
        ]
        return pa.table({"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)})

    routed_df = points_df.mapInArrow(
        route_batches, "task int, tree int, fingerprint long, is_member boolean"
    )
    return apply_per_group([routed_df], "task", search_group, "a long, b long")


def find_close_pairs(
    points_df: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return one row per pair `a` < `b` of distinct `fingerprint` values that differ in at most `radius` bits."""
    return _search(points_df, radius, shard_size, lambda pairs, _: pairs)


def find_spanning_edges(
    points_df: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the result of `find_close_pairs`.

    Each task incrementally reduces its pairs to a spanning forest, so the number of edges for a cluster of
    near-duplicates is roughly linear in its size rather than quadratic.
    """
    return _search(points_df, radius, shard_size, _build_spanning_forest)
