import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    records,
)
from tests.support import create_df, collect_sorted_rows
from wardledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wardledger.llm.vantage_trees import find_close_pairs, find_spanning_edges


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        left = component_by_node.setdefault(a, {a})
        right = component_by_node.setdefault(b, {b})
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, each with a neighbour within Hamming distance 7, plus one dense cluster.

    The cluster holds about a third of all points.
    """
    rng = np.random.default_rng(5)

    def generate_flip_masks(n):
        return np.array(
            [sum(1 << int(b) for b in rng.permutation(64)[: i % 8]) for i in range(n)],
            np.uint64,
        )

    base_points = rng.integers(0, 2**64, 1_000, np.uint64)
    return np.unique(
        np.concatenate(
            [
                base_points,
                base_points ^ generate_flip_masks(1_000),
                base_points[0] ^ generate_flip_masks(1_200),
            ]
        ).view(np.int64)
    )


def find_pairs_brute_force(points, radius):
    left, right = np.nonzero(
        np.triu(
            np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius, 1
        )
    )
    return list(zip(points[left].tolist(), points[right].tolist()))


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(4, None), (4, 200), (1, 64), (7, 400)]
)
def test_find_close_pairs_returns_each_pair_exactly_once(
    spark, points, radius, shard_size
):
    pairs_df = find_close_pairs(
        create_df(spark, "fingerprint long", zip(points.tolist())), radius, shard_size
    )
    assert collect_sorted_rows(pairs_df) == find_pairs_brute_force(points, radius)


def test_spanning_edges_preserve_connected_components_with_fewer_rows(spark, points):
    pairs = find_pairs_brute_force(points, 4)
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, "fingerprint long", zip(points.tolist())),
            4,
            shard_size=400,
        )
    )
    assert find_connected_components(edges) == find_connected_components(pairs)
    assert len(edges) < len(pairs) / 4


def test_groups_match_brute_force(spark):
    base_words = generate_text(0, 600).split()
    near_duplicate_rows = [
        (100 - i, " ".join(base_words[3 * i :] + generate_text(1, 3 * i).split()))
        for i in range(40)
    ]
    duplicate_rows = [
        (200 + i, generate_text(2).upper() if i else generate_text(2))
        for i in range(30)
    ]
    rows = [
        *near_duplicate_rows,
        *duplicate_rows,
        (300, "one two three"),
        (301, "ONE\ttwo\nthree "),
        *EDGE_CASE_DOCUMENTS,
    ]
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    group_by_fingerprint = find_connected_components(
        (a, b)
        for a in set(fingerprints)
        for b in set(fingerprints)
        if (a ^ b).bit_count() <= 4
    )
    ids_by_group = {group: [] for group in group_by_fingerprint.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_group[group_by_fingerprint[fingerprint]] += (
            [] if doc_id is None else [doc_id]
        )
    expected = [
        (
            doc_id,
            fingerprint,
            min(ids_by_group[group_by_fingerprint[fingerprint]], default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    grouped_rows = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in grouped_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(ids_by_group) < len(set(fingerprints)) - 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3_000)
    docs = create_documents_df(
        spark,
        [
            (5, long_text),
            (5, long_text),
            (6, long_text + " end"),
            (None, long_text),
            (5, generate_text(2)),
            (None, generate_text(3)),
            (8, ""),
            (7, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert get_id_text_pairs(records(deduped_df)) == sorted(
        [(5, long_text), (5, generate_text(2)), (None, generate_text(3)), (7, None)],
        key=repr,
    )


def test_empty_input_yields_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )
