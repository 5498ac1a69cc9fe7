"""Tests for graph and similarity operators against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.rough_extract import generate_dirty_tables
from tests.support import create_df, collect_sorted_rows
from wardledger.operators.graphs import connected_components, find_roots
from wardledger.operators.pagerank import page_rank
from wardledger.operators.similarity import find_similar_texts
from wardledger.plans.care import provider_referral_rank


def test_connected_components_of_chain_star_and_ring(spark):
    chain = range(300)
    star = range(1000, 1200)
    ring = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((star[-1], n) for n in star),
        *pairwise(ring * 2),
        (3000, 3000),
        (3001, None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(chain), list(star), ring]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, "a int, b int", [])).count() == 0


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 260)]
    cycles = [(500, 500), (501, 502), (502, 501), (503, 502)]
    roots_df = find_roots(create_df(spark, "node int, parent int", chain + cycles))
    assert collect_sorted_rows(roots_df) == [(n, 0, n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]


def exact_page_rank(nodes, weights):
    transition_matrix = np.array(
        [[weights.get((src, dst), 0.0) for src in nodes] for dst in nodes]
    )
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


def test_referral_rank_matches_exact_page_rank(spark, rough_extract, small_slices):
    visits_by_patient = defaultdict(list)
    for row in generate_dirty_tables()["encounters"]:
        if None not in (row["patient_id"], row["provider_id"], row["encounter_date"]):
            patient_key = f"{row['source']}_{row['patient_id']}".strip().lower()
            visits_by_patient[patient_key].append(
                (row["encounter_date"], row["encounter_id"], row["provider_id"])
            )
    weights = Counter(
        (previous[2], current[2])
        for visits in visits_by_patient.values()
        for previous, current in pairwise(sorted(visits))
        if previous[2] != current[2] and (current[0] - previous[0]).days <= 30
    )
    providers = sorted(
        {visit[2] for visits in visits_by_patient.values() for visit in visits}
    )

    ranked = collect_sorted_rows(provider_referral_rank(spark, rough_extract))
    assert [row[:3] for row in ranked] == [
        (
            provider,
            sum(weights[src, provider] for src in providers),
            sum(weights[provider, dst] for dst in providers),
        )
        for provider in providers
    ]
    assert [row[3] for row in ranked] == pytest.approx(
        exact_page_rank(providers, weights), rel=1e-8
    )


@pytest.mark.parametrize("weights", [{}, {(0, 1): 1, (1, 0): 5, (2, 0): 1}])
def test_page_rank_of_degenerate_graphs(spark, weights):
    nodes_df = create_df(spark, "node int", [(n,) for n in range(4)])
    edges_df = create_df(
        spark,
        "src int, dst int, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = [score for _, score in collect_sorted_rows(page_rank(nodes_df, edges_df))]
    assert scores == pytest.approx(exact_page_rank(range(4), weights), rel=1e-8)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(2, 1000), (2, 3), (2, 0), (1, 3), (3, 3)]
)
def test_find_similar_texts_matches_brute_force(spark, max_edits, crowded_above):
    rng = random.Random(3)
    left, right = (
        {
            (
                rng.randrange(2),
                "".join(rng.choices("aaé\N{GRINNING FACE}", k=rng.randrange(10))),
            )
            for _ in range(150)
        }
        for _ in range(2)
    )
    all_pairs = [
        (block, a, b, edit_distance(a, b))
        for block, a in left
        for other_block, b in right
        if block == other_block
    ]
    input_dfs = [
        create_df(spark, "block int, text string", rows) for rows in (left, right)
    ]
    matches_df = find_similar_texts(*input_dfs, ["block"], max_edits, crowded_above)
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in all_pairs if pair[3] <= max_edits
    )
