"""Weighted PageRank, run to convergence as repeated joins and aggregations."""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lit,
    when,
    zip_with,
)

from wardledger.operators.joins import lookup
from wardledger.scratch import materialize, materialize_with_metrics
from wardledger.session import session_setting

STEPS_PER_PASS = 8
MAX_PASSES = 100


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the `score` of each distinct `node` from distinct edges (`src`, `dst`) with a positive `weight`.

    Dangling nodes (no outgoing edges) distribute their score uniformly. This scales all scores by the same
    factor, so they are normalized once at the end instead of in every step.

    Each pass runs several power iteration steps, then takes the combination of iterates that minimizes the
    residual (reduced rank extrapolation). This saves half to two thirds of the steps. Only the aggregates
    needed for the extrapolation are collected to the driver.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup(edges, out_weights, ["src"]).select(
        col("src").alias("node"),
        "dst",
        (col("weight") / col("total") * damping).alias("share"),
    )
    # Zero-weight self-loops keep every node and its score history in each step's result.
    links = materialize(transitions.union(nodes.select("node", "node", lit(0.0))))

    # `trail` holds a node's recent scores, oldest first. Its fixed length lets all steps reuse generated code.
    iterates = [col("trail")[step] for step in range(STEPS_PER_PASS + 1)]
    previous_scores = [
        F.max(when(col("node") == col("dst"), score)) for score in iterates[1:]
    ]
    next_iterates = array(
        *previous_scores, F.sum(col("share") * iterates[-1]) + (1 - damping)
    )
    deltas = [after - before for before, after in pairwise(iterates)]
    inner_products = array(
        *[F.sum(a * b) for a, b in combinations_with_replacement(deltas, 2)]
    )
    score_totals = array(*map(F.sum, iterates[1:]))

    scores = nodes.select("node", lit(1.0).alias("score"))
    for _ in range(MAX_PASSES):
        score_history = scores.select(
            "node", array_repeat("score", len(iterates)).alias("trail")
        )
        for _ in range(STEPS_PER_PASS):
            score_history = (
                links.join(score_history, "node")
                .groupBy("dst")
                .agg(next_iterates)
                .toDF("node", "trail")
            )
        with session_setting(
            nodes.sparkSession, "spark.sql.codegen.useIdInClassName", "false"
        ):
            score_history, metrics = materialize_with_metrics(
                score_history, products=inner_products, masses=score_totals
            )
        if metrics.masses[0] is None:
            return scores
        weights, residual_norm = _compute_extrapolation_weights(
            np.array(metrics.products)
        )
        total_score = float(weights @ metrics.masses)
        weighted_scores = zip_with(
            lit([0.0, *weights.tolist()]), "trail", lambda weight, score: weight * score
        )
        scores = score_history.select(
            "node",
            aggregate(weighted_scores, lit(0.0), lambda acc, x: acc + x).alias("score"),
        )
        if residual_norm <= tolerance * np.sqrt(total_score):
            return scores.withColumn("score", col("score") / total_score)
    raise RuntimeError(
        f"PageRank did not converge in {MAX_PASSES * STEPS_PER_PASS} steps"
    )


def _compute_extrapolation_weights(
    inner_products: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the weights, summing to 1, that minimize the residual, along with the residual's norm.

    `inner_products` is the upper triangle of the Gram matrix of the score deltas, in row-major order.
    """
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    gram[np.triu_indices(STEPS_PER_PASS)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(STEPS_PER_PASS)[-1], float(norms[-1])
    ridge = 1e-13 * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(gram / np.outer(norms, norms) + ridge, 1 / norms) / norms
    return weights / weights.sum(), float(weights.sum() ** -0.5)
