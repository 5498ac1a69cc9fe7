"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized, which keeps query plans short and limits recomputation after an executor loss
to one iteration. Neighbours are aggregated, never collected, so there is no limit on node degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardledger.scratch import materialize, materialize_with_metrics

JUMPS_PER_PASS = 3


def _hash_priority(node_column: str) -> Column:
    return struct(xxhash64(node_column).alias("lot"), col(node_column).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an edge (`a`, `b`).

    Each component is labelled with one of its nodes. Every iteration contracts each node into the node with
    the lowest hash among itself and its neighbours, and drops fully contracted components. Ordering by hash
    instead of id ensures that even a long chain shrinks by a fraction of its length per iteration.
    """
    contractions = []
    while True:
        canonical_edges = edges.where(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), n_edges=count("*")
        )
        if contractions and not metrics.n_edges:
            break
        contraction = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(_hash_priority("a"), _hash_priority("b")).alias("into"),
            )
            .groupBy("node")
            .agg(F.min("into")["node"].alias("component"))
        )
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(contraction.toDF(endpoint, "into"), endpoint)
                .withColumn(endpoint, col("into"))
                .drop("into")
            )

    labels = contractions.pop()
    for previous_contraction in reversed(contractions):
        labels = previous_contraction.join(
            labels.toDF("component", "into"), "component", "left"
        ).select("node", coalesce("into", "component").alias("component"))
    return labels


def _jump_pointers(unresolved: DataFrame, state: DataFrame) -> DataFrame:
    """Advance each unresolved node along its current ancestor's pointer, setting `arrived` if there is none."""
    pointers = state.select("node", "root", "depth").toDF("root", "further", "distance")
    return unresolved.join(pointers, "root", "left").select(
        "node",
        coalesce("further", "root").alias("root"),
        (col("depth") + zeroifnull("distance")).alias("depth"),
        isnull("further").alias("arrived"),
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` with a `parent`, or nulls if it is in or leads into a cycle.

    A root is a parent that does not appear as a `node` in `edges`. Pointer jumping multiplies the distance
    covered in each iteration. If an iteration resolves no new nodes, the remaining ones can never reach a
    root.
    """
    is_resolved = col("arrived")
    initial_pointers = edges.select(
        "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
    )
    state = materialize(initial_pointers.withColumn("arrived", lit(False)))
    n_resolved = 0
    while True:
        unresolved = state.where(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, state)
        state, metrics = materialize_with_metrics(
            state.where(is_resolved).union(unresolved),
            n_nodes=count("*"),
            n_arrived=count_if(is_resolved),
        )
        if metrics.n_arrived in (n_resolved, metrics.n_nodes):
            return state.select(
                "node",
                *[
                    when(is_resolved, col(name)).alias(name)
                    for name in ("root", "depth")
                ]
            )
        n_resolved = metrics.n_arrived
