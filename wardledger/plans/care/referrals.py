"""Provider referral graph analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, isnotnull, when

from wardledger.functions.money import total
from wardledger.operators.joins import union_by_name
from wardledger.operators.ordering import OrderedGroups
from wardledger.operators.pagerank import page_rank
from wardledger.plans.care.visits import get_dated_visits
from wardledger.scratch import materialize


def compute_referral_centrality(encounters: DataFrame, within_days: int) -> DataFrame:
    """Return each provider's incoming and outgoing referral counts and PageRank `score` in the referral graph.

    A referral is two consecutive visits by a patient to different providers, at most `within_days` apart.
    """
    visits = get_dated_visits(encounters).where(isnotnull("provider_id"))
    is_referral = (col("previous.provider_id") != col("provider_id")) & (
        datediff("encounter_date", "previous.encounter_date") <= within_days
    )
    # Keep non-referral visits with a null `src` so that every provider appears as a node.
    referral_counts = materialize(
        OrderedGroups.of(
            visits, ["patient_key"], ["encounter_date", "encounter_id", "source"]
        )
        .with_previous("provider_id", "encounter_date")
        .rows()
        .groupBy(
            when(is_referral, col("previous.provider_id")).alias("src"),
            col("provider_id").alias("dst"),
        )
        .agg(count_if(is_referral).alias("weight"))
    )
    edges = referral_counts.where(isnotnull("src"))
    incoming = referral_counts.select(
        col("dst").alias("node"), col("weight").alias("n_in")
    )
    outgoing = edges.select(col("src").alias("node"), col("weight").alias("n_out"))
    totals = [total(name).alias(name) for name in ("n_in", "n_out")]
    nodes = union_by_name([incoming, outgoing]).groupBy("node").agg(*totals)
    return nodes.join(page_rank(nodes, edges), "node").withColumnRenamed(
        "node", "provider_id"
    )
