"""Derive each claim's current state and resubmission lineage from the weekly claim reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from wardledger.functions.money import to_cents, total
from wardledger.functions.text import normalize_text
from wardledger.operators.graphs import find_roots
from wardledger.operators.joins import lookup
from wardledger.scratch import materialize

ACCEPTED_STATUSES = ("paid", "partial")


def _prepare_claim_reports(claims: DataFrame) -> DataFrame:
    return claims.where(isnotnull("claim_id")).withColumn(
        "status", normalize_text("claim_status")
    )


def _latest_report_agg() -> Column:
    """Return an aggregate that selects the latest report by `received_at`, using the other fields as tie-breakers."""
    return F.max(struct("received_at", "paid_amount", "claim_amount", "status")).alias(
        "last"
    )


def get_current_claim_states(claims: DataFrame) -> DataFrame:
    """Return one row per claim with its latest status and amounts and the time it was first reported."""
    states = (
        _prepare_claim_reports(claims)
        .groupBy("claim_id")
        .agg(
            _latest_report_agg(),
            F.min("received_at").alias("first_received_at"),
            count_distinct("file_name").alias("n_files"),
        )
    )
    latest_cols = [
        f"last.{name}"
        for name in ("status", "claim_amount", "paid_amount", "received_at")
    ]
    return states.select("claim_id", *latest_cols, "first_received_at", "n_files")


def summarize_first_pass_outcomes(claims: DataFrame) -> DataFrame:
    """Count the original claims per payor that were accepted, denied, and resubmitted after denial."""
    reports = _prepare_claim_reports(claims)
    original_claims = (
        reports.groupBy("claim_id")
        .agg(
            _latest_report_agg(),
            F.min("payor_id").alias("payor_id"),
            count("prior_claim_id").alias("n_priors"),
        )
        .where(col("n_priors") == 0)
    )
    resubmitted_claims = (
        reports.where(isnotnull("prior_claim_id"))
        .groupBy(col("prior_claim_id").alias("claim_id"))
        .agg(lit(True).alias("resubmitted"))
    )
    status = col("last.status")
    return (
        original_claims.join(resubmitted_claims, "claim_id", "left")
        .groupBy("payor_id")
        .agg(
            count("*").alias("n_claims"),
            count_if(status.isin(*ACCEPTED_STATUSES)).alias("n_accepted"),
            count_if(status == "denied").alias("n_denied"),
            count_if((status == "denied") & col("resubmitted")).alias("n_resubmitted"),
        )
        .withColumn(
            "first_pass_rate",
            try_divide("n_accepted", col("n_accepted") + col("n_denied")),
        )
    )


def _with_root_claims(claims: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per claim with its `parent`, `root_claim_id`, `depth` and the `aggregates` of its reports."""
    parent = F.min("prior_claim_id").alias("parent")
    nodes = materialize(
        _prepare_claim_reports(claims)
        .groupBy(col("claim_id").alias("node"))
        .agg(parent, *aggregates)
    )
    edges = nodes.join(nodes.select(col("node").alias("parent")), "parent", "left_semi")
    is_root = isnull("has_parent")
    return (
        nodes.join(
            find_roots(edges).withColumn("has_parent", lit(True)), "node", "left"
        )
        .withColumns(
            {
                "root_claim_id": when(is_root, col("node")).otherwise(col("root")),
                "depth": when(is_root, 0).otherwise(col("depth").cast("int")),
            }
        )
        .withColumnRenamed("node", "claim_id")
    )


def build_claim_lineage(claims: DataFrame) -> DataFrame:
    """Return each claim's root claim, its resubmission depth and the number of claims that share that root.

    A chain is `broken` if its root references a prior claim that is missing from the archive. Claims whose
    lineage contains a cycle are `looped` and have no root.
    """
    lineage = _with_root_claims(claims)
    is_orphan = (col("depth") == 0) & isnotnull("parent")
    chain_stats = lineage.groupBy("root_claim_id").agg(
        count("*").alias("n_family"), bool_or(is_orphan).alias("broken")
    )
    return lookup(lineage, chain_stats, ["root_claim_id"]).select(
        "claim_id",
        "root_claim_id",
        "depth",
        "n_family",
        "broken",
        isnull("root_claim_id").alias("looped"),
    )


def summarize_denial_recovery(claims: DataFrame) -> DataFrame:
    """Summarize each payor's denied original claims and the amounts recovered across all their resubmissions.

    A denial is recovered if any descendant claim is currently paid in full or in part.
    """
    is_original = isnull("parent")
    is_recovery = ~is_original & col("last.status").isin(*ACCEPTED_STATUSES)
    denied_chains = (
        _with_root_claims(
            claims, _latest_report_agg(), F.min("payor_id").alias("payor_id")
        )
        .where(~is_original | (col("last.status") == "denied"))
        .groupBy("root_claim_id")
        .agg(
            F.max(when(is_original, col("payor_id"))).alias("payor_id"),
            F.max(when(is_original, to_cents("last.claim_amount"))).alias(
                "denied_cents"
            ),
            count_if(~is_original).alias("n_resubmissions"),
            F.sum(when(is_recovery, to_cents("last.paid_amount"))).alias(
                "recovered_cents"
            ),
        )
        .where(isnotnull("denied_cents"))
    )
    return (
        denied_chains.groupBy("payor_id")
        .agg(
            count("*").alias("n_denied"),
            count_if(col("n_resubmissions") > 0).alias("n_pursued"),
            count("recovered_cents").alias("n_recovered"),
            *[
                total(name).alias(name)
                for name in ("n_resubmissions", "denied_cents", "recovered_cents")
            ],
        )
        .withColumn("success_rate", try_divide("n_recovered", "n_pursued"))
    )
