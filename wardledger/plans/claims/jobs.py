"""Jobs that run claim analytics on an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.claims import bundles, lifecycle
from wardledger.sources.extracts import read_extract, read_transactions


def latest_claim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's current status and amounts from the weekly reports."""
    return lifecycle.get_current_claim_states(read_extract(spark, data_dir, "claims"))


def claim_first_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payor's first-pass acceptance rate and number of resubmitted denials."""
    return lifecycle.summarize_first_pass_outcomes(
        read_extract(spark, data_dir, "claims")
    )


def claim_resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every claim back through any number of resubmissions to the original."""
    return lifecycle.build_claim_lineage(read_extract(spark, data_dir, "claims"))


def denial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied amounts recovered per payor, to show where resubmission is worthwhile."""
    return lifecycle.summarize_denial_recovery(read_extract(spark, data_dir, "claims"))


def frequent_procedure_sets(
    spark: SparkSession,
    data_dir: str,
    max_codes: int = 4,
    min_claims: int = 5,
    one_claim_in: int = 500,
) -> DataFrame:
    """Find sets of procedures frequently billed on the same claim, as candidates for bundling."""
    return bundles.find_procedure_bundles(
        read_transactions(spark, data_dir), max_codes, min_claims, one_claim_in
    )
