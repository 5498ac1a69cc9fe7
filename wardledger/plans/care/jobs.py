"""Jobs that run visit analytics on an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.care import referrals, revenue_cycle, visits
from wardledger.plans.warehouse.model import Warehouse
from wardledger.sources.extracts import read_extract, read_transactions
from wardledger.sources.tables import TableLayout


def readmissions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Compute inpatient readmission rates by department and quarter."""
    return visits.compute_readmission_rates(
        read_extract(spark, data_dir, "encounters"), within_days
    )


def care_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Group each patient's visits into episodes of care, split at long gaps, and total each episode's charges."""
    encounters = read_extract(spark, data_dir, "encounters")
    return visits.build_care_episodes(
        encounters, read_transactions(spark, data_dir), max_gap_days
    )


def patient_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first visit."""
    return visits.compute_cohort_retention(read_extract(spark, data_dir, "encounters"))


def provider_referral_rank(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Rank providers by their centrality in the referral graph."""
    return referrals.compute_referral_centrality(
        read_extract(spark, data_dir, "encounters"), within_days
    )


def visit_revenue_cycle(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite `fact_visits`, which tracks each visit's progress from charge entry to payment.

    The table is partitioned by month, with a separate partition for visits with a null date.
    """
    encounters, claims = (
        read_extract(spark, data_dir, table) for table in ("encounters", "claims")
    )
    fact_visits = revenue_cycle.build_visit_milestones(
        encounters, read_transactions(spark, data_dir), claims
    )
    layout = TableLayout(
        partition_by="encounter_date",
        cluster_by=("source", "encounter_id"),
        grain="month",
    )
    return (
        Warehouse(spark, location)
        .table("fact_visits", layout)
        .replace(fact_visits)
        .read()
        .select(*fact_visits.columns)
    )
