"""Job entry points that run the audits on an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.functions.identity import HOSPITALS
from wardledger.operators.joins import union_by_name
from wardledger.operators.quality import profile_columns, row_counts
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.audits import charges, completeness, providers, reconciliation
from wardledger.plans.incremental.transactions import (
    prepare_baseline,
    get_current_transactions,
)
from wardledger.plans.warehouse import load_fact_transactions
from wardledger.plans.warehouse.model import Warehouse
from wardledger.plans.warehouse.reports import read_back_transactions
from wardledger.sources.claim_files import validate_claim_files
from wardledger.sources.extracts import (
    get_hospital_sources,
    read_extract,
    read_patients,
    read_transactions,
)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source, accepted claims file and union, as well as duplicate patient ids."""
    claim_files = validate_claim_files(read_extract(spark, data_dir, "claim_lines"))
    transaction_counts = read_transactions(spark, data_dir).groupBy("source").count()
    return row_counts(
        read_patients(spark, data_dir), transaction_counts, claim_files, HOSPITALS
    )


def profile_transaction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hospital's transaction columns: nulls, distinct values, top value frequency and padding."""
    return union_by_name(
        profile_columns(hospital.transactions(spark)).select(
            lit(hospital.name).alias("source"), "*"
        )
        for hospital in get_hospital_sources(data_dir)
    )


def patient_field_quality(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count each hospital's missing, blank and invalid patient fields, to show what registration staff should fix.

    `data_quality_flag` only marks a record as incomplete; this audit names the fields and also detects placeholders.
    """
    return completeness.profile_field_completeness(
        read_patients(spark, data_dir), as_of
    )


def reconcile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's last reported amount with the charges billed under it."""
    claims = read_extract(spark, data_dir, "claims")
    return reconciliation.reconcile_claims_with_charges(
        claims, read_transactions(spark, data_dir)
    )


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List charges that are missing, extra or mismatched in the warehouse compared with the current source data.

    The source data is the extract with the update feed applied. The fact table is loaded first if it does not
    exist; the audit itself is read-only.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.table("fact_transactions").exists():
        load_fact_transactions(spark, data_dir, warehouse.location)
    baseline = prepare_baseline(read_transactions(spark, data_dir))
    current = get_current_transactions(
        baseline, read_extract(spark, data_dir, "transaction_updates")
    )
    return reconciliation.reconcile_star_with_sources(
        read_back_transactions(warehouse, "unified_patient_id"), current
    )


def encounter_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled visits, charges without a visit, and charges whose patient does not match the visit's."""
    encounters = read_extract(spark, data_dir, "encounters")
    return reconciliation.reconcile_visits_with_charges(
        encounters, read_transactions(spark, data_dir)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges duplicated under a different transaction id, each with the id of the earliest entry."""
    return charges.find_duplicate_charges(read_transactions(spark, data_dir))


def charge_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5.0
) -> DataFrame:
    """Flag charges far above the median for the same hospital and procedure, such as data entry errors."""
    return charges.find_outlier_charges(read_transactions(spark, data_dir), factor)


def audit_sample(
    spark: SparkSession, data_dir: str, per_provider: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of charges, stratified by provider, with sampling weights."""
    return charges.sample_per_provider(
        read_transactions(spark, data_dir), per_provider, seed
    )


def provider_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by how far their prices, procedure mix and denials deviate from their peers'."""
    return providers.score_providers(
        read_transactions(spark, data_dir), read_extract(spark, data_dir, "providers")
    )
