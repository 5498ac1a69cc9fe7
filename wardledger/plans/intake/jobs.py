"""Ingestion jobs for the patients, transactions and claims in an extract directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardledger.functions.money import total
from wardledger.operators import cleaning
from wardledger.operators.dedup import deduplicate_with_counts, keep_first
from wardledger.operators.quality import find_rule_violations
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.intake import archive
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize_with_metrics
from wardledger.sources.claim_files import (
    REPORT_COLUMNS,
    summarize_header_usage,
    validate_claim_files,
    open_claims_folder,
)
from wardledger.sources.extracts import (
    get_hospital_sources,
    read_extract,
    read_patients,
    read_transactions,
    unpack_claims_folder,
)
from wardledger.sources.hospitals import read_all_transactions

log = logging.getLogger(__name__)


def clean_patients(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Unify both patient schemas, clean names and phone numbers, and add a business key, age and quality flag.

    An ID used by both hospitals is treated as two distinct patients.
    """
    return cleaning.clean_patient_rows(
        cleaning.deduplicate_patients(read_patients(spark, data_dir)), as_of
    )


def dedup_patients_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on `patient_id` alone, keeping the first hospital's row unchanged and counting dropped rows."""
    return keep_first(
        read_patients(spark, data_dir),
        ["patient_id"],
        ["source"],
        n_dropped=count("*") - 1,
    )


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each patient update has a well-formed email address."""
    return cleaning.mark_valid_emails(
        read_extract(spark, data_dir, "patient_updates").select("update_id", "email")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all transactions and add a business key, coverage, payment status, calendar fields and a row key."""
    return cleaning.clean_transaction_rows(read_transactions(spark, data_dir))


def extract_transactions_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2024, 3, 1),
    last_day: date | None = date(2024, 3, 31),
    date_column: str = "service_date",
) -> DataFrame:
    """Extract transactions in an inclusive date range, or all transactions if either bound is None."""
    return read_all_transactions(
        spark, get_hospital_sources(data_dir), first_day, last_day, date_column
    ).drop("unified_patient_id")


def validate_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a non-positive amount or a missing service date, one row per rule violation."""
    violations = find_rule_violations(read_transactions(spark, data_dir))
    return violations.select(
        "rule", "source", "transaction_id", "patient_id", "service_date", "amount"
    )


def standardize_procedure_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the procedure lookup to trimmed uppercase codes and trimmed title-case descriptions."""
    column_mapping = {
        "cpt_code": "procedure_code",
        "description": "procedure_description",
    }
    return cleaning.standardize_procedures(
        read_extract(spark, data_dir, "procedure_lookup").withColumnsRenamed(
            column_mapping
        )
    )


def read_claims_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the valid claim files by header name and return the main columns as strings."""
    records = open_claims_folder(spark, unpack_claims_folder(spark, data_dir)).records()
    fields = (
        "claim_id",
        "patient_id",
        "service_date",
        "paid_date",
        "claim_amount",
        "remark",
        "batch_no",
    )
    return records.select("file_name", "source", *fields)


def claims_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, rejection reason and record count of each delivered file."""
    return validate_claim_files(read_extract(spark, data_dir, "claim_lines")).select(
        *REPORT_COLUMNS
    )


def claims_heading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers in each hospital's claim files to detect schema drift from dropped or renamed columns.

    The load itself tolerates both: it fills missing columns with nulls and passes unknown columns through.
    """
    return summarize_header_usage(
        validate_claim_files(read_extract(spark, data_dir, "claim_lines"))
    )


def type_claims_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of archived claims, add the source hospital and flag rows with unparseable dates."""
    parsed_claims = archive.parse_claim_reports(read_extract(spark, data_dir, "claims"))
    quality_columns = ("invalid_service_date", "n_unreadable")
    return parsed_claims.select(
        "claim_id", "source", *archive.ARCHIVE_DATES, "claim_amount", *quality_columns
    )


def dedup_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the archived claims and count the occurrences of each row."""
    claims = deduplicate_with_counts(read_extract(spark, data_dir, "claims"))
    claims, metrics = materialize_with_metrics(
        claims, n_removed=total(col("n_copies") - 1)
    )
    log.info("claims: %d duplicate rows removed", metrics.n_removed)
    return claims


def write_partitioned_clustered(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the claims archive partitioned by service date, with files sorted by claim, and summarize each partition."""
    table = Warehouse(spark, location).table("claims_archive", archive.ARCHIVE_LAYOUT)
    return archive.summarize_daily_partitions(
        table.replace(read_extract(spark, data_dir, "claims")).read()
    )
