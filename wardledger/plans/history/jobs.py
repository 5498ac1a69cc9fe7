"""Jobs that load, query and maintain the patient history from an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger import schemas
from wardledger.operators.cleaning import clean_patient_rows
from wardledger.operators.history import (
    PATIENT_DIMENSION,
    detect_changes,
    prepare_history,
)
from wardledger.operators.ordering import add_row_numbers
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.history import point_in_time, upkeep
from wardledger.plans.history.updates import (
    get_latest_daily_updates,
    build_versions_from_updates,
)
from wardledger.plans.warehouse.load import store_patient_history
from wardledger.plans.warehouse.model import STAR_TABLES, Warehouse
from wardledger.scratch import materialize
from wardledger.sources.extracts import read_extract, read_patients, read_transactions

_VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current")


def _read_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_history(read_extract(spark, data_dir, "patient_history"))


def first_patient_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Initialize `dim_patients` from the cleaned patient extracts, merging into any existing history at `location`."""
    return store_patient_history(
        Warehouse(spark, location), read_patients(spark, data_dir), as_of
    )


def merge_patient_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Merge the cleaned patient extracts into the existing history: expire changed versions and insert new ones."""
    warehouse = Warehouse(spark, location)
    warehouse.adopt_patient_history(read_extract(spark, data_dir, "patient_history"))
    return store_patient_history(warehouse, read_patients(spark, data_dir), as_of)


def detect_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: classify each patient as new, changed or unchanged and list the changed columns."""
    batch = clean_patient_rows(read_patients(spark, data_dir), EXTRACT_DATE)
    changes = detect_changes(_read_prepared_history(spark, data_dir), batch)
    return changes.select("patient_key", "change_type", "changed_columns", "current_sk")


def backfill_patient_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill an empty `dim_patients` from the full update feed in one batch, with the same result as daily loads."""
    warehouse = Warehouse(spark, location)
    daily_updates = get_latest_daily_updates(
        read_extract(spark, data_dir, "patient_updates").drop("email")
    )
    versions = materialize(
        build_versions_from_updates(warehouse.patient_history(), daily_updates)
    )
    history = add_row_numbers(versions, ["effective_date", "patient_key"], "patient_sk")
    table = warehouse.table("dim_patients").load_if_empty(
        history.select(*schemas.PATIENT_HISTORY.names, "update_id")
    )
    stored = PATIENT_DIMENSION.keyed(table.read())
    return stored.select(
        "patient_sk",
        "patient_key",
        "version",
        "update_id",
        "phone_number",
        "address",
        *_VALIDITY_COLUMNS
    )


def patients_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Return patient names and contact details as of the start of the given day."""
    output_cols = (
        "patient_sk",
        "version",
        "first_name",
        "last_name",
        "phone_number",
        "address",
        "effective_date",
    )
    history = read_extract(spark, data_dir, "patient_history").select(
        "unified_patient_id", "expiry_date", *output_cols
    )
    return point_in_time.get_versions_as_of(history, day).select(
        "patient_key", *output_cols
    )


def transactions_at_patient_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the patient version valid on its service date, with a reason for unmatched rows."""
    history = read_extract(spark, data_dir, "patient_history")
    return point_in_time.join_versions_at_service_date(
        read_transactions(spark, data_dir), history
    )


def audit_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with SCD2 violations, such as multiple or missing current rows, gaps and overlaps."""
    return upkeep.find_scd2_violations(_read_prepared_history(spark, data_dir))


def repair_patient_history(
    spark: SparkSession, data_dir: str, location: str | None = None, reopen: bool = True
) -> DataFrame:
    """Rewrite the validity intervals in `dim_patients` so that the history passes the audit.

    No rows or surrogate keys are added or removed, so fact table references stay valid. Current values remain
    current. If `reopen` is set, the latest version is reopened for any patient without a current version.
    """
    warehouse = Warehouse(spark, location)
    table = warehouse.table("dim_patients")
    history = (
        warehouse.patient_history()
        if table.exists()
        else _read_prepared_history(spark, data_dir)
    )
    repaired = table.replace(upkeep.repair_scd2_history(history, reopen)).read()
    return repaired.select(
        "patient_sk", "unified_patient_id", "address", *_VALIDITY_COLUMNS, "version"
    )


def compact_patient_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge adjacent unchanged versions and return a mapping from old to retained surrogate keys.

    The compacted history is written to `dim_patients_compacted`; fact tables still reference the original.
    """
    compaction = upkeep.compact(_read_prepared_history(spark, data_dir))
    Warehouse(spark, location).table(
        "dim_patients_compacted", STAR_TABLES["dim_patients"]
    ).replace(compaction.history)
    return compaction.key_map


def patient_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log with the date, old value and new value of each change to a tracked field."""
    return upkeep.build_change_log(_read_prepared_history(spark, data_dir))
