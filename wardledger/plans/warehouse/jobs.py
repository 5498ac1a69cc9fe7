"""Full and single-table warehouse load jobs that read from an extract folder.

In an empty warehouse, a single-table load assigns the same surrogate keys as an initial load.
In a populated warehouse, it preserves and reuses the existing keys.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators import star
from wardledger.operators.cleaning import standardize_procedures
from wardledger.operators.quality import check_foreign_keys
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.warehouse import dimensions
from wardledger.plans.warehouse.load import (
    Sources,
    load_warehouse,
    get_extract_sources,
    store_patient_history,
)
from wardledger.plans.warehouse.model import (
    FOREIGN_KEYS,
    Warehouse,
    get_passthrough_columns,
)
from wardledger.plans.warehouse.reports import (
    summarize_keys,
    summarize_tables,
    read_denormalized_transactions,
)
from wardledger.session import run_in_parallel
from wardledger.sources.claim_files import ClaimFiles, open_claims_folder
from wardledger.sources.extracts import (
    read_extract,
    read_patients,
    read_transactions,
    unpack_claims_folder,
    unpack_procedure_file,
)
from wardledger.sources.procedure_codes import read_procedure_file

log = logging.getLogger(__name__)


class LoadInterruptedError(RuntimeError):
    """Raised to deliberately interrupt a load between two tables."""


def _prepare_refresh(warehouse: Warehouse, data_dir: str) -> Sources:
    """Seed the patient history from the extract folder if the warehouse has none, and return the sources."""
    spark = warehouse.spark
    history = read_extract(spark, data_dir, "patient_history")
    return run_in_parallel(
        spark,
        lambda: get_extract_sources(spark, data_dir),
        lambda: warehouse.adopt_patient_history(history),
    )[0]


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Load all six tables and return a summary with one row per table."""
    warehouse = Warehouse(spark, location)
    load_warehouse(
        spark, get_extract_sources(spark, data_dir), warehouse.location, as_of
    )
    return summarize_tables(warehouse)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Load on top of the existing patient history and return the denormalized transactions."""
    warehouse = Warehouse(spark, location)
    load_warehouse(
        spark, _prepare_refresh(warehouse, data_dir), warehouse.location, as_of
    )
    return read_denormalized_transactions(warehouse)


def resume_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
    stop_after: str = "dim_patients",
) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh after `stop_after`, rerun it and summarize the stored keys.

    The retry relies only on the state that the first attempt persisted.
    """

    def interrupt_load(table_name: str) -> None:
        if table_name == stop_after:
            raise LoadInterruptedError(f"stopped after {table_name}")

    warehouse = Warehouse(spark, location)
    sources = _prepare_refresh(warehouse, data_dir)
    try:
        load_warehouse(
            spark, sources, warehouse.location, as_of, on_stored=interrupt_load
        )
    except LoadInterruptedError:
        log.warning("restarting the failed load of %s", warehouse.location)
    load_warehouse(spark, sources, warehouse.location, as_of)
    return summarize_keys(warehouse, read_extract(spark, data_dir, "patient_history"))


def _build_transaction_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the transaction fact table and the key columns of its four dimensions."""
    transactions = standardize_procedures(read_transactions(spark, data_dir))
    patients, providers, procedures, dates = run_in_parallel(
        spark,
        lambda: star.build_initial_patient_keys(read_patients(spark, data_dir)),
        lambda: star.build_provider_dimension(transactions),
        lambda: star.build_procedure_keys(transactions),
        lambda: star.build_date_dimension(transactions),
    )
    return {
        "dim_patients": patients,
        "dim_providers": providers,
        "dim_procedures": procedures,
        "dim_date": dates,
        "fact_transactions": star.build_transaction_fact(
            transactions, patients, providers, procedures, dates
        ),
    }


def dim_patients_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a patient dimension without history: all raw patient rows with consecutive surrogate keys."""
    return star.build_patient_snapshot_dimension(read_patients(spark, data_dir))


def load_dim_providers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite `dim_providers` with the providers found in transactions."""
    return dimensions.store_providers(
        Warehouse(spark, location), read_transactions(spark, data_dir)
    )


def load_dim_procedures(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite `dim_procedures` with the billed codes and their descriptions from the procedure code file."""
    procedure_lookup = read_procedure_file(
        spark, unpack_procedure_file(spark, data_dir)
    )
    warehouse = Warehouse(spark, location)
    if warehouse.is_referred_to("dim_procedures"):
        dimensions.refresh_procedure_descriptions(warehouse, procedure_lookup)
    return dimensions.store_procedures(
        warehouse, read_transactions(spark, data_dir), procedure_lookup
    )


def load_dim_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite `dim_date` with the visit, service and payment dates found in transactions."""
    return dimensions.store_dates(
        Warehouse(spark, location), read_transactions(spark, data_dir)
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table with patient, provider, procedure and service date keys, without writing it."""
    return _build_transaction_star(spark, data_dir)["fact_transactions"]


def _get_or_create_patient_keys(
    warehouse: Warehouse, data_dir: str, as_of: date
) -> DataFrame:
    """Return the current patient surrogate keys, running an initial load if `dim_patients` does not exist."""
    if not warehouse.table("dim_patients").exists():
        store_patient_history(
            warehouse, read_patients(warehouse.spark, data_dir), as_of
        )
    return star.current_patient_keys(warehouse.patient_history())


def load_fact_transactions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Overwrite `fact_transactions`, partitioned by service date and clustered by claim ID.

    If `location` is set, keys are looked up in its dimensions, which are first extended or, if missing, loaded.
    """
    warehouse = Warehouse(spark, location)
    if location:
        transactions = standardize_procedures(read_transactions(spark, data_dir))
        procedure_lookup = read_extract(spark, data_dir, "procedure_lookup")
        patient_keys, other_dims = run_in_parallel(
            spark,
            lambda: _get_or_create_patient_keys(warehouse, data_dir, as_of),
            lambda: dimensions.store_transaction_dimensions(
                warehouse, transactions, procedure_lookup
            ),
        )
        fact = star.build_transaction_fact(
            transactions,
            patient_keys,
            *other_dims,
            get_passthrough_columns(transactions),
        )
    else:
        fact = fact_transactions(spark, data_dir)
    return (
        warehouse.table("fact_transactions")
        .replace(fact)
        .read()
        .select(*star.TRANSACTION_FACT_COLUMNS)
    )


def _read_claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_claims_folder(spark, unpack_claims_folder(spark, data_dir)).records()


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim fact table with all source columns and its four keys, without writing it."""
    claims, patient_keys, dates = run_in_parallel(
        spark,
        lambda: _read_claim_records(spark, data_dir),
        lambda: star.build_initial_patient_keys(read_patients(spark, data_dir)),
        lambda: star.build_date_dimension(read_transactions(spark, data_dir)),
    )
    return star.build_claim_fact(claims, patient_keys, dates)


def load_fact_claims(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Overwrite `fact_claims` from the claims files. Every CSV column is stored; the main ones are returned.

    If `location` is set, keys are looked up in its dimensions, which are first extended or, if missing, loaded.
    """
    warehouse = Warehouse(spark, location)
    if location:
        claims, patient_keys, dates = run_in_parallel(
            spark,
            lambda: _read_claim_records(spark, data_dir),
            lambda: _get_or_create_patient_keys(warehouse, data_dir, as_of),
            lambda: dimensions.store_dates(
                warehouse, read_transactions(spark, data_dir)
            ),
        )
        fact = star.build_claim_fact(claims, patient_keys, dates)
    else:
        fact = fact_claims(spark, data_dir)
    stored_fact = warehouse.table("fact_claims").replace(fact).read()
    key_columns = (
        "unified_patient_id",
        "patient_sk",
        "service_date_sk",
        "paid_date_sk",
    )
    return stored_fact.select("claim_sk", *star.CLAIM_ORDER, *key_columns)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows that an initial load would produce for each foreign key of both fact tables."""
    tables, claims = run_in_parallel(
        spark,
        lambda: _build_transaction_star(spark, data_dir),
        lambda: ClaimFiles.from_lines(
            read_extract(spark, data_dir, "claim_lines")
        ).records(),
    )
    tables["fact_claims"] = star.add_claim_keys(
        claims, tables["dim_patients"], tables["dim_date"]
    )
    return check_foreign_keys(tables, FOREIGN_KEYS).drop("status")
