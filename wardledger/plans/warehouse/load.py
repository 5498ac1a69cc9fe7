"""Load the six warehouse tables from the hospital source systems."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from wardledger.operators import star
from wardledger.operators.census import TransactionProfile
from wardledger.operators.cleaning import clean_patient_rows, clean_transaction_rows
from wardledger.operators.history import merge_history
from wardledger.operators.quality import check_foreign_keys, row_counts
from wardledger.plans.warehouse.model import (
    FOREIGN_KEYS,
    Warehouse,
    get_passthrough_columns,
)
from wardledger.scratch import materialize, scratch_scope
from wardledger.session import run_in_parallel
from wardledger.sources.claim_files import open_claims_folder
from wardledger.sources.extracts import (
    get_hospital_sources,
    unpack_claims_folder,
    unpack_procedure_file,
)
from wardledger.sources.hospitals import (
    Hospital,
    read_all_patients,
    read_all_transactions,
    get_claim_file_markers,
)
from wardledger.sources.procedure_codes import read_procedure_file
from wardledger.sources.tables import StagedLoad, publish_atomically

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised before publishing when a fact table's row count does not match its sources."""


@dataclass(frozen=True)
class Sources:
    """Inputs to a warehouse load. With `multiline_claims`, quoted claim fields may contain line breaks.

    `claim_date_formats` are Spark datetime patterns for claim dates, in addition to the two standard formats.
    """

    hospitals: Sequence[Hospital]
    claims_folder: str
    procedure_file: str
    multiline_claims: bool = True
    claim_date_formats: Sequence[str] = ()


@dataclass(frozen=True)
class LoadReport:
    """Metrics logged by a load: row counts per source, file and union, and counts of orphaned fact rows."""

    row_counts: list[Row]
    missing_keys: list[Row]


def get_extract_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return the sources in an extract folder, unpacking its CSV inputs to files."""
    claims_folder, procedure_file = run_in_parallel(
        spark,
        lambda: unpack_claims_folder(spark, data_dir),
        lambda: unpack_procedure_file(spark, data_dir),
    )
    return Sources(get_hospital_sources(data_dir), claims_folder, procedure_file)


def store_patient_history(
    warehouse: Warehouse, patients: DataFrame, as_of: date
) -> DataFrame:
    """Clean the unified patients, merge them into `dim_patients` and return the updated dimension."""
    merged_history = merge_history(
        warehouse.patient_history(), clean_patient_rows(patients, as_of), as_of
    )
    warehouse.table("dim_patients").replace(merged_history)
    return warehouse.patient_history()


def load_warehouse(
    spark: SparkSession,
    sources: Sources,
    location: str,
    as_of: date,
    on_stored: Callable[[str], None] = lambda table_name: None,
) -> LoadReport:
    """Merge patients into the stored history as of the given date and rebuild the other five tables.

    The history is written first: it never loses rows, so existing facts stay valid. The other surrogate keys
    are regenerated, so those five tables are staged, validated and then published atomically.

    Failures are raised without data loss, and the load is safe to retry because the merge is idempotent.
    `on_stored` is called with the name of each table as it is published.
    """
    warehouse = Warehouse(spark, location)
    staged: dict[str, StagedLoad] = {}
    try:
        with scratch_scope(spark):
            report = _stage_star_tables(warehouse, sources, as_of, staged, on_stored)
        _log_report(report)
        _validate_fact_row_counts(report)
    except Exception as error:
        log.error("the load of %s as of %s failed: %s", location, as_of, error)
        for staged_load in staged.values():
            staged_load.discard()
        raise
    publish_atomically(list(staged.values()))
    for name in sorted(staged):
        on_stored(name)
    return report


def _stage_star_tables(
    warehouse: Warehouse,
    sources: Sources,
    as_of: date,
    staged: dict[str, StagedLoad],
    on_stored: Callable[[str], None],
) -> LoadReport:
    """Write the patient history and stage the other tables, adding each to `staged` as soon as it is written."""
    spark = warehouse.spark
    markers = get_claim_file_markers(sources.hospitals)
    hospitals = run_in_parallel(
        spark, *[partial(hospital.snapshot, spark) for hospital in sources.hospitals]
    )
    patients, raw_transactions = run_in_parallel(
        spark,
        lambda: read_all_patients(spark, hospitals),
        lambda: read_all_transactions(spark, hospitals),
    )
    transactions = clean_transaction_rows(raw_transactions)

    def stage_table(name: str, df: DataFrame) -> None:
        staged[name] = warehouse.table(name).stage(df)

    def update_patients() -> tuple[DataFrame, DataFrame]:
        history = store_patient_history(warehouse, patients, as_of)
        on_stored("dim_patients")
        return history, materialize(star.current_patient_keys(history))

    def read_claims() -> tuple[DataFrame, DataFrame]:
        files = open_claims_folder(
            spark, sources.claims_folder, markers, sources.multiline_claims
        )
        return (
            star.assign_claim_surrogate_keys(
                files.records(), sources.claim_date_formats
            ),
            files.report(),
        )

    def build_dimensions() -> tuple[TransactionProfile, dict[str, DataFrame]]:
        profile = TransactionProfile(transactions)
        procedure_lookup = read_procedure_file(spark, sources.procedure_file)
        dimension_dfs = run_in_parallel(
            spark,
            lambda: materialize(
                star.build_provider_dimension(profile.by("provider_id"))
            ),
            lambda: materialize(
                star.build_procedure_dimension(
                    profile.by("procedure_code"), procedure_lookup
                )
            ),
            lambda: materialize(
                star.build_date_dimension(profile.by(*star.TRANSACTION_DATES))
            ),
        )
        return profile, dict(
            zip(("dim_providers", "dim_procedures", "dim_date"), dimension_dfs)
        )

    (dim_patients, patient_keys), (claims, claim_file_report), (profile, dimensions) = (
        run_in_parallel(spark, update_patients, read_claims, build_dimensions)
    )

    def stage_and_check_fact(
        name: str, build_fact: Callable[[], DataFrame]
    ) -> list[Row]:
        stage_table(name, build_fact())
        tables = {name: staged[name].read(), "dim_patients": dim_patients, **dimensions}
        return check_foreign_keys(tables, FOREIGN_KEYS).collect()

    def build_transaction_fact() -> DataFrame:
        passthrough_columns = get_passthrough_columns(raw_transactions)
        hot_accounts = profile.hot_accounts()
        return star.build_transaction_fact(
            transactions,
            patient_keys,
            **dimensions,
            carried=passthrough_columns,
            hot_accounts=hot_accounts,
        )

    def build_claim_fact() -> DataFrame:
        return star.add_claim_keys(claims, patient_keys, dimensions["dim_date"])

    transaction_fk_checks, claim_fk_checks, counts, *_ = run_in_parallel(
        spark,
        partial(stage_and_check_fact, "fact_transactions", build_transaction_fact),
        partial(stage_and_check_fact, "fact_claims", build_claim_fact),
        lambda: row_counts(
            patients, profile.by("source"), claim_file_report, list(markers)
        ).collect(),
        *[
            partial(stage_table, name, dimension)
            for name, dimension in dimensions.items()
        ],
    )
    return LoadReport(counts, [*transaction_fk_checks, *claim_fk_checks])


def _validate_fact_row_counts(report: LoadReport) -> None:
    source_counts = {
        f"fact_{count.item}": count.n_rows
        for count in report.row_counts
        if count.stage == "union"
    }
    for check in report.missing_keys:
        if check.n_rows != source_counts[check.fact_table]:
            raise RowCountError(
                f"{check.fact_table} has {check.n_rows} rows for {source_counts[check.fact_table]} read"
            )


def _log_report(report: LoadReport) -> None:
    for count in report.row_counts:
        log.info("%s, %s: %d rows", count.stage, count.item, count.n_rows)
    for check in report.missing_keys:
        log.log(
            logging.INFO if check.n_missing == 0 else logging.WARNING,
            "%s.%s: %s of %s rows reach no row of %s",
            check.fact_table,
            check.fact_key,
            check.n_missing,
            check.n_rows,
            check.dim_table,
        )
