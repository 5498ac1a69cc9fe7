"""Tests for warehouse load guarantees: consistency, idempotency and failure recovery."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.rough_extract import generate_dirty_tables
from tests.support import create_df, collect_sorted_rows, write_extract
from wardledger import schemas
from wardledger.functions.text import normalize_text
from wardledger.operators import star
from wardledger.operators.quality import check_foreign_keys
from wardledger.plans import EXTRACT_DATE, audits, incremental
from wardledger.plans.history import merge_patient_history
from wardledger.plans.incremental.facts import apply_changes
from wardledger.plans.warehouse import jobs
from wardledger.plans.warehouse.load import (
    RowCountError,
    load_warehouse,
    get_extract_sources,
)
from wardledger.plans.warehouse.model import FOREIGN_KEYS, STAR_TABLES, Warehouse
from wardledger.plans.warehouse.reports import count_facts_per_patient_version
from wardledger.sources.extracts import get_hospital_sources, read_transactions
from wardledger.sources.tables import (
    Table,
    publish_atomically,
    read_consistent_snapshot,
)


def collect_star_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.table(name).read()) for name in STAR_TABLES
    }


@pytest.fixture(scope="module")
def sources(spark, rough_extract):
    return get_extract_sources(spark, rough_extract)


@pytest.fixture
def loaded(spark, sources, tmp_path):
    load_warehouse(spark, sources, str(tmp_path / "warehouse"), EXTRACT_DATE)
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_load_is_idempotent(spark, sources, loaded, caplog):
    before = collect_star_tables(loaded)
    with caplog.at_level(logging.INFO, "wardledger"):
        load_warehouse(spark, sources, loaded.location, date(2025, 1, 2))
    assert collect_star_tables(loaded) == before
    assert list(Path(loaded.location).glob("dim_patients/*/effective_day=2025-01-01"))
    assert list(Path(loaded.location).glob("fact_claims/*/service_date=2024-01-31"))
    for line in (
        "transactions, hospital_a: 360 rows",
        "cut_off.csv skipped",
        "fact_claims.paid_date_sk",
    ):
        assert line in caplog.text


def test_failed_load_leaves_star_schema_consistent_and_can_be_retried(
    spark, sources, loaded, tmp_path, monkeypatch
):
    updated_sources = replace(
        sources,
        hospitals=get_hospital_sources(
            write_extract(tmp_path / "later", **generate_dirty_tables(seed=1))
        ),
    )
    before = collect_star_tables(loaded)
    initial_keys = collect_sorted_rows(
        loaded.patient_history(), "patient_sk", "unified_patient_id"
    )
    original_stage = Table.stage

    def fail_on_claims(table, rows):
        if str(table).endswith("fact_claims"):
            raise OSError("disk full")
        return original_stage(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "stage", fail_on_claims)
        load_warehouse(spark, updated_sources, loaded.location, date(2025, 2, 1))
    after_failure = collect_star_tables(loaded)
    assert [name for name in STAR_TABLES if after_failure[name] != before[name]] == [
        "dim_patients"
    ]
    assert [name for name in STAR_TABLES if loaded.table(name).unused_folders()] == [
        "dim_patients"
    ]

    load_warehouse(spark, updated_sources, loaded.location, date(2025, 2, 1))
    versions_df = count_facts_per_patient_version(loaded)
    assert collect_star_tables(loaded)["dim_patients"] == after_failure["dim_patients"]
    assert set(initial_keys) < set(
        collect_sorted_rows(versions_df, "patient_sk", "unified_patient_id")
    )
    assert versions_df.where("is_current").count() == len(initial_keys)
    assert set(
        collect_sorted_rows(
            versions_df.where("NOT is_current"), "n_transactions", "n_claims"
        )
    ) == {(0, 0)}


def test_fact_table_is_not_published_after_join_fan_out(
    spark, sources, tmp_path, monkeypatch
):
    get_patient_keys = star.current_patient_keys
    monkeypatch.setattr(
        star,
        "current_patient_keys",
        lambda history: get_patient_keys(history).union(get_patient_keys(history)),
    )
    with pytest.raises(RowCountError, match="for 721 read"):
        load_warehouse(spark, sources, str(tmp_path), EXTRACT_DATE)
    assert not Warehouse(spark, str(tmp_path)).table("fact_transactions").exists()


def test_load_fails_when_extract_is_missing_key_column(spark, sources, tmp_path):
    misconfigured_hospitals = [
        replace(hospital, patient_columns={}) for hospital in sources.hospitals
    ]
    with pytest.raises(
        ValueError, match="the patients of hospital_b have no column patient_id"
    ):
        load_warehouse(
            spark,
            replace(sources, hospitals=misconfigured_hospitals),
            str(tmp_path),
            EXTRACT_DATE,
        )
    assert list(tmp_path.iterdir()) == []


def test_facts_join_to_current_or_all_patient_versions(spark):
    versions = [
        {
            "unified_patient_id": "h_P1",
            "version": n,
            "patient_sk": n,
            "is_current": n == 2,
        }
        for n in (1, 2)
    ]
    history_df = create_df(spark, schemas.PATIENT_HISTORY, versions)
    transactions_df = create_df(
        spark, "source string, patient_id string", [("h", "p1")]
    )
    assert collect_sorted_rows(
        star.add_patient_sk(transactions_df, star.current_patient_keys(history_df)),
        "patient_sk",
    ) == [(2,)]
    assert collect_sorted_rows(
        star.add_patient_sk(transactions_df, star.get_all_patient_keys(history_df)),
        "patient_sk",
    ) == [(1,), (2,)]


def test_apply_changes_extends_dimensions_and_writes_only_changed_row(spark, loaded):
    fact_table = loaded.table("fact_transactions")
    before = collect_star_tables(loaded)
    files_before = set(fact_table.read().inputFiles())
    old_day = date(2024, 2, 1)
    new_day = date(2030, 1, 1)
    source, transaction_id = collect_sorted_rows(
        fact_table.read().where(f"service_date = '{old_day}'"),
        "source",
        "transaction_id",
    )[0]
    update = {
        "source": source,
        "transaction_id": transaction_id,
        "service_date": new_day,
        "procedure_code": 777,
    }
    procedures_df = create_df(
        spark, schemas.PROCEDURE_LOOKUP, [("777", "new scan", None)]
    )

    apply_changes(
        loaded, create_df(spark, schemas.TRANSACTION_UPDATES, [update]), procedures_df
    )
    after = collect_star_tables(loaded)
    added_row_counts = {
        name: len(after[name]) - len(before[name]) for name in STAR_TABLES
    }
    assert added_row_counts == dict.fromkeys(STAR_TABLES, 0) | {
        "dim_procedures": 1,
        "dim_date": 1,
    }
    assert [
        name for name in STAR_TABLES if not set(before[name]) <= set(after[name])
    ] == ["fact_transactions"]
    assert ("777", len(after["dim_procedures"]), "new scan") in after["dim_procedures"]
    written_df = spark.read.parquet(*set(fact_table.read().inputFiles()) - files_before)
    assert collect_sorted_rows(written_df, "transaction_id") == [(transaction_id,)]

    tables = {name: loaded.table(name).read() for name in STAR_TABLES}
    tables["fact_transactions"] = fact_table.read().where(f"service_date = '{new_day}'")
    assert (
        collect_sorted_rows(
            check_foreign_keys(tables, FOREIGN_KEYS[1:4]), "n_rows", "n_missing"
        )
        == [(1, 0)] * 3
    )

    apply_changes(
        loaded, create_df(spark, schemas.TRANSACTION_UPDATES, [update]), procedures_df
    )
    assert collect_star_tables(loaded) == after


def test_missing_history_reads_as_empty_but_corrupt_history_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    history_df = warehouse.patient_history()
    assert (history_df.schema, history_df.count()) == (schemas.PATIENT_HISTORY, 0)

    warehouse.adopt_patient_history(history_df)
    # Deliberately corrupt the version file.
    (tmp_path / "dim_patients/_versions/000000000002.json").write_text("{")
    with pytest.raises(ValueError):
        warehouse.patient_history()


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_transactions,
        incremental.reload_service_days,
        incremental.extend_dimension_keys,
    ],
)
def test_incremental_jobs_are_idempotent(spark, rough_extract, tmp_path, job):
    first_result = collect_sorted_rows(job(spark, rough_extract, str(tmp_path)))
    assert collect_sorted_rows(job(spark, rough_extract, str(tmp_path))) == first_result


def test_crash_during_multi_table_commit_publishes_no_tables(
    spark, tmp_path, monkeypatch
):
    tables = [
        Table(spark, str(tmp_path / name)).replace(spark.range(1)) for name in "abc"
    ]
    original_commit = Table._commit
    for failing_table in tables:

        def commit_and_crash(table, version, failing_table=failing_table):
            original_commit(table, version)
            if table is failing_table:
                raise OSError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="machine lost"
        ):
            patch.setattr(Table, "_commit", commit_and_crash)
            publish_atomically([table.stage(spark.range(2)) for table in tables])
        assert [df.count() for df in read_consistent_snapshot(tables)] == [1, 1, 1]
    publish_atomically([table.stage(spark.range(3)) for table in tables])
    assert [df.count() for df in read_consistent_snapshot(tables)] == [3, 3, 3]


def test_standalone_fact_loads_use_surrogate_keys_from_stored_history(
    spark, rough_extract, tmp_path
):
    location = str(tmp_path)
    history_df = merge_patient_history(spark, rough_extract, location)
    patient_keys_df = history_df.select(
        "patient_sk",
        "is_current",
        normalize_text("unified_patient_id").alias("reached"),
    )
    transactions_df = jobs.load_fact_transactions(spark, rough_extract, location).join(
        read_transactions(spark, rough_extract), ["source", "transaction_id"]
    )
    for fact_df in (
        transactions_df,
        jobs.load_fact_claims(spark, rough_extract, location),
    ):
        joined_rows = collect_sorted_rows(
            fact_df.join(patient_keys_df, "patient_sk").select(
                normalize_text("unified_patient_id"), "reached", "is_current"
            )
        )
        assert len(joined_rows) == fact_df.dropna(subset="patient_sk").count() > 0
        assert all(
            fact_patient_id == dim_patient_id and is_current
            for fact_patient_id, dim_patient_id, is_current in joined_rows
        )


def test_dimension_reload_preserves_referenced_keys_and_reconciliation_reports_changes(
    spark, tmp_path
):
    def make_transaction(number, provider_id, amount):
        values = {
            "provider_id": provider_id,
            "procedure_code": 9 - number,
            "service_date": date(2024, 1, 9 - number),
        }
        return {"transaction_id": f"T{number}", "amount": amount, **values}

    initial_extract = write_extract(
        tmp_path / "1",
        transactions_a=[make_transaction(1, "M", 1.0), make_transaction(2, "N", 2.0)],
    )
    updated_extract = write_extract(
        tmp_path / "2",
        transactions_a=[make_transaction(2, "N", 2.5), make_transaction(3, "A", 3.0)],
    )
    location = str(tmp_path / "warehouse")
    jobs.load_fact_transactions(spark, initial_extract, location)
    assert collect_sorted_rows(
        jobs.load_dim_providers(spark, updated_extract, location)
    ) == [(1, "M"), (2, "N"), (3, "A")]
    jobs.load_dim_procedures(spark, updated_extract, location)
    jobs.load_dim_date(spark, updated_extract, location)
    assert collect_sorted_rows(
        audits.reconcile_warehouse(spark, updated_extract, location).drop("source")
    ) == [
        ("T1", "surplus", 1.0, None),
        ("T2", "amount", 2.0, 2.5),
        ("T3", "missing", None, 3.0),
    ]


@pytest.mark.parametrize("days", [(10, 5), (5, 10)])
def test_stale_update_does_not_overwrite_newer_row(spark, tmp_path, days):
    def make_transaction(transaction_id, day):
        return {
            "transaction_id": transaction_id,
            "modified_date": date(2025, 1, day),
            "paid_amount": float(day),
        }

    location = str(tmp_path / "warehouse")
    extract = write_extract(
        tmp_path / "extract",
        transactions_a=[make_transaction("old", 1), make_transaction("recent", 20)],
    )
    jobs.load_fact_transactions(spark, extract, location)
    for n, day in enumerate(days):
        updates = [
            {**make_transaction(name, day), "source": "hospital_a", "update_id": n}
            for name in ("old", "recent", "new")
        ]
        fact_df = incremental.update_warehouse(
            spark,
            write_extract(tmp_path / str(n), transaction_updates=updates),
            location,
        )
    assert collect_sorted_rows(fact_df, "transaction_id", "paid_amount") == [
        ("new", 10.0),
        ("old", 10.0),
        ("recent", 20.0),
    ]
