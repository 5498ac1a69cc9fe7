"""Tests for SCD Type 2 logic on a payor dimension and the patient feed. All rows are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from wardledger import schemas
from wardledger.functions.dates import to_utc_date
from wardledger.functions.identity import unified_patient_id
from wardledger.operators.history import (
    Scd2Dimension,
    detect_changes,
    merge_history,
    prepare_history,
)
from wardledger.plans.history import (
    backfill_patient_history,
    compact_patient_history,
    repair_patient_history,
)
from wardledger.plans.history.updates import get_latest_daily_updates
from wardledger.plans.history.upkeep import find_scd2_violations
from wardledger.plans.warehouse.load import store_patient_history
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize
from wardledger.sources.extracts import read_extract

PAYOR_DIMENSION = Scd2Dimension(
    natural_key="payor_id",
    surrogate_key="payor_sk",
    match_key="payor_key",
    tracked=("name", "city"),
)
BATCH_SCHEMA = "payor_id string, name string, city string, note string"
HISTORY_SCHEMA = f"{BATCH_SCHEMA}, effective_date timestamp, expiry_date timestamp, is_current boolean, version int, payor_sk long"
VALIDITY_COLUMNS = ("version", "effective_date", "expiry_date", "is_current")
CONTENT_COLUMNS = ("patient_sk", *schemas.CLEAN_PATIENTS.names)
THEN, TODAY, OPEN = (
    datetime(*day, tzinfo=UTC) for day in ((2020, 1, 1), (2025, 1, 1), (2099, 12, 31))
)


@pytest.fixture
def history(spark):
    rows = [
        ("same", "acme", None, "old", THEN, OPEN, True, 1, 1),
        ("moved", "bolt", "here", "old", THEN, OPEN, True, 4, 2),
        ("moved", "bolt", "there", "old", THEN, OPEN, True, 2, 3),
        ("left", "core", "here", "old", THEN, THEN, False, 7, 9),
        ("absent", "dyne", "here", "old", THEN, OPEN, True, 1, 5),
    ]
    return create_df(spark, HISTORY_SCHEMA, rows)


@pytest.fixture
def batch(spark):
    rows = [
        ("SAME", " Acme ", None, "new"),
        ("Moved", "Bolt", "There", "new"),
        ("moved", "loses to the smaller id", "", "new"),
        ("left", "core", "here", "new"),
        (None, "has no id", "here", "new"),
    ]
    return create_df(spark, BATCH_SCHEMA, rows)


def test_detect_changes_ignores_case_padding_and_untracked_columns(history, batch):
    changes_df = detect_changes(history, batch, PAYOR_DIMENSION)
    assert collect_sorted_rows(
        changes_df, "payor_key", "change_type", "changed_columns", "current_sk"
    ) == [
        ("left", "new", "", None),
        ("moved", "changed", "city", 2),
        ("same", "unchanged", "", 1),
    ]


def test_merge_expires_all_current_rows_of_changed_key_and_is_idempotent(
    history, batch
):
    merged_df = materialize(
        merge_history(history, batch, TODAY.date(), PAYOR_DIMENSION)
    )
    assert collect_sorted_rows(
        merged_df, "payor_sk", "payor_id", "note", *VALIDITY_COLUMNS
    ) == [
        (1, "same", "old", 1, THEN, OPEN, True),
        (2, "moved", "old", 4, THEN, TODAY, False),
        (3, "moved", "old", 2, THEN, TODAY, False),
        (5, "absent", "old", 1, THEN, OPEN, True),
        (9, "left", "old", 7, THEN, THEN, False),
        (10, "left", "new", 1, TODAY, OPEN, True),
        (11, "Moved", "new", 5, TODAY, OPEN, True),
    ]
    assert collect_sorted_rows(
        merge_history(merged_df, batch, date(2025, 2, 1), PAYOR_DIMENSION)
    ) == collect_sorted_rows(merged_df)


def test_merge_detects_swapped_column_values_and_ignores_dropped_duplicates(
    spark, history
):
    rows = [
        ("same", None, "acme", "new"),
        ("ABSENT", "dyne", "here", "new"),
        ("absent", "loses", "here", "new"),
    ]
    merged_df = merge_history(
        history, create_df(spark, BATCH_SCHEMA, rows), TODAY.date(), PAYOR_DIMENSION
    )
    assert collect_sorted_rows(
        merged_df.where("note = 'new'"), "payor_id", "version"
    ) == [("same", 2)]


def test_legacy_schemas_get_defaults_and_utc_timestamps(spark):
    schema = "id int, version string, effective_date date, expiry_date string"
    rows = [
        (1, "n/a", date(2020, 1, 1), "2025-01-01 00:00:00"),
        (2, "3", None, "2025-01-01T02:00:00+02:00"),
    ]
    prepared_df = prepare_history(create_df(spark, schema, rows), PAYOR_DIMENSION)
    assert collect_sorted_rows(
        prepared_df,
        "id",
        "version",
        "effective_date",
        "expiry_date",
        "is_current",
        "payor_sk",
    ) == [
        (1, 1, THEN, TODAY, False, 0),
        (2, 3, None, TODAY, False, 0),
    ]


def test_backfill_matches_daily_incremental_loads(spark, rough_extract, tmp_path):
    backfill_patient_history(spark, rough_extract, str(tmp_path))
    daily_updates_df = get_latest_daily_updates(
        spark.read.parquet(f"{rough_extract}/patient_updates.parquet")
    )
    incremental_warehouse = Warehouse(spark)
    for (day,) in collect_sorted_rows(
        daily_updates_df.select(to_utc_date("effective_date")).distinct()
    ):
        patients_df = daily_updates_df.where(
            to_utc_date("effective_date") == day
        ).select(
            *schemas.PATIENTS.names,
            "source",
            unified_patient_id().alias("unified_patient_id"),
        )
        store_patient_history(incremental_warehouse, patients_df, day)
    backfilled_df = Warehouse(spark, str(tmp_path)).patient_history().drop("update_id")
    assert collect_sorted_rows(backfilled_df) == collect_sorted_rows(
        incremental_warehouse.patient_history()
    )


def test_compaction_stores_one_row_per_run_of_unchanged_versions(
    spark, rough_extract, tmp_path
):
    mapping_df = compact_patient_history(spark, rough_extract, str(tmp_path))
    compacted_df = (
        Warehouse(spark, str(tmp_path)).table("dim_patients_compacted").read()
    )
    assert collect_sorted_rows(
        compacted_df, "patient_sk", *VALIDITY_COLUMNS
    ) == collect_sorted_rows(mapping_df.select("kept_sk", *VALIDITY_COLUMNS).distinct())
    original_df = read_extract(spark, rough_extract, "patient_history")
    assert set(collect_sorted_rows(compacted_df, *CONTENT_COLUMNS)) < set(
        collect_sorted_rows(original_df, *CONTENT_COLUMNS)
    )


def test_repair_fixes_scd2_violations_and_preserves_rows(
    spark, rough_extract, tmp_path, small_slices
):
    invalid_df = prepare_history(read_extract(spark, rough_extract, "patient_history"))
    first_result = collect_sorted_rows(
        repair_patient_history(spark, rough_extract, str(tmp_path))
    )
    repaired_df = Warehouse(spark, str(tmp_path)).patient_history()
    assert (
        find_scd2_violations(invalid_df).isEmpty(),
        find_scd2_violations(repaired_df).isEmpty(),
    ) == (False, True)
    assert collect_sorted_rows(repaired_df, *CONTENT_COLUMNS) == collect_sorted_rows(
        invalid_df, *CONTENT_COLUMNS
    )
    assert (
        collect_sorted_rows(repair_patient_history(spark, rough_extract, str(tmp_path)))
        == first_result
    )
