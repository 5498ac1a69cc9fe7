"""Tests for schema conformance, cleaning and deduplication. All patient data is synthetic."""

import logging
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import count

from tests.support import create_df, collect_sorted_rows
from wardledger import schemas
from wardledger.operators import cleaning
from wardledger.operators.conform import (
    filter_date_range,
    conform_to_schema,
    union_hospital_tables,
)
from wardledger.operators.dedup import (
    deduplicate_with_counts,
    keep_first,
    keep_last,
    find_duplicate_candidates,
)
from wardledger.plans import intake


def test_conform_to_schema_resolves_column_name_variants(spark):
    source_df = create_df(
        spark,
        "ID int, F_Name string, LastName string, Shoe string",
        [(7, "ann", "lee", "38")],
    )
    conformed_df = conform_to_schema(
        source_df, schemas.PATIENTS, {"patient_id": "id", "first_name": "f_name"}
    )
    assert conformed_df.schema == schemas.PATIENTS
    assert collect_sorted_rows(conformed_df) == [("7", "ann", "lee", *[None] * 7)]


def test_union_matches_columns_by_name_and_preserves_null_ids(spark):
    north_df = create_df(spark, "patient_id string, ward string", [("P1", "w")])
    south_df = create_df(spark, "bed int, patient_id string", [(3, None)])
    unified_df = union_hospital_tables({"north": north_df, "south": south_df})
    assert collect_sorted_rows(
        unified_df, "source", "unified_patient_id", "ward", "bed"
    ) == [
        ("north", "north_P1", "w", None),
        ("south", None, None, 3),
    ]


def test_find_duplicate_candidates_returns_all_rows_with_duplicate_keys(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)]
    assert collect_sorted_rows(
        find_duplicate_candidates(create_df(spark, "key string, n int", rows), ["key"])
    ) == [*rows[:2], *rows[3:]]


def test_filter_date_range_applies_only_with_both_bounds_and_rejects_strings(spark):
    df = create_df(
        spark, "day date", [(date(2024, 1, n),) for n in (1, 2, 3, 4)] + [(None,)]
    )
    assert filter_date_range(df, "day", date(2024, 1, 2), date(2024, 1, 3)).count() == 2
    assert filter_date_range(df, "day", date(2024, 1, 2), None).count() == 5
    with pytest.raises(TypeError):
        filter_date_range(df, "day", "2024-01-02", "2024-01-03")


def test_cleaning_steps_skip_missing_columns(spark):
    df = create_df(spark, "note string", [("as IS",)])
    for step in (
        cleaning.standardize_names,
        cleaning.mark_valid_emails,
        cleaning.standardize_procedures,
    ):
        assert collect_sorted_rows(step(df)) == [("as IS",)]


def test_flags_null_and_nan_as_missing_but_not_empty_strings(spark):
    df = create_df(
        spark,
        "id int, x double, t string",
        [(1, 1.0, ""), (2, float("nan"), "t"), (3, 1.0, None)],
    )
    assert collect_sorted_rows(
        cleaning.flag_missing_values(df), "id", "data_quality_flag"
    ) == [(1, 0), (2, 1), (3, 1)]


def test_calendar_fields_and_age_parse_date_strings(spark):
    df = create_df(
        spark,
        "service_date string, dob string",
        [("2024-01-01", "01/05/1985"), ("2023-02-29", "?")],
    )
    cleaned_df = cleaning.add_age(
        cleaning.add_calendar_fields(df), date(2025, 1, 1)
    ).drop("dob")
    assert collect_sorted_rows(cleaned_df) == [
        (date(2024, 1, 1), 2024, 1, 1, "Monday", 40),
        (None,) * 6,
    ]


def test_text_normalization_preserves_nulls(spark):
    df = create_df(
        spark, "name string, dob date", [(" Ann\t", None), (None, date(2000, 1, 2))]
    )
    assert collect_sorted_rows(cleaning.normalize_text_columns(df, df.columns)) == [
        ("ann", None),
        (None, "2000-01-02"),
    ]


def test_transaction_keys_are_distinct_random_uuids(spark, rough_extract):
    keys = [
        key
        for (key,) in collect_sorted_rows(
            intake.clean_transactions(spark, rough_extract), "transaction_key"
        )
    ]
    assert len(set(keys)) == len(keys)
    assert {uuid.UUID(key).version for key in keys} == {4}


def test_deduplication_keeps_one_entire_row_per_key(spark):
    df = create_df(
        spark,
        "k string, n int, v string",
        [("a", 1, None), ("a", 2, "x"), (None, None, "y"), (None, 1, "z")],
    )
    assert collect_sorted_rows(keep_first(df, ["k"], ["n"], rows=count("*"))) == [
        ("a", 1, None, 2),
        (None, None, "y", 2),
    ]
    assert collect_sorted_rows(keep_last(df, ["k"], ["n"])) == [
        ("a", 2, "x"),
        (None, 1, "z"),
    ]
    assert collect_sorted_rows(deduplicate_with_counts(df.select("k"))) == [
        ("a", 2),
        (None, 2),
    ]


def test_deduplicate_patients_logs_removed_count(spark, caplog):
    patients_df = create_df(
        spark,
        schemas.PATIENTS,
        [{"patient_id": patient_id} for patient_id in ("P1", "P1", "P2")],
    )
    with caplog.at_level(logging.INFO, "wardledger"):
        assert (
            cleaning.deduplicate_patients(
                union_hospital_tables({"north": patients_df})
            ).count()
            == 2
        )
    assert "north: 3 patient rows, 1 duplicates removed" in caplog.text
