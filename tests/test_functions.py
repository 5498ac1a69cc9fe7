"""Edge case tests for column functions. All names, numbers and addresses are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import create_df
from wardledger.functions import dates, identity, money, text

INF, NAN = float("inf"), float("nan")


@pytest.fixture
def check(spark):
    def assert_cases(expression, schema, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = (
            create_df(spark, schema, inputs)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strip_trims_unicode_whitespace(check):
    check(
        text.strip("x"),
        "x string",
        {"\t a  b\xa0\n\N{IDEOGRAPHIC SPACE}": "a  b", " ": "", None: None},
    )


def test_title_case_matches_str_title(check):
    names = [
        "o'BRIEN",
        "mary-jane",
        "McDONALD",
        "3rd",
        " éLAN ",
        "ЖУК жук",
        "a_b.c",
        "x\ny",
        "ΟΔΟΣ",
        "",
    ]
    check(
        text.title_case("x"),
        "x string",
        {name: name.title() for name in names} | {None: None},
    )


def test_format_phone_keeps_last_ten_digits(check):
    cases = {
        "(212) 555-0147": "+1-212-555-0147",
        "001-212-555-0147": "+1-212-555-0147",
        "212-555-0147x123": "+1-555-014-7123",
        "555-0147": None,
        "": None,
        None: None,
    }
    check(identity.format_phone(), "phone_number string", cases)


def test_normalize_ssn_returns_null_for_placeholder_and_malformed_values(check):
    cases = {
        "900-11-0001": "900110001",
        "999-99-9999": None,
        "900-11": None,
        "9001100012": None,
        None: None,
    }
    check(identity.normalize_ssn(), "ssn string", cases)


def test_email_validation(check):
    valid = ["a.b@x.example", "É_1@x-y.example", "a@x.example\n"]
    invalid = [
        "a+b@x.example",
        "a@x",
        " a@x.example",
        "a@x.example\n\n",
        "a@x.example\r",
        "a@b@x.example",
        "",
        None,
    ]
    check(
        identity.is_valid_email(),
        "email string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_patient_key_is_normalized_after_concatenation(check):
    cases = {
        ("h", "P1 "): "h_p1",
        ("h", " P1"): "h_ p1",
        ("h", None): None,
        (None, "P1"): None,
    }
    check(identity.patient_key(), "source string, patient_id string", cases)


def test_source_is_inferred_from_first_matching_marker(check):
    cases = {
        "Claims_HOSPITAL_B.csv": "hospital_b",
        "hospital_b_hospital_a.csv": "hospital_a",
        "claims.csv": None,
    }
    check(identity.infer_source_from_filename(), "file_name string", cases)


def test_empty_marker_is_fallback_for_unmatched_files(check):
    source = identity.infer_source_from_filename(
        markers={"north": "Riverside", "south": ""}
    )
    check(source, "file_name string", {"RIVERSIDE.csv": "north", "north.csv": "south"})


def test_placeholders_and_impossible_birth_dates_are_invalid(check):
    today = date(2025, 1, 1)
    ssn_cases = {
        "900-11-0001": "usable",
        "000-00-0000": "invalid",
        "900": "invalid",
        "\t": "blank",
        None: "missing",
    }
    check(identity.classify_field("ssn", today), "ssn string", ssn_cases)
    dob_cases = {
        today: "usable",
        date(2025, 1, 2): "invalid",
        date(1900, 1, 1): "invalid",
        None: "missing",
    }
    check(identity.classify_field("dob", today), "dob date", dob_cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(check):
    valid = [
        "2024-02-29",
        "\xa02024-02-29 ",
        "2024-02-29T23:59:59-08:00",
        "2024-02-29 x",
        "02/29/2024",
    ]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-29x",
        "29/02/2024",
        "02/29/2024 1:00",
        "0000-01-01",
        None,
    ]
    check(
        dates.parse_date("x"),
        "x string",
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_parse_date_accepts_additional_formats(check):
    cases = {
        "29.02.2024": date(2024, 2, 29),
        "2024-03-01": date(2024, 3, 1),
        "soon": None,
    }
    check(dates.parse_date("x", ["dd.MM.yyyy"]), "x string", cases)


def test_date_and_timestamp_conversions_use_utc(check):
    midnight = datetime(1969, 7, 1, tzinfo=UTC)
    after_midnight = datetime(1969, 7, 1, 0, 0, 0, 1, UTC)
    check(dates.to_utc_midnight("x"), "x date", {date(1969, 7, 1): midnight})
    check(
        dates.to_utc_date("x"),
        "x timestamp",
        {midnight: date(1969, 7, 1), after_midnight: date(1969, 7, 1)},
    )
    check(
        dates.ceil_to_utc_date("x"),
        "x timestamp",
        {midnight: date(1969, 7, 1), after_midnight: date(1969, 7, 2)},
    )


def test_age_uses_365_day_years(check):
    cases = {
        date(1985, 1, 5): 40,
        date(2024, 1, 2): 1,
        date(2025, 1, 2): -1,
        None: None,
    }
    check(dates.age_on(date(2025, 1, 1)), "dob date", cases)


def test_coverage_ratio(check):
    cases = {
        (1.0, 8.0): 0.12,
        (3.0, 8.0): 0.38,
        (23.0, 40.0): 0.57,
        (150.0, 100.0): 1.5,
        (0.0, 0.0): 0.0,
        (None, 100.0): 0.0,
        (5.0, NAN): 0.0,
        (5.0, 0.0): INF,
        (-5.0, 0.0): -INF,
    }
    check(money.coverage_ratio(), "paid_amount double, amount double", cases)


def test_payment_status(check):
    cases = {
        (None, 100.0): "Pending",
        (NAN, 100.0): "Pending",
        (0.0, 0.0): "Denied",
        (-5.0, 100.0): "Partial",
        (100.0, 100.0): "Paid",
        (5.0, None): "Paid",
        (5.0, NAN): "Paid",
    }
    check(money.payment_status(), "paid_amount double, amount double", cases)


def test_to_cents_rounds_half_to_even(check):
    check(
        money.to_cents(col("x")),
        "x double",
        {0.125: 12, 0.375: 38, -0.125: -12, None: 0, NAN: 0, -INF: 0},
    )
