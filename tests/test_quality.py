"""Tests for data quality checks, including on empty tables and tables with missing columns."""

from tests.support import create_df, collect_sorted_rows
from wardledger.operators.quality import (
    ForeignKey,
    check_foreign_keys,
    profile_columns,
    find_rule_violations,
    get_violations_by_rule,
)


def test_rule_violations_include_full_rows(spark):
    rows = [
        (1, 0.0, "tbd"),
        (2, float("nan"), "2024-01-01"),
        (3, None, None),
        (4, -1.0, "01/02/2024"),
    ]
    charges_df = create_df(spark, "id int, amount double, service_date string", rows)
    violations = {
        rule: collect_sorted_rows(invalid_df)
        for rule, invalid_df in get_violations_by_rule(charges_df).items()
    }
    assert violations == {
        "invalid_amount": [rows[0], rows[3]],
        "invalid_service_date": [rows[0], rows[2]],
    }
    assert collect_sorted_rows(find_rule_violations(charges_df)) == [
        (rule, *row)
        for rule, invalid_rows in violations.items()
        for row in invalid_rows
    ]


def test_rule_is_skipped_when_column_is_missing(spark):
    charges_df = create_df(spark, "id int, amount double", [(1, 0.0)])
    assert list(get_violations_by_rule(charges_df)) == ["invalid_amount"]
    assert find_rule_violations(charges_df.drop("amount")).count() == 0


def test_foreign_key_check_handles_orphans_missing_columns_and_missing_tables(spark):
    tables = {
        "fact": create_df(
            spark, "sk double", [(1.0,), (1.0,), (2.0,), (9.0,), (None,)]
        ),
        "no_rows": create_df(spark, "sk long", []),
        "dim": create_df(spark, "sk long", [(1,), (1,), (2,), (None,)]),
        "not_supplied": None,
    }
    foreign_keys = [
        ForeignKey("fact", "sk", "dim", "sk"),
        ForeignKey("fact", "other", "dim", "sk"),
        ForeignKey("fact", "sk", "dim", "other"),
        ForeignKey("fact", "sk", "not_supplied", "sk"),
        ForeignKey("no_rows", "sk", "dim", "sk"),
    ]
    assert collect_sorted_rows(check_foreign_keys(tables, foreign_keys)) == [
        ("fact", "other", "dim", "fact_key_absent", None, None),
        ("fact", "sk", "dim", "checked", 5, 2),
        ("fact", "sk", "dim", "dim_key_absent", None, None),
        ("no_rows", "sk", "dim", "checked", 0, 0),
    ]


def test_profile_columns_handles_empty_table(spark):
    assert collect_sorted_rows(profile_columns(create_df(spark, "a int", []))) == [
        ("a", 0, 0, 0, 0, 0)
    ]
