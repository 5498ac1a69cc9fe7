"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.support import get_executed_plan, create_df
from wardledger.catalog import JOBS
from wardledger.operators.similarity import find_similar_texts
from wardledger.session import session_setting


@pytest.fixture
def plan_of(spark, rough_extract):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield lambda name: get_executed_plan(JOBS[name](spark, rough_extract))


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "validate_business_rules",
        "type_claims_for_load",
        "validate_emails",
    ],
)
def test_cleaning_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_date_filter_is_pushed_down_to_both_scans(plan_of):
    assert (
        plan_of("extract_transactions_range").count(
            "GreaterThanOrEqual(service_date,2024-03-01)"
        )
        == 2
    )


def test_report_prunes_unused_columns(plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("payor_payment_status")
    )
    assert read_schemas == ["amount:double,paid_amount:double,payor_id:string"] * 2


def test_audit_sample_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("audit_sample"))


@pytest.mark.parametrize(
    "name",
    ["fact_transactions", "transactions_at_patient_version", "similar_patient_pairs"],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(spark, plan_of, name):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_similar_patient_pairs_uses_sort_merge_joins(plan_of):
    assert set(re.findall(r"(\w+Join) .*Inner", plan_of("similar_patient_pairs"))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("crowded_above", [0, 1000])
def test_find_similar_texts_uses_sort_merge_joins_for_both_signature_types(
    spark, tmp_path, crowded_above
):
    path = str(tmp_path / "texts")
    create_df(
        spark, "block int, text string", [(1, f"text {n}") for n in range(20)]
    ).write.parquet(path)
    pairs_df = find_similar_texts(
        spark.read.parquet(path), spark.read.parquet(path), ["block"], 2, crowded_above
    )
    assert set(re.findall(r"(\w+Join) .*Inner", get_executed_plan(pairs_df))) == {
        "SortMergeJoin"
    }
    assert pairs_df.count() == 20 * 20
