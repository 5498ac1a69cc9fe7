"""Tests that ordered operations and joins stay correct and balanced across tasks under key skew."""

import random
import re
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, spark_partition_id, when

from tests.support import get_executed_plan, create_df, collect_sorted_rows
from wardledger.functions.columns import asc_nulls_last_keys
from wardledger.operators.intervals import find_max_covering_value
from wardledger.operators.joins import join_with_hash_prefix, lookup, salted_lookup
from wardledger.operators.medians import compute_median_bounds
from wardledger.operators.ordering import OrderedGroups, add_row_numbers
from wardledger.session import SHUFFLE_PARTITIONS, session_setting

SCHEMA = "id int, key string, label string, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 6
        + [None] * 4
        + ["", "a", "é", "Z", '"\\', "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    )
    return [
        (n, rng.choice(keys), rng.choice(keys), rng.choice([None, *range(-40, 40)]))
        for n in range(600)
    ]


@pytest.fixture
def lopsided(spark):
    return spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_code_point_order(spark, rows, small_slices, partitions):
    df = create_df(spark, SCHEMA, rows).repartition(partitions)
    numbered_df = add_row_numbers(
        df, [*asc_nulls_last_keys("key"), "id"], "n", after=10
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or "", row[0]))
    assert collect_sorted_rows(numbered_df, "n", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, start=11)
    ]


def test_row_numbers_are_consecutive_for_tied_rows(spark, rows, small_slices):
    numbered_df = add_row_numbers(create_df(spark, SCHEMA, rows), ["key"], "n")
    assert collect_sorted_rows(numbered_df, "n") == [(n + 1,) for n in range(len(rows))]
    assert add_row_numbers(create_df(spark, SCHEMA, []), ["key"], "n").count() == 0


def test_running_sums_lag_and_lead_cross_slice_boundaries(spark, rows, small_slices):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2] or "", row[0])):
        groups[row[1]].append(row)
    expected = []
    for group in groups.values():
        ids = [row[0] for row in group]
        expected += zip(
            ids,
            [None, *ids],
            [*ids[1:], None],
            accumulate(row[3] or 0 for row in group),
        )

    ordered_groups = OrderedGroups.of(
        create_df(spark, SCHEMA, rows), ["key"], ["label", "id"]
    )
    result_df = (
        ordered_groups.with_previous("id")
        .with_next("id")
        .with_running_sums(total=col("value"))
        .rows()
    )
    assert collect_sorted_rows(
        result_df, "id", "previous.id", "next.id", "total"
    ) == sorted(expected)


def test_median_bounds_are_exact(spark, rows, small_slices):
    groups = defaultdict(list)
    for _, key, _, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = {
        (k, len(v), statistics.median_low(v), statistics.median_high(v))
        for k, v in groups.items()
    }
    assert (
        set(
            collect_sorted_rows(
                compute_median_bounds(create_df(spark, SCHEMA, rows), ["key"], "value")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("first_day", "step"),
    [(date(2024, 1, 1), 1), (date(1969, 12, 20), 1), (date(1600, 1, 1), 127_001)],
)
def test_max_covering_value_matches_brute_force(spark, first_day, step):
    rng = random.Random(2)
    days = [None, *(first_day + timedelta(days=n * step) for n in range(25))]
    intervals = [
        (rng.choice("aaabcd"), rng.choice(days), rng.choice(days)) for _ in range(40)
    ]
    intervals = [
        (*interval, n)
        for n, interval in enumerate(
            sorted(intervals, key=lambda interval: interval[1] or date.min)
        )
    ]
    points = [(key, day) for key in "abcde" for day in days]

    def brute_force_max(key, day):
        covering_values = [
            n
            for k, start, end, n in intervals
            if k == key and day and start and start <= day < (end or date.max)
        ]
        return max(covering_values, default=None)

    intervals_df = create_df(
        spark, "k string, start date, end date, value int", intervals
    )
    result_df = find_max_covering_value(
        create_df(spark, "k string, day date", points * 2), intervals_df, "k"
    )
    assert sorted(collect_sorted_rows(result_df), key=str) == sorted(
        ((k, d, brute_force_max(k, d)) for k, d in points if k != "e"), key=str
    )


def get_max_task_fraction(df, computed_column):
    task_stats = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max(computed_column))
        .collect()
    )
    return max(task[1] for task in task_stats) / sum(task[1] for task in task_stats)


def test_running_sums_and_row_numbers_balance_skewed_data_across_tasks(
    lopsided, like_a_cluster
):
    running_sums_df = (
        OrderedGroups.of(lopsided, ["key"], ["id"]).with_running_sums(n=lit(1)).rows()
    )
    assert get_max_task_fraction(running_sums_df, "n") < 0.1
    assert (
        get_max_task_fraction(add_row_numbers(lopsided, ["key", "id"], "n"), "n") < 0.1
    )


def test_salting_distributes_hot_and_null_keys_without_aqe(
    spark, lopsided, like_a_cluster
):
    skewed_df = lopsided.withColumn("key", when(col("id") % 3 != 1, col("key")))
    lookup_df = spark.range(60_000).select(
        col("id").alias("key"), (col("id") + 7).alias("value")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        unsalted_df = skewed_df.join(lookup_df, "key", "left")
        salted_df = salted_lookup(skewed_df, lookup_df, ["key"], row_id=["id"])
        assert (
            get_max_task_fraction(salted_df, "value")
            < 0.1
            < 0.3
            < get_max_task_fraction(unsalted_df, "value")
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_row_numbers_are_stable_after_shuffle_output_loss(
    spark, lopsided, like_a_cluster
):
    numbered_df = add_row_numbers(lopsided.repartition(5), ["key", "id"], "n")
    before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == before


# Above 2,000 partitions, Spark keeps only summary statistics for shuffle block sizes.
@pytest.mark.parametrize(
    ("partitions", "coalesce"), [("32", "false"), ("2001", "true")]
)
def test_lookup_allows_aqe_skew_join_optimization(
    spark, lopsided, like_a_cluster, partitions, coalesce
):
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    with session_setting(spark, SHUFFLE_PARTITIONS, partitions), session_setting(
        spark, coalesce_setting, coalesce
    ):
        joined_df = lookup(lopsided, lopsided.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum("count"), F.sum("id"))
        )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hash_prefix_join_handles_null_duplicate_and_type_widened_keys(
    spark, rows, how
):
    left_df = create_df(spark, SCHEMA, rows)
    join_keys = ["label", "value", "key"]
    right_df = create_df(
        spark, "other int, key string, label string, value long", rows[:200] * 2
    )
    result_df = join_with_hash_prefix(left_df, right_df, join_keys, how)
    expected_df = left_df.join(right_df, join_keys, how)
    assert result_df.columns == expected_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_keys", [[], [1]])
def test_join_keys_with_common_prefix_are_sorted_by_hash_first(
    spark, like_a_cluster, hot_keys
):
    keys_df = spark.range(20).withColumn(
        "key", concat(lit("hospital_a_"), col("id").cast("string"))
    )
    joined_df = salted_lookup(
        keys_df, keys_df.withColumnRenamed("id", "value"), ["key"], ["id"], hot_keys
    )
    assert re.search(r"SortMergeJoin\S* \[\w+#\d+L, key#", get_executed_plan(joined_df))
    assert collect_sorted_rows(joined_df, "id", "value") == [(n, n) for n in range(20)]
