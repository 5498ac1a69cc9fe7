"""Tests for table write modes, storage layout and failure handling."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import get_executed_plan, create_df, collect_sorted_rows
from wardledger.sources.keyed_tables import KeyedTable
from wardledger.sources.tables import (
    TableLayout,
    Table,
    TableNotEmptyError,
    TableNotFoundError,
)

SCHEMA = "id string, day date"
FIRST, SECOND, THIRD = (date(2024, 1, n) for n in (1, 2, 3))
ROWS = [("a", FIRST), ("b", SECOND), ("c", THIRD), ("d", None)]
DAILY_LAYOUT = TableLayout(partition_by="day", cluster_by=("id",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), DAILY_LAYOUT)


def test_distinguishes_missing_table_from_non_table_directory(spark, table, tmp_path):
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()
    create_df(spark, SCHEMA, ROWS).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="not written as a table"):
        table.exists()


def test_load_if_empty_requires_missing_or_empty_table(spark, table):
    df = create_df(spark, SCHEMA, ROWS)
    assert collect_sorted_rows(table.load_if_empty(df).read()) == ROWS
    with pytest.raises(TableNotEmptyError):
        table.load_if_empty(df)
    empty_df = table.replace(df.limit(0)).read()
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)
    assert collect_sorted_rows(table.load_if_empty(df).read()) == ROWS


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(create_df(spark, SCHEMA, ROWS[:1]))
    table.append(
        create_df(spark, "n int, day date, id string", [(5, FIRST, "b")]).withColumn(
            "untyped", lit(None)
        )
    )
    with pytest.raises(ValueError, match="id is stored as string"):
        table.append(create_df(spark, "id int, day date", [(1, FIRST)]))
    assert collect_sorted_rows(table.read()) == [
        ("a", FIRST, None, None),
        ("b", FIRST, 5, None),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, SCHEMA, ROWS))
    failing_df = table.read().withColumn(
        "id", when(col("id") == "c", raise_error("disk full")).otherwise("x")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == ROWS


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    snapshot_df = table.replace(create_df(spark, SCHEMA, ROWS)).read()
    assert (
        collect_sorted_rows(table.replace(snapshot_df.where("id < 'c'")).read())
        == ROWS[:2]
    )
    assert collect_sorted_rows(snapshot_df) == ROWS
    assert len(table.unused_folders()) == 1


def test_append_skips_duplicate_batch_id(spark, table):
    for batch_id, row in zip((0, 0, 1), ROWS):
        table.append(create_df(spark, SCHEMA, [row]), batch_id)
    assert collect_sorted_rows(table.read(), "id") == [("a",), ("c",)]
    assert table.unused_folders() == []


def test_files_are_sorted_and_date_filter_prunes_partitions(spark, table):
    rows = [
        (f"{n * 37 % 101:03}", day) for n in range(101) for day in (FIRST, SECOND, None)
    ]
    table.replace(create_df(spark, SCHEMA, rows).repartition(5))
    files = list(Path(str(table)).rglob("*.parquet"))
    assert len(files) == 3
    for file in files:
        ids = pq.ParquetFile(file).read().column("id").to_pylist()
        assert ids == sorted(ids)
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        table.read().where(col("day") == FIRST)
    )


def test_derives_monthly_partition_column_from_string_dates(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableLayout("paid_date", grain="month"))
    result_df = table.replace(
        create_df(spark, "paid_date string", [("01/31/2024",), ("tbd",)])
    ).read()
    assert collect_sorted_rows(result_df, "paid_date", "paid_month") == [
        ("01/31/2024", FIRST),
        ("tbd", None),
    ]


def test_replace_days_preserves_files_in_other_partitions(spark, table):
    files_before = set(
        table.replace(create_df(spark, SCHEMA, ROWS)).read().inputFiles()
    )
    replacement_df = create_df(
        spark, SCHEMA, [("outside", FIRST), ("new", THIRD), ("undated", None)]
    )
    for _ in range(2):
        result_df = table.replace_days(replacement_df, [SECOND, THIRD]).read()
        assert collect_sorted_rows(result_df) == [
            ("a", FIRST),
            ("d", None),
            ("new", THIRD),
        ]
    assert all(
        f"day={THIRD}" in file for file in set(result_df.inputFiles()) - files_before
    )


def test_replace_days_overwrites_null_partition_only_when_specified(spark, table):
    table.replace(create_df(spark, SCHEMA, ROWS))
    replacement_df = create_df(spark, SCHEMA, [("undated", None)])
    assert collect_sorted_rows(table.replace_days(replacement_df, []).read()) == ROWS
    assert collect_sorted_rows(
        table.replace_days(replacement_df, [FIRST, None]).read()
    ) == [*ROWS[1:3], ("undated", None)]


def test_compaction_preserves_rows_and_duplicate_batch_detection(spark, table):
    for batch_id, row in enumerate(ROWS):
        table.append(create_df(spark, SCHEMA, [row]), batch_id)
    table.compact().append(create_df(spark, SCHEMA, ROWS[-1:]), len(ROWS) - 1)
    assert (collect_sorted_rows(table.read()), table.count_loads()) == (ROWS, 1)


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    keyed_table = KeyedTable(table, ["key"], compact_after=2)
    batches = [
        [("a", 0), ("a", 1), ("b", 0), (None, 0)],
        [("a", 2)],
        [(None, 3), ("c", 3)],
        [("c", 4), ("c", 5)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            keyed_table.put(create_df(spark, "key string, n int", rows), batch_id)
            assert table.count_loads() <= 2
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", 2),
        ("b", 0),
        ("c", 4),
        ("c", 5),
        (None, 3),
    ]


def test_compacting_keyed_table_by_path_keeps_latest_row_per_key(spark, table):
    keyed_table = KeyedTable(table, ["id"])
    keyed_table.put(create_df(spark, SCHEMA, ROWS))
    keyed_table.put(create_df(spark, SCHEMA, [("a", THIRD)]))
    compacted_table = Table(spark, str(table)).compact()
    assert (
        collect_sorted_rows(compacted_table.read()),
        compacted_table.count_loads(),
    ) == ([("a", THIRD), *ROWS[1:]], 1)
    keyed_table.put(create_df(spark, SCHEMA, [("b", None)]))
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", THIRD),
        ("b", None),
        *ROWS[2:],
    ]
    assert collect_sorted_rows(
        table.replace_days(create_df(spark, SCHEMA, []), [None]).read(), "id"
    ) == [("a",), ("c",)]


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    keyed_table = KeyedTable(table, ["id"], compact_after=2)
    keyed_table.put(spark.range(50_000).withColumn("n", lit(0)))
    base_files = set(keyed_table.read().inputFiles())
    for n in (1, 2, 3):
        keyed_table.put(spark.range(n, n + 2).withColumn("n", lit(n)))
    assert (
        base_files < set(keyed_table.read().inputFiles()) and table.count_loads() == 2
    )
    assert collect_sorted_rows(keyed_table.read().where("id < 6")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 0),
    ]
