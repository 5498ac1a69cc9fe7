"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger import schemas
from wardledger.sources.extracts import HOSPITAL_B_PATIENT_COLUMNS, SHARED_TABLES

EXTRACT_TABLES = {
    "patients_a": schemas.PATIENTS,
    "patients_b": schemas.rename_fields(schemas.PATIENTS, HOSPITAL_B_PATIENT_COLUMNS),
    "transactions_a": schemas.TRANSACTIONS,
    "transactions_b": schemas.TRANSACTIONS,
    **SHARED_TABLES,
}

# Columns whose values intentionally differ between runs.
NONDETERMINISTIC_COLUMNS = ("transaction_key",)


def get_sample_extract_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_extract(folder: Path, **tables: list[dict[str, Any]]) -> str:
    """Write a Parquet extract and return its path. Missing fields are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_TABLES.items():
        rows = tables.pop(name, [])
        if name == "patients_b":
            rows = [
                {
                    HOSPITAL_B_PATIENT_COLUMNS.get(key, key): value
                    for key, value in row.items()
                }
                for row in rows
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def _sort_key(row: tuple) -> tuple:
    # Compare floats last so rounding error cannot reorder rows that differ in other columns.
    exact_key = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last. Timestamps are in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that df matches the DuckDB result in column names, order, types and rows, ignoring row order."""
    actual = df.drop(*NONDETERMINISTIC_COLUMNS).toArrow()
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
