"""Tests for JDBC extraction, using synthetic data in an in-memory Derby database embedded in the test JVM."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import get_executed_plan, collect_sorted_rows
from wardledger import schemas
from wardledger.plans.warehouse.load import Sources, load_warehouse
from wardledger.plans.warehouse.model import Warehouse
from wardledger.sources.hospitals import DatabaseHospital

TRANSACTION_IDS = [*(f"T{n}" for n in range(90)), "t1", "T1 ", "o'clock", "é", None]
SERVICE_DATES = ["'2024-03-01'", "'2024-03-01'", "'2042-01-01'", "'2003-01-01'", "NULL"]


@pytest.fixture(scope="module")
def clinic(spark):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:memory:clinic"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    execute("CREATE TABLE people (ID INT, F_Name VARCHAR(50), DOB DATE, Extra INT)")
    execute("INSERT INTO people VALUES (1, 'ann', '1985-01-05', 0), (2, '', NULL, 0)")
    execute(
        "CREATE TABLE transactions (TransactionID VARCHAR(50), PatientID INT, ServiceDate DATE, Amount FLOAT)"
    )
    for n, key in enumerate(TRANSACTION_IDS):
        literal = "NULL" if key is None else "'" + key.replace("'", "''") + "'"
        execute(
            f"INSERT INTO transactions VALUES ({literal}, {n % 3}, {SERVICE_DATES[n % 5]}, 1.5)"
        )
    execute(
        "CREATE VIEW odd_keys AS SELECT 'l''é ' || TransactionID || '\\' AS TransactionID FROM transactions"
    )
    connection.close()
    return DatabaseHospital(
        name="clinic",
        url=url,
        patients_table="people",
        patient_columns={"patient_id": "id", "first_name": "f_name"},
        rows_per_connection=20,
    )


def test_jdbc_read_conforms_to_common_schema(spark, clinic):
    patients_df = clinic.patients(spark)
    assert patients_df.schema.simpleString() == schemas.PATIENTS.simpleString()
    assert collect_sorted_rows(patients_df, "patient_id", "first_name", "dob") == [
        ("1", "ann", date(1985, 1, 5)),
        ("2", "", None),
    ]


def test_partitioned_read_returns_each_row_exactly_once(spark, clinic):
    partitioned_df = clinic.transactions(spark)
    unpartitioned_df = replace(clinic, max_connections=1).transactions(spark)
    assert (
        partitioned_df.rdd.getNumPartitions(),
        unpartitioned_df.rdd.getNumPartitions(),
    ) == (5, 1)
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(unpartitioned_df)
    assert unpartitioned_df.count() == len(TRANSACTION_IDS)


def test_date_range_filter_is_pushed_down(spark, clinic):
    march_df = clinic.transactions(spark, date(2024, 3, 1), date(2024, 3, 31))
    assert "*GreaterThanOrEqual(SERVICEDATE" in get_executed_plan(march_df)
    assert march_df.count() == 38


def test_partitioned_read_handles_keys_that_need_escaping(spark, clinic):
    partitioned_df = replace(clinic, transactions_table="odd_keys").transactions(spark)
    assert (
        partitioned_df.rdd.getNumPartitions(),
        partitioned_df.distinct().count(),
        partitioned_df.count(),
    ) == (5, 95, 95)


def test_warehouse_loads_from_jdbc_source(spark, clinic, tmp_path):
    (tmp_path / "claims").mkdir()
    (tmp_path / "claims/from_clinic.csv").write_text(
        "PatientID,ServiceDate\n2,03/01/2024\n"
    )
    (tmp_path / "codes.csv").write_text("CPT Codes,Procedure Code Descriptions\n")
    warehouse = Warehouse(spark)
    sources = Sources([clinic], str(tmp_path / "claims"), str(tmp_path / "codes.csv"))
    report = load_warehouse(spark, sources, warehouse.location, date(2025, 1, 1))
    missing_counts = {
        (check.fact_table, check.fact_key): check.n_missing
        for check in report.missing_keys
    }
    assert (
        missing_counts["fact_transactions", "patient_sk"],
        missing_counts["fact_transactions", "service_date_sk"],
    ) == (32, 19)
    claims_df = warehouse.table("fact_claims").read()
    assert collect_sorted_rows(
        claims_df, "source", "patient_sk", "service_date_sk"
    ) == [("clinic", 2, 2)]
