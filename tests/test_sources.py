"""Tests for config-only onboarding of a hospital with custom column names and formats. Patient data is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import collect_sorted_rows
from wardledger.config import load_sources_config
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.warehouse.load import load_warehouse
from wardledger.plans.warehouse.model import Warehouse
from wardledger.plans.warehouse.reports import read_back_transactions

CONFIG_TEMPLATE = """
claims_folder = "{folder}/claims"
procedure_file = "{folder}/codes.csv"
claim_date_formats = ["d MMM yyyy"]

[hospitals.clinic]
patients_path = "{folder}/people.parquet"
transactions_path = "{folder}/charges.parquet"
transaction_columns = {{ procedure_code = "CPT" }}
date_formats = ["d/M/yyyy"]
"""


def test_custom_column_names_dates_and_codes_load_without_data_loss(spark, tmp_path):
    patient = {"PatientID": "1", "PhoneNumber": "2025550100", "DOB": "02/01/1990"}
    transaction = {
        "Transaction ID": "T1",
        "PatientID": "1",
        "ServiceDate": "4/3/2024",
        "CPT": " g0439",
    }
    pq.write_table(pa.Table.from_pylist([patient]), tmp_path / "people.parquet")
    pq.write_table(
        pa.Table.from_pylist([{**transaction, "Ward No.": 7, "Year": "FY24"}]),
        tmp_path / "charges.parquet",
    )
    (tmp_path / "claims").mkdir()
    (tmp_path / "claims/clinic.csv").write_text("PatientID,ServiceDate\n1,4 Mar 2024\n")
    (tmp_path / "codes.csv").write_text(
        "CPT Codes,Procedure Code Descriptions\nG0439,Wellness visit\n"
    )
    (tmp_path / "sources.toml").write_text(CONFIG_TEMPLATE.format(folder=tmp_path))

    warehouse = Warehouse(spark)
    load_warehouse(
        spark,
        load_sources_config(tmp_path / "sources.toml"),
        warehouse.location,
        EXTRACT_DATE,
    )
    result_df = read_back_transactions(warehouse, "phone_number", "dob")
    assert collect_sorted_rows(
        result_df,
        "patient.*",
        "service_date",
        "procedure_description",
        "ward_no",
        "year_2",
    ) == [
        (
            "+1-202-555-0100",
            date(1990, 1, 2),
            date(2024, 3, 4),
            "Wellness visit",
            7,
            "FY24",
        )
    ]
    assert collect_sorted_rows(
        warehouse.table("fact_claims").read(), "patient_sk", "service_date_sk"
    ) == [(1, 1)]
