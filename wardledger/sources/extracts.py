"""Readers for the extract directory, which contains one Parquet table per input, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import schemas
from wardledger.functions.identity import HOSPITAL_A, HOSPITAL_B
from wardledger.operators.conform import nans_to_null
from wardledger.scratch import new_scratch_path
from wardledger.sources.hospitals import (
    DeclaredParquetHospital,
    ParquetHospital,
    read_all_patients,
    read_all_transactions,
)
from wardledger.sources.procedure_codes import write_procedure_file
from wardledger.sources.text_folders import write_files

# Maps canonical patient column names to hospital B's names, where they differ.
HOSPITAL_B_PATIENT_COLUMNS = {
    "patient_id": "id",
    "first_name": "f_name",
    "last_name": "l_name",
    "middle_name": "m_name",
}

# Schemas of the tables that contain rows from both hospitals.
SHARED_TABLES = {
    "patient_history": schemas.PATIENT_HISTORY,
    "patient_updates": schemas.PATIENT_UPDATES,
    "transaction_updates": schemas.TRANSACTION_UPDATES,
    "encounters": schemas.ENCOUNTERS,
    "claim_lines": schemas.CLAIM_LINES,
    "claims": schemas.CLAIMS,
    "providers": schemas.PROVIDERS,
    "procedure_lookup": schemas.PROCEDURE_LOOKUP,
}


def get_hospital_sources(data_dir: str) -> list[ParquetHospital]:
    """Return the sources for both hospitals, whose tables are suffixed `_a` and `_b`."""
    return [
        DeclaredParquetHospital(
            name=HOSPITAL_A,
            patients_path=f"{data_dir}/patients_a.parquet",
            transactions_path=f"{data_dir}/transactions_a.parquet",
        ),
        DeclaredParquetHospital(
            name=HOSPITAL_B,
            patients_path=f"{data_dir}/patients_b.parquet",
            transactions_path=f"{data_dir}/transactions_b.parquet",
            patient_columns=HOSPITAL_B_PATIENT_COLUMNS,
        ),
    ]


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of `SHARED_TABLES`, converting NaN to null."""
    return nans_to_null(
        spark.read.schema(SHARED_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")
    )


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both hospitals' raw patient records into one schema, adding `source` and `unified_patient_id`."""
    return read_all_patients(spark, get_hospital_sources(data_dir))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both hospitals' transactions, adding `source` and `unified_patient_id` and converting NaN to null."""
    return read_all_transactions(spark, get_hospital_sources(data_dir))


def unpack_claims_folder(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the claims files from the `claim_lines` extract in a scratch directory and return its path."""
    claims_dir = new_scratch_path(spark, "claims")
    write_files(read_extract(spark, data_dir, "claim_lines"), claims_dir)
    return claims_dir


def unpack_procedure_file(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the procedure code CSV from the `procedure_lookup` extract and return its path."""
    path = new_scratch_path(spark, "procedure-codes")
    write_procedure_file(read_extract(spark, data_dir, "procedure_lookup"), path)
    return path
