"""Read and write the procedure code file, a CSV of billing codes and their descriptions."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import schemas
from wardledger.operators.conform import conform_to_schema
from wardledger.sources.csv_files import read_csv, write_csv

# Maps lookup table column names to CSV headers.
CSV_HEADERS = {
    "cpt_code": "CPT Codes",
    "description": "Procedure Code Descriptions",
    "category": "Procedure Code",
}


def read_procedure_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table as raw strings, matching columns by header in any order. `category` is optional."""
    df = read_csv(spark, path)
    missing_headers = {CSV_HEADERS["cpt_code"], CSV_HEADERS["description"]} - set(
        df.columns
    )
    if missing_headers:
        raise ValueError(
            f"{path} has no column headed {' or '.join(sorted(missing_headers))}"
        )
    return conform_to_schema(df, schemas.PROCEDURE_LOOKUP, CSV_HEADERS)


def write_procedure_file(procedure_lookup: DataFrame, path: str) -> None:
    """Export a lookup table in the format expected by `read_procedure_file`."""
    write_csv(procedure_lookup.withColumnsRenamed(CSV_HEADERS), path)
