"""Cleaning steps for patients and transactions, designed to be chained with `DataFrame.transform`."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    greatest,
    isnull,
    lit,
    month,
    quarter,
    upper,
    year,
)

from wardledger import schemas
from wardledger.functions.dates import age_on, coerce_to_date
from wardledger.functions.identity import format_phone, is_valid_email
from wardledger.functions.money import coverage_ratio, nan_to_null, payment_status
from wardledger.functions.text import normalize_text, strip, title_case
from wardledger.operators.conform import nans_to_null
from wardledger.operators.dedup import keep_first
from wardledger.scratch import materialize

log = logging.getLogger(__name__)

NAME_COLUMNS = ("first_name", "last_name", "middle_name")


def _get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]


def standardize_names(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Title-case the given columns without trimming whitespace. Missing columns are skipped."""
    return df.withColumns(
        {name: title_case(name) for name in _get_existing_columns(df, columns)}
    )


def clean_phone_numbers(df: DataFrame, column: str = "phone_number") -> DataFrame:
    """Format the last ten digits, including any extension, as +1-XXX-XXX-XXXX. Shorter numbers become null."""
    return df.withColumn(column, format_phone(column))


def mark_valid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Add `email_valid`, or return `df` unchanged if the email column is missing."""
    return (
        df.withColumn("email_valid", is_valid_email(column))
        if column in df.columns
        else df
    )


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to trimmed lowercase strings for comparison."""
    return df.withColumns(
        {name: normalize_text(col(name).cast("string")) for name in columns}
    )


def parse_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the given columns as dates, skipping missing columns. Unparseable values become null."""
    return df.withColumns(
        {
            name: coerce_to_date(name, df.schema[name].dataType, formats)
            for name in _get_existing_columns(df, columns)
        }
    )


def add_age(df: DataFrame, as_of: Column | date, column: str = "dob") -> DataFrame:
    """Add `age` in 365-day years; null if the birth date is missing or unparseable."""
    return df.withColumn(
        "age", age_on(as_of, coerce_to_date(column, df.schema[column].dataType))
    )


def flag_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add `data_quality_flag`: 1 if any of the columns (all by default) is null or NaN, else 0."""
    dtypes = dict(df.dtypes)
    values = [
        nan_to_null(name) if dtypes[name] in ("float", "double") else name
        for name in columns or dtypes
    ]
    any_missing = greatest(lit(False), *map(isnull, values))
    return df.withColumn("data_quality_flag", any_missing.cast("int"))


def standardize_procedures(df: DataFrame) -> DataFrame:
    """Convert `procedure_code` to a trimmed uppercase string and `procedure_description` to trimmed title case."""
    dtypes = dict(df.dtypes)
    case_converters = {"procedure_code": upper, "procedure_description": title_case}
    return df.withColumns(
        {
            name: (
                case_converters[name](strip(name))
                if dtypes[name] == "string"
                else col(name).cast("string")
            )
            for name in _get_existing_columns(df, list(case_converters))
        }
    )


def add_coverage(df: DataFrame) -> DataFrame:
    """Add `coverage_percent`, which despite its name is a ratio: 1.0 means paid in full."""
    return df.withColumn("coverage_percent", coverage_ratio())


def add_payment_status(df: DataFrame) -> DataFrame:
    """Add `payment_status`: Pending, Denied, Partial or Paid."""
    return df.withColumn("payment_status", payment_status())


def add_calendar_fields(df: DataFrame, column: str = "service_date") -> DataFrame:
    """Parse the column as a date and add its `year`, `month`, `quarter` and English `weekday` name."""
    return parse_dates(df, [column]).withColumns(
        {
            "year": year(column),
            "month": month(column),
            "quarter": quarter(column),
            "weekday": date_format(column, "EEEE"),
        }
    )


def add_transaction_key(df: DataFrame) -> DataFrame:
    """Add a random UUID as `transaction_key`."""
    return df.withColumn("transaction_key", expr("uuid()"))


def deduplicate_patients(
    patients: DataFrame, key: str = "unified_patient_id"
) -> DataFrame:
    """Keep one row per key, preferring the hospital whose `source` sorts first.

    Logs row and duplicate counts per hospital, attributing duplicates to the hospital whose row was kept.
    """
    order_by = ["source", *schemas.PATIENTS.names]
    deduplicated = materialize(
        keep_first(patients, [key], order_by, _n_rows=count("*"))
    )
    for source, n_unique, n_rows in (
        deduplicated.groupBy("source").agg(count("*"), F.sum("_n_rows")).collect()
    ):
        log.info(
            "%s: %d patient rows, %d duplicates removed",
            source,
            n_rows,
            n_rows - n_unique,
        )
    return deduplicated.drop("_n_rows")


def clean_patient_rows(patients: DataFrame, as_of: Column | date) -> DataFrame:
    """Clean names and phone numbers of unified patients and add `age` and `data_quality_flag`.

    The flag is computed last, so it also catches phone numbers set to null for being too short.
    """
    checked_columns = [
        name for name in schemas.CLEAN_PATIENTS.names if name != "data_quality_flag"
    ]
    return (
        patients.transform(standardize_names)
        .transform(clean_phone_numbers)
        .transform(add_age, as_of)
        .transform(flag_missing_values, checked_columns)
    )


def clean_transaction_rows(transactions: DataFrame) -> DataFrame:
    """Standardize codes and add coverage, payment status, calendar fields and a row key, without a shuffle."""
    return (
        transactions.transform(nans_to_null)
        .transform(standardize_procedures)
        .transform(add_coverage)
        .transform(add_payment_status)
        .transform(add_calendar_fields)
        .transform(add_transaction_key)
    )
