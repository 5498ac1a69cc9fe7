"""Read hospital patients and transactions from JDBC, Parquet or CSV sources."""

import logging
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from wardledger import schemas
from wardledger.files import write_parquet
from wardledger.operators.conform import (
    filter_date_range,
    conform_to_schema,
    find_column,
    nans_to_null,
    union_hospital_tables,
)
from wardledger.scratch import new_scratch_path
from wardledger.session import run_in_parallel
from wardledger.sources.csv_files import MAX_UNSPLIT_FILE_BYTES, read_large_csv

log = logging.getLogger(__name__)

_SAMPLES_PER_RANGE = 10
# SQL dialects handle backslashes and control characters in literals differently. A key truncated at the
# first such character works equally well as a partition boundary.
_NON_PORTABLE_SUFFIX_PATTERN = re.compile(r"[\\\x00-\x1f].*", re.DOTALL)
# Columns added to transactions during cleaning and loading. Source columns with colliding names are numbered.
_ADDED_COLUMNS = """
    source unified_patient_id patient_key coverage_percent payment_status year month quarter weekday transaction_key
    patient_sk provider_sk procedure_sk procedure_description service_date_sk update_id patient day_of_week
    """.split()


@dataclass(frozen=True, kw_only=True)
class Hospital(ABC):
    """Base class for a hospital source system.

    Column matching ignores case and underscores. For names that differ in other ways, `patient_columns` and
    `transaction_columns` map canonical names to source names. `date_formats` lists the Spark datetime patterns
    for dates stored as strings. `file_marker` identifies the hospital in claims file names and defaults
    to `name`.
    """

    name: str
    patient_columns: Mapping[str, str] = field(default_factory=dict)
    transaction_columns: Mapping[str, str] = field(default_factory=dict)
    date_formats: Sequence[str] = ()
    file_marker: str | None = None

    def patients(self, spark: SparkSession) -> DataFrame:
        """Read the patients table and conform it to the canonical schema."""
        df = self._keyed(spark, "patients", "patient_id", self.patient_columns)
        return conform_to_schema(
            df, schemas.PATIENTS, self.patient_columns, self.date_formats
        )

    def transactions(
        self,
        spark: SparkSession,
        start_date: date | None = None,
        end_date: date | None = None,
        date_column: str = "service_date",
    ) -> DataFrame:
        """Read billing transactions, filtering on `date_column` if both date bounds are given.

        Source-specific columns follow the canonical ones. Procedure codes stored as strings keep that type,
        so alphanumeric codes are preserved.
        """
        df = self._keyed(
            spark, "transactions", "transaction_id", self.transaction_columns
        )
        code_field = find_column(df, "procedure_code", self.transaction_columns)
        has_string_codes = code_field is not None and isinstance(
            code_field.dataType, StringType
        )
        schema = (
            schemas.TEXT_CODED_TRANSACTIONS
            if has_string_codes
            else schemas.TRANSACTIONS
        )
        df = conform_to_schema(
            df,
            schema,
            self.transaction_columns,
            self.date_formats,
            True,
            _ADDED_COLUMNS,
        )
        return filter_date_range(df, date_column, start_date, end_date)

    def land(
        self,
        spark: SparkSession,
        landing_dir: str,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> "ParquetHospital":
        """Extract both tables, tagged with `source`, to a new directory and return a source that reads from it.

        If either date bound is given, transactions are filtered by service date. Both bounds are inclusive.
        """
        date_range = (
            (start_date or date.min, end_date or date.max)
            if start_date or end_date
            else ()
        )

        def extract(table: str) -> str:
            path = f"{landing_dir}/{table}"
            df = (
                self.patients(spark)
                if table == "patients"
                else self.transactions(spark, *date_range)
            )
            write_parquet(df.withColumn("source", lit(self.name)), path)
            log.info(
                "%s: extracted %d %s",
                self.name,
                spark.read.parquet(path).count(),
                table,
            )
            return path

        patients, transactions = run_in_parallel(
            spark, partial(extract, "patients"), partial(extract, "transactions")
        )
        return ParquetHospital(
            name=self.name, patients_path=patients, transactions_path=transactions
        )

    def snapshot(self, spark: SparkSession) -> "Hospital":
        """Return a snapshot of the source for cheap, repeatable reads."""
        return self.land(spark, new_scratch_path(spark, "extract"))

    def _keyed(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        column_mapping: Mapping[str, str],
    ) -> DataFrame:
        """Read a table, raising an error if its key column is missing instead of loading rows of nulls."""
        df = self._read(spark, table)
        if find_column(df, key, column_mapping) is None:
            raise ValueError(f"the {table} of {self.name} have no column {key}")
        return df

    @abstractmethod
    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw `patients` or `transactions` table from the source."""


@dataclass(frozen=True, kw_only=True)
class ParquetHospital(Hospital):
    """A source backed by Parquet extracts. The `source` column added by `land` is dropped on read."""

    patients_path: str
    transactions_path: str

    def snapshot(self, spark: SparkSession) -> Hospital:
        """Return this source, since its files already serve as a snapshot."""
        return self

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(
            self.patients_path if table == "patients" else self.transactions_path
        ).drop("source")


@dataclass(frozen=True, kw_only=True)
class DeclaredParquetHospital(ParquetHospital):
    """A Parquet source that matches `schemas` exactly, so reports can skip schema inference."""

    def snapshot(self, spark: SparkSession) -> Hospital:
        """Return a source that infers its schema from the files, since loads do not rely on the declared one."""
        return ParquetHospital(**vars(self))

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        if table == "patients":
            path = self.patients_path
            schema = schemas.rename_fields(schemas.PATIENTS, self.patient_columns)
        else:
            path = self.transactions_path
            schema = schemas.rename_fields(
                schemas.TRANSACTIONS, self.transaction_columns
            )
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True, kw_only=True)
class CsvHospital(Hospital):
    """A source backed by CSV exports. Columns are matched by header, such as `PatientID,FirstName,...`.

    Each table is a file or a directory of files, and addresses may span multiple lines. Files larger than
    `largest_whole_file` bytes are split across tasks, at the cost of a shuffle.
    """

    patients_path: str
    transactions_path: str
    largest_whole_file: int = MAX_UNSPLIT_FILE_BYTES

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        path = self.patients_path if table == "patients" else self.transactions_path
        return read_large_csv(spark, path, self.largest_whole_file)


@dataclass(frozen=True, kw_only=True)
class DatabaseHospital(Hospital):
    """A source backed by a relational database. `properties` are Spark JDBC options, such as user and password.

    Large tables are read over parallel connections, range-partitioned on the primary key (the first column).
    Unlike date ranges, key ranges use the primary key index and stay balanced even when dates are skewed.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    patients_table: str = "patients"
    transactions_table: str = "transactions"
    rows_per_connection: int = 500_000
    max_connections: int = 32

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        table = self.patients_table if table == "patients" else self.transactions_table
        df = self._query(spark, table)
        predicates = self._key_ranges(spark, table, df.columns[0])
        return self._query(spark, table, predicates) if predicates else df

    def _query(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _key_ranges(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Build JDBC partition predicates such that every row matches exactly one.

        Return an empty list if a single connection is sufficient.
        """
        n_rows = int(
            self._query(spark, f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[
                0
            ]
        )
        n_ranges = min(
            math.ceil(n_rows / self.rows_per_connection), self.max_connections
        )
        if n_ranges <= 1:
            return []
        key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key)
        stride = max(n_rows // (n_ranges * _SAMPLES_PER_RANGE), 1)
        subquery = f"SELECT {key} AS k, ROW_NUMBER() OVER () AS n FROM {table}"
        sample_df = self._query(
            spark,
            f"(SELECT k FROM ({subquery}) numbered WHERE MOD(n, {stride}) = 0) sampled",
        )
        sampled_keys = sorted({row[0] for row in sample_df.dropna().collect()})
        step = max(math.ceil(len(sampled_keys) / n_ranges), 1)
        bounds = [_to_sql_literal(bound) for bound in sampled_keys[step::step]]
        if not bounds:
            log.warning(
                "%s: %s is read over one connection, as its key has too few values",
                self.name,
                table,
            )
            return []
        # Each range excludes all earlier ones, so the ranges are disjoint under any database collation.
        upper_bounds = [f"{key} < {bound}" for bound in bounds]
        lower_bounds = [f"{key} >= {bound}" for bound in bounds]
        remaining = [
            " AND ".join(lower_bounds[:i] + upper_bounds[i : i + 1])
            for i in range(1, len(bounds) + 1)
        ]
        return [f"{upper_bounds[0]} OR {key} IS NULL", *remaining]


def _to_sql_literal(key: object) -> str:
    if isinstance(key, Number):
        return str(key)
    return "'" + _NON_PORTABLE_SUFFIX_PATTERN.sub("", str(key)).replace("'", "''") + "'"


def read_all_patients(spark: SparkSession, hospitals: Sequence[Hospital]) -> DataFrame:
    """Union all hospitals' patients, adding `source` and `unified_patient_id`."""
    return union_hospital_tables(
        {hospital.name: hospital.patients(spark) for hospital in hospitals}
    )


def read_all_transactions(
    spark: SparkSession,
    hospitals: Sequence[Hospital],
    start_date: date | None = None,
    end_date: date | None = None,
    date_column: str = "service_date",
) -> DataFrame:
    """Union all hospitals' transactions, adding `source` and `unified_patient_id` and converting NaN to null."""
    tables = {
        hospital.name: hospital.transactions(spark, start_date, end_date, date_column)
        for hospital in hospitals
    }
    return nans_to_null(union_hospital_tables(tables))


def get_claim_file_markers(hospitals: Sequence[Hospital]) -> dict[str, str]:
    """Map each hospital name to its claims file marker, in order of matching precedence."""
    return {
        hospital.name: (
            hospital.name if hospital.file_marker is None else hospital.file_marker
        )
        for hospital in hospitals
    }
