"""Warehouse data model: table locations, storage layouts and foreign keys."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import schemas
from wardledger.operators.history import prepare_history
from wardledger.operators.joins import union_by_name
from wardledger.operators.quality import ForeignKey
from wardledger.scratch import new_scratch_path
from wardledger.sources.tables import (
    TableLayout,
    Table,
    TableNotFoundError,
    read_consistent_snapshot,
)

STAR_TABLES = {
    "dim_patients": TableLayout(
        partition_by="effective_date", cluster_by=("unified_patient_id",)
    ),
    "dim_providers": TableLayout(),
    "dim_procedures": TableLayout(),
    "dim_date": TableLayout(partition_by="date"),
    "fact_transactions": TableLayout(
        partition_by="service_date", cluster_by=("claim_id",)
    ),
    "fact_claims": TableLayout(partition_by="service_date", cluster_by=("claim_id",)),
}

FOREIGN_KEYS = (
    ForeignKey("fact_transactions", "patient_sk", "dim_patients", "patient_sk"),
    ForeignKey("fact_transactions", "provider_sk", "dim_providers", "provider_sk"),
    ForeignKey("fact_transactions", "procedure_sk", "dim_procedures", "procedure_sk"),
    ForeignKey("fact_transactions", "service_date_sk", "dim_date", "date_sk"),
    ForeignKey("fact_claims", "patient_sk", "dim_patients", "patient_sk"),
    ForeignKey("fact_claims", "service_date_sk", "dim_date", "date_sk"),
    ForeignKey("fact_claims", "paid_date_sk", "dim_date", "date_sk"),
)

# The surrogate key of each table that has one.
SURROGATE_KEYS = {fk.dim_table: fk.dim_key for fk in FOREIGN_KEYS} | {
    "fact_claims": "claim_sk"
}


def get_passthrough_columns(transactions: DataFrame) -> list[str]:
    """Return the source columns to pass through to the stored transaction fact table.

    These are `modified_date`, which is used to detect stale updates, and any hospital-specific columns.
    """
    standard_columns = {*schemas.LANDED_TRANSACTIONS.names, "unified_patient_id"}
    return [
        "modified_date",
        *[name for name in transactions.columns if name not in standard_columns],
    ]


class Warehouse:
    """A folder with one subfolder per table. Defaults to a scratch location that is removed on application exit."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "warehouse")

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return the named table, which may not exist yet. Star schema tables default to their declared layout."""
        return Table(
            self.spark,
            f"{self.location}/{name}",
            layout or STAR_TABLES.get(name, TableLayout()),
        )

    def read(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of the named tables, so their keys match even during a load."""
        return read_consistent_snapshot([self.table(name) for name in names])

    def create_views(self) -> None:
        """Register the current snapshot of each existing star schema table as a temporary view for `spark.sql`."""
        names = [name for name in STAR_TABLES if self.table(name).exists()]
        for name, df in zip(names, self.read(*names)):
            df.createOrReplaceTempView(name)

    def is_referred_to(self, dimension: str) -> bool:
        """Return whether the dimension exists and a stored fact table references it, so its keys must not change."""
        fact_tables = {
            fk.fact_table for fk in FOREIGN_KEYS if fk.dim_table == dimension
        }
        return self.table(dimension).exists() and any(
            self.table(fact).exists() for fact in fact_tables
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because they are only valid together."""
        return f"{self.location}/checkpoints/{stream_name}"

    def patient_history(self) -> DataFrame:
        """Return the stored patient dimension, conformed to the current schema and ready for a merge.

        Only a missing table is treated as empty. Other read errors propagate, because treating
        them as an initial load would reset every patient's history.
        """
        empty_df = self.spark.createDataFrame([], schemas.PATIENT_HISTORY).limit(0)
        try:
            stored_history = self.table("dim_patients").read()
        except TableNotFoundError:
            return empty_df
        return union_by_name(
            [empty_df, prepare_history(stored_history.drop("effective_day"))]
        )

    def adopt_patient_history(self, history: DataFrame) -> None:
        """Seed `dim_patients` from an external patient history, unless the table already exists."""
        table = self.table("dim_patients")
        if not table.exists():
            table.replace(history)
