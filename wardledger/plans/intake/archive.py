"""Parsing and summarizing archived weekly claim reports, which store dates as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from wardledger.functions.identity import infer_source_from_filename
from wardledger.operators.cleaning import parse_dates
from wardledger.sources.tables import TableLayout

ARCHIVE_DATES = ("service_date", "claim_date", "paid_date")
ARCHIVE_LAYOUT = TableLayout(partition_by="service_date", cluster_by=("claim_id",))


def parse_claim_reports(claims: DataFrame) -> DataFrame:
    """Parse date strings and add `source`, `invalid_service_date` and `n_unreadable` (the unparseable date count)."""
    n_non_null_dates = sum(isnotnull(name).cast("int") for name in ARCHIVE_DATES)
    return (
        parse_dates(claims.withColumn("_n_texts", n_non_null_dates), ARCHIVE_DATES)
        .withColumns(
            {
                "source": infer_source_from_filename(),
                "invalid_service_date": isnull("service_date"),
                "n_unreadable": col("_n_texts") - n_non_null_dates,
            }
        )
        .drop("_n_texts")
    )


def summarize_daily_partitions(claims: DataFrame) -> DataFrame:
    """Return the row count, distinct claim count and claim id range per day for a table in `ARCHIVE_LAYOUT`."""
    claim_counts = claims.groupBy("service_day", "claim_id").count()
    return claim_counts.groupBy("service_day").agg(
        F.sum("count").alias("n_rows"),
        count("claim_id").alias("n_claims"),
        F.min("claim_id").alias("min_claim_id"),
        F.max("claim_id").alias("max_claim_id"),
    )
