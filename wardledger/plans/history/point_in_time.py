"""Point-in-time lookups on the patient history.

A version is valid from its `effective_date` until its `expiry_date`, or indefinitely if that is null. If an
invalid history has overlapping versions, the one with the latest `effective_date` is used, with ties broken
by the highest surrogate key.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from wardledger.functions.dates import ceil_to_utc_date, to_utc_midnight
from wardledger.operators.dedup import keep_last
from wardledger.operators.history import PATIENT_DIMENSION
from wardledger.operators.intervals import find_max_covering_value
from wardledger.operators.joins import lookup


def get_versions_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return one row per `patient_key`: the version valid at the start of `as_of` in UTC."""
    as_of_ts = to_utc_midnight(as_of)
    is_valid = (col("effective_date") <= as_of_ts) & (
        isnull("expiry_date") | (col("expiry_date") > as_of_ts)
    )
    return keep_last(
        PATIENT_DIMENSION.keyed(history.where(is_valid)),
        ["patient_key"],
        ["effective_date", "patient_sk"],
    )


def join_versions_at_service_date(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Look up the patient surrogate key, version number and address as of each transaction's service date.

    `outcome` is `matched`, or the reason no version matched: `unknown_patient`, `undated` or `no_version`.
    """
    charges = PATIENT_DIMENSION.keyed(transactions).select(
        "source", "transaction_id", "patient_key", col("service_date").alias("day")
    )
    versions = PATIENT_DIMENSION.keyed(history).select(
        "patient_key",
        ceil_to_utc_date("effective_date").alias("start"),
        ceil_to_utc_date("expiry_date").alias("end"),
        struct("effective_date", "patient_sk", "version", "address").alias("value"),
    )
    versions_by_day = find_max_covering_value(charges, versions, "patient_key")
    outcome = (
        when(isnull("is_known"), "unknown_patient")
        .when(isnull("day"), "undated")
        .when(isnull("value"), "no_version")
        .otherwise("matched")
    )
    joined = lookup(
        charges,
        versions_by_day.withColumn("is_known", lit(True)),
        ["patient_key", "day"],
        match_nulls=True,
    )
    return joined.select(
        "source",
        "transaction_id",
        "value.patient_sk",
        "value.version",
        "value.address",
        outcome.alias("outcome"),
    )
