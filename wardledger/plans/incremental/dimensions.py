"""Handling of late-arriving dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, when

from wardledger.functions.identity import patient_key
from wardledger.functions.money import sum_billed_cents
from wardledger.operators.history import PATIENT_DIMENSION
from wardledger.operators.joins import union_by_name
from wardledger.operators.star import (
    build_new_members,
    assign_surrogate_keys,
    get_observed_dates,
)
from wardledger.sources.tables import Table


def natural_keys(transactions: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct providers, procedures and dates in `transactions`, each as a string `natural_key` column."""
    keys_by_dimension = {
        "provider": transactions.select("provider_id"),
        "procedure": transactions.select("procedure_code"),
        "date": get_observed_dates(transactions),
    }
    return {
        dimension: keys.distinct().select(keys[0].cast("string").alias("natural_key"))
        for dimension, keys in keys_by_dimension.items()
    }


def register_members(table: Table, members: DataFrame) -> Table:
    """Insert missing members with a surrogate key `sk`. Members added after the initial load are flagged `is_new`."""
    if not table.exists():
        return table.replace(
            assign_surrogate_keys(members, "sk").withColumn("is_new", lit(False))
        )
    return table.append(
        build_new_members(table.read(), members, "sk").withColumn("is_new", lit(True))
    )


def find_unregistered_patients(
    transactions: DataFrame, patients: DataFrame, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return billed patient keys that are missing from `patients`, with their charges and a `resolution`.

    The resolution is `no_id`, `in_history`, `arrived_late` or `unknown`. The four tables are unioned and aggregated
    in a single shuffle, which avoids join skew from hot keys such as a house account.
    """
    combined = union_by_name(
        [
            transactions.select(patient_key(), "amount", lit(True).alias("billed")),
            patients.select(patient_key(), lit(True).alias("registered")),
            PATIENT_DIMENSION.keyed(history).select(
                "patient_key", lit(True).alias("in_history")
            ),
            updates.select(patient_key(), "extracted_at"),
        ]
    )
    accounts = combined.groupBy("patient_key").agg(
        count("billed").alias("n_transactions"),
        sum_billed_cents(),
        bool_or("registered").alias("registered"),
        bool_or("in_history").alias("in_history"),
        F.min("extracted_at").alias("arrived_at"),
    )
    resolution = (
        when(isnull("patient_key"), "no_id")
        .when(col("in_history"), "in_history")
        .when(isnotnull("arrived_at"), "arrived_late")
        .otherwise("unknown")
    )
    return accounts.where((col("n_transactions") > 0) & isnull("registered")).select(
        "patient_key",
        resolution.alias("resolution"),
        "arrived_at",
        "n_transactions",
        "billed_cents",
    )
