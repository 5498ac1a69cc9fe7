"""Billing reports by patient account. The data is skewed: a few house accounts hold much of the volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lit, try_divide, when

from wardledger.functions.columns import asc_nulls_last_keys
from wardledger.functions.dates import age_on
from wardledger.functions.identity import patient_key
from wardledger.functions.money import (
    sum_billed_cents,
    outstanding_cents,
    sum_paid_cents,
)
from wardledger.functions.text import normalize_text
from wardledger.operators.dedup import keep_first
from wardledger.operators.joins import lookup
from wardledger.operators.ordering import OrderedGroups, add_row_numbers
from wardledger.scratch import materialize


def _age_band(age: Column) -> Column:
    return (
        when(age >= 65, "65+")
        .when(age >= 45, "45-64")
        .when(age >= 18, "18-44")
        .when(age >= 0, "0-17")
        .otherwise("unknown")
    )


def summarize_billing_by_demographics(
    transactions: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate billing by hospital, age band, gender and line of business, including charges with no patient.

    Charges are pre-aggregated per account so that house accounts do not skew the join.
    """
    demographics = patients.select(patient_key(), "patient_id", "dob", "gender")
    account_totals = transactions.groupBy(
        "source", patient_key(), "line_of_business"
    ).agg(count("*").alias("n_transactions"), sum_billed_cents(), sum_paid_cents())
    age_band = _age_band(age_on(as_of))
    return (
        lookup(
            account_totals,
            keep_first(demographics, ["patient_key"], ["patient_id"]),
            ["patient_key"],
        )
        .groupBy(
            "source",
            age_band.alias("age_band"),
            normalize_text("gender").alias("gender"),
            "line_of_business",
        )
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            count("patient_id").alias("n_patients"),
            F.sum("billed_cents").alias("billed_cents"),
            F.sum("paid_cents").alias("paid_cents"),
        )
    )


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Number each account's charges by service date (nulls last) and add a running balance."""
    entries = transactions.where(isnotnull("patient_id")).select(
        "source",
        "transaction_id",
        patient_key(),
        "service_date",
        outstanding_cents().alias("open_cents"),
    )
    return (
        OrderedGroups.of(
            entries,
            ["patient_key"],
            [*asc_nulls_last_keys("service_date"), "transaction_id"],
        )
        .with_running_sums(entry_no=lit(1), balance_cents=col("open_cents"))
        .rows()
        .select(
            "source",
            "transaction_id",
            "patient_key",
            "entry_no",
            "service_date",
            "open_cents",
            "balance_cents",
        )
    )


def compute_spend_deciles(transactions: DataFrame) -> DataFrame:
    """Group patients into exact deciles by descending spend, with each decile's cumulative share of billing."""
    spend = materialize(
        transactions.where(isnotnull("patient_id"))
        .groupBy(patient_key())
        .agg(sum_billed_cents())
    )
    ranked = add_row_numbers(spend, [-col("billed_cents"), "patient_key"], "position")
    decile = floor((col("position") - 1) * 10 / max(spend.count(), 1)) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("n_patients"),
        F.min("billed_cents").alias("min_cents"),
        F.max("billed_cents").alias("max_cents"),
        F.sum("billed_cents").alias("billed_cents"),
    )
    # An unpartitioned window is safe here because there are at most ten rows.
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("billed_cents").over(cumulative_window),
        F.sum("billed_cents").over(total_window),
    )
    return deciles.withColumn("cumulative_share", share)
