"""Reconcile charges with claims, visits and the stored star schema. All joins are one-to-one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardledger.functions.identity import patient_key
from wardledger.functions.money import sum_billed_cents, to_cents
from wardledger.functions.text import normalize_text
from wardledger.operators.dedup import keep_last

# Charge columns stored in the star schema, excluding the patient key.
_STORED_FIELDS = "provider_id procedure_code service_date amount amount_type paid_amount claim_id payor_id visit_type"


def reconcile_claims_with_charges(
    claims: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare the latest reported amount with the total charges for each claim ID in either input.

    `outcome` is `agreed` or `differs`, or `not_claimed` or `no_charges` if one side is missing.
    """
    charge_totals = (
        transactions.where(isnotnull("claim_id"))
        .groupBy("claim_id")
        .agg(
            count("*").alias("n_charges"),
            F.sum(to_cents("amount")).alias("charged_cents"),
        )
    )
    reports = claims.where(isnotnull("claim_id")).select(
        "claim_id", "received_at", to_cents("claim_amount").alias("claimed_cents")
    )
    latest_reports = keep_last(
        reports, ["claim_id"], ["received_at", "claimed_cents"]
    ).drop("received_at")
    difference = col("claimed_cents") - col("charged_cents")
    outcome = (
        when(isnull("claimed_cents"), "not_claimed")
        .when(isnull("charged_cents"), "no_charges")
        .when(difference == 0, "agreed")
        .otherwise("differs")
    )
    return (
        charge_totals.join(latest_reports, "claim_id", "full")
        .fillna({"n_charges": 0})
        .withColumns({"difference_cents": difference, "outcome": outcome})
    )


def reconcile_visits_with_charges(
    encounters: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the visits with a reconciliation `issue`: `unbilled`, `no_encounter` or `patient_mismatch`."""
    join_keys = ["source", "encounter_id"]
    charge_totals = (
        transactions.where(isnotnull("encounter_id"))
        .withColumn("patient", normalize_text("patient_id"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_charges"),
            sum_billed_cents(),
            F.min("patient").alias("least_patient"),
            F.max("patient").alias("greatest_patient"),
        )
    )
    visits = encounters.select(
        *join_keys,
        "encounter_date",
        normalize_text("patient_id").alias("patient"),
        lit(True).alias("took_place"),
    )
    # Checking the min and max patient IDs is enough to detect any charge for a different patient.
    has_patient_mismatch = (col("least_patient") != col("patient")) | (
        col("greatest_patient") != col("patient")
    )
    issue = (
        when(isnull("n_charges"), "unbilled")
        .when(isnull("took_place"), "no_encounter")
        .when(has_patient_mismatch, "patient_mismatch")
    )
    return (
        visits.join(charge_totals, join_keys, "full")
        .select(
            *join_keys,
            issue.alias("issue"),
            "encounter_date",
            "n_charges",
            "billed_cents",
        )
        .where(isnotnull("issue"))
        .fillna(0, ["n_charges", "billed_cents"])
    )


def reconcile_star_with_sources(
    star_transactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare the star schema with the source transactions and return one row per charge and `finding`.

    A finding is `missing` (source only), `surplus` (star schema only) or the name of a mismatched field.
    Comparisons are null-safe and use resolved dimension values, so surrogate key numbering does not matter.
    """
    join_keys = ["source", "transaction_id"]
    fields = _STORED_FIELDS.split()
    stored_patient_key = normalize_text("patient.unified_patient_id").alias(
        "patient_key"
    )
    stored_rows = star_transactions.select(
        *join_keys, struct(stored_patient_key, *fields).alias("stored")
    )
    normalized = transactions.withColumn(
        "procedure_code", col("procedure_code").cast("string")
    )
    source_rows = normalized.select(
        *join_keys, struct(patient_key(), *fields).alias("present")
    )
    mismatched_fields = [
        when(~col("stored")[name].eqNullSafe(col("present")[name]), name)
        for name in ("patient_key", *fields)
    ]
    findings = (
        when(isnull("stored"), lit(["missing"]))
        .when(isnull("present"), lit(["surplus"]))
        .otherwise(array_compact(array(*mismatched_fields)))
    )
    return stored_rows.join(source_rows, join_keys, "full").select(
        *join_keys,
        explode(findings).alias("finding"),
        col("stored.amount").alias("stored_amount"),
        col("present.amount").alias("source_amount"),
    )
