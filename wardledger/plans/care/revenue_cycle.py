"""Revenue cycle milestones for each visit: charge entry, claim filing and payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from wardledger.functions.dates import parse_date
from wardledger.functions.identity import infer_source_from_filename
from wardledger.functions.money import sum_billed_cents, to_cents, sum_paid_cents

_VISIT_KEY = ["source", "encounter_id"]


def build_visit_milestones(
    encounters: DataFrame, transactions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each visit with its totals, its first charge, claim and payment dates, and its `stage`.

    `stage` is `unbilled` if there are no charges, `settled` if all are paid or denied, `unclaimed` if there is
    no claim, and `awaiting_payment` otherwise. Charges and claims are pre-aggregated by visit to avoid join skew.
    """
    charge_totals = transactions.groupBy(*_VISIT_KEY).agg(
        count("*").alias("n_charges"),
        count("paid_amount").alias("n_settled"),
        sum_billed_cents(),
        sum_paid_cents(),
        F.min("insert_date").alias("charged_on"),
        F.min(when(to_cents("paid_amount") > 0, col("paid_date"))).alias("paid_on"),
    )
    claim_totals = (
        claims.where(isnotnull("claim_id"))
        .groupBy(infer_source_from_filename().alias("source"), "encounter_id")
        .agg(
            count_distinct("claim_id").alias("n_claims"),
            F.min(parse_date("claim_date")).alias("filed_on"),
        )
    )
    stage = (
        when(isnull("n_charges"), "unbilled")
        .when(col("n_settled") == col("n_charges"), "settled")
        .when(isnull("n_claims"), "unclaimed")
        .otherwise("awaiting_payment")
    )
    return (
        encounters.join(charge_totals, _VISIT_KEY, "left")
        .join(claim_totals, _VISIT_KEY, "left")
        .select(
            *_VISIT_KEY,
            "encounter_date",
            *[
                zeroifnull(name).alias(name)
                for name in ("n_charges", "n_claims", "billed_cents", "paid_cents")
            ],
            "charged_on",
            "filed_on",
            "paid_on",
            datediff("paid_on", "encounter_date").alias("days_to_cash"),
            stage.alias("stage"),
        )
    )
