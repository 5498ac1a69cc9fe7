"""Settlement and overpayment reports by payor."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, when

from wardledger.functions.money import (
    coverage_ratio,
    denial_rate,
    is_finite,
    is_valid_charge,
    outstanding_cents,
    payment_status,
    total,
)

PAYMENT_STATUSES = ("Paid", "Partial", "Denied", "Pending")


def summarize_settlements(transactions: DataFrame) -> DataFrame:
    """Count charges by payment status per hospital and payor, with the denial rate and mean coverage of settled charges."""
    status = col("status")
    coverage = col("coverage")
    return (
        transactions.withColumns(
            {"status": payment_status(), "coverage": coverage_ratio()}
        )
        .groupBy("source", "payor_id")
        .agg(
            *[
                count_if(status == name).alias(f"n_{name.lower()}")
                for name in PAYMENT_STATUSES
            ],
            denial_rate(),
            avg(when((status != "Pending") & is_finite(coverage), coverage)).alias(
                "mean_coverage"
            ),
        )
    )


def summarize_overpayments(
    transactions: DataFrame, as_of: date, refund_within_days: int
) -> DataFrame:
    """Sum overpayments and the portion overdue for refund per hospital and payor.

    Only valid charges are included: a payment against a missing, zero or negative amount is a data error
    rather than a credit. A payment with a null `paid_date` is never overdue.
    """
    is_overdue = datediff(lit(as_of), "paid_date") > refund_within_days
    return (
        transactions.withColumn("credit", -outstanding_cents())
        .where(is_valid_charge() & (col("credit") > 0))
        .groupBy("source", "payor_id")
        .agg(
            count("*").alias("n_overpaid"),
            F.sum("credit").alias("credit_cents"),
            total(when(is_overdue, col("credit"))).alias("overdue_cents"),
            F.min("paid_date").alias("oldest_payment"),
        )
    )
