"""Expressions for monetary amounts, coverage and payment status."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column

INFINITY = float("inf")


def nan_to_null(amount: ColumnOrName) -> Column:
    """Replace NaN with null. Sources use NaN for missing amounts, but Spark treats it as greater than any number."""
    return nanvl(amount, lit(None))


def is_finite(amount: ColumnOrName) -> Column:
    """Check whether an amount is neither infinite nor NaN; null for null input."""
    return F.abs(amount) < INFINITY


def is_valid_charge(amount: ColumnOrName = "amount") -> Column:
    """Check whether a charge amount is finite and positive."""
    amount = as_column(amount)
    return (amount > 0) & (amount < INFINITY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half to even. Null and non-finite amounts become 0.

    Integer sums are exact, so results do not depend on Spark's aggregation order.
    """
    amount = as_column(amount)
    return when(is_finite(amount), rint(amount * 100).cast("long")).otherwise(0)


def sum_billed_cents() -> Column:
    """Sum the billed amounts of a group of transactions as `billed_cents`."""
    return F.sum(to_cents("amount")).alias("billed_cents")


def sum_paid_cents() -> Column:
    """Sum the paid amounts of a group of transactions as `paid_cents`."""
    return F.sum(to_cents("paid_amount")).alias("paid_cents")


def outstanding_cents() -> Column:
    """Return a transaction's outstanding balance in cents; negative if it was overpaid."""
    return to_cents("amount") - to_cents("paid_amount")


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def denial_rate() -> Column:
    """Compute the fraction of a group's settled transactions with a paid amount of zero."""
    return avg((col("paid_amount") == 0).cast("double")).alias("denial_rate")


def coverage_ratio(
    paid: ColumnOrName = "paid_amount", amount: ColumnOrName = "amount"
) -> Column:
    """Compute the uncapped ratio of paid to billed amount, rounded to two decimal places.

    A missing or undefined ratio becomes 0. A payment on a zero charge gives infinity with the payment's sign.
    """
    paid, amount = as_column(paid), as_column(amount)
    ratio = when(amount == 0, paid * INFINITY).otherwise(try_divide(paid, amount))
    # Adding zero turns -0.0 into 0.0.
    return coalesce(nan_to_null(rint(ratio * 100) / 100), lit(0.0)) + 0.0


def payment_status(
    paid: ColumnOrName = "paid_amount", amount: ColumnOrName = "amount"
) -> Column:
    """Classify a payment as Pending if missing, Denied if zero, Partial if below the charge, otherwise Paid."""
    paid = nan_to_null(paid)
    amount = nan_to_null(amount)
    return (
        when(paid.isNull(), "Pending")
        .when(paid == 0, "Denied")
        .when(paid < amount, "Partial")
        .otherwise("Paid")
    )


def days_to_payment() -> Column:
    """Count days from service to payment; null unless a positive amount was paid on or after the service date."""
    lag_days = datediff("paid_date", "service_date")
    return when((nan_to_null("paid_amount") > 0) & (lag_days >= 0), lag_days)
