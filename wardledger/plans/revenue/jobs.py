"""Revenue reporting jobs that run on an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.identity import HOSPITAL_A, HOSPITAL_B, HOSPITALS
from wardledger.plans import EXTRACT_DATE
from wardledger.plans.revenue import accounts, estimates, payors, receivables, totals
from wardledger.plans.warehouse.model import Warehouse
from wardledger.sources.extracts import read_extract, read_patients, read_transactions


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billing, collections and distinct patients by hospital, year, quarter and month, with subtotals."""
    return totals.compute_period_totals(read_transactions(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by billing within hospital and specialization, with patient counts and denial rates."""
    return totals.rank_providers(
        read_transactions(spark, data_dir), read_extract(spark, data_dir, "providers")
    )


def top_procedures_by_department(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each department's top procedures by billed amount."""
    procedure_lookup = read_extract(spark, data_dir, "procedure_lookup")
    return totals.get_top_procedures(
        read_transactions(spark, data_dir), procedure_lookup, top
    )


def hospital_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact median prices that the two hospitals charge for each procedure."""
    prices = totals.compare_median_prices(
        read_transactions(spark, data_dir), {"a": HOSPITAL_A, "b": HOSPITAL_B}
    )
    return prices.withColumn("price_ratio", prices.median_b / prices.median_a)


def payor_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payors by payment status, and by denial rate and mean coverage of their settled charges."""
    return payors.summarize_settlements(read_transactions(spark, data_dir))


def credit_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXTRACT_DATE,
    refund_within_days: int = 60,
) -> DataFrame:
    """Sum the overpayments each hospital must refund to each payor, which aging reports exclude."""
    return payors.summarize_overpayments(
        read_transactions(spark, data_dir), as_of, refund_within_days
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Group outstanding balances into aging buckets per hospital and payor to highlight collection delays."""
    return receivables.compute_receivables_aging(
        read_transactions(spark, data_dir), as_of
    )


def daily_receivables(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
    trailing_days: int = 90,
) -> DataFrame:
    """Compute each hospital's daily balance and days in accounts receivable."""
    return receivables.compute_daily_balances(
        read_transactions(spark, data_dir),
        HOSPITALS,
        first_day,
        last_day,
        trailing_days,
    )


def payment_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days to payment per payor and service year."""
    return receivables.compute_payment_lag_distribution(
        read_transactions(spark, data_dir)
    )


def collection_triangle(
    spark: SparkSession, data_dir: str, horizon_months: int = 12
) -> DataFrame:
    """Report how much of each service month's billing had been collected 0, 1, 2, ... months later."""
    return receivables.compute_cohort_collections(
        read_transactions(spark, data_dir), horizon_months
    )


def revenue_by_age_and_gender(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate billing by patient age band, gender and line of business."""
    return accounts.summarize_billing_by_demographics(
        read_transactions(spark, data_dir), read_patients(spark, data_dir), as_of
    )


def patient_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement with a running balance for every account, including house accounts."""
    return accounts.build_account_statements(read_transactions(spark, data_dir))


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billing concentration by exact patient spend decile, highest spend first."""
    return accounts.compute_spend_deciles(read_transactions(spark, data_dir))


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate each hospital's distinct patients per month, year and overall from stored monthly sketches.

    Sketches are saved to the `monthly_patient_sketches` table, so other periods do not require rescanning the charges.
    """
    table = Warehouse(spark, location).table("monthly_patient_sketches")
    table.replace(
        estimates.build_monthly_patient_sketches(read_transactions(spark, data_dir))
    )
    return estimates.estimate_patients_per_period(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the charge amounts per hospital and line of business."""
    return estimates.estimate_amount_percentiles(read_transactions(spark, data_dir))


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters, such as catch-all accounts, with a disproportionate share of a hospital's charges."""
    return estimates.find_heavy_hitter_accounts(
        read_transactions(spark, data_dir), min_share
    )
