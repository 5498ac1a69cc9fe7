"""Visit analytics: readmissions, episodes of care and cohort retention.

Visits are first reduced to one row per patient and day or month, so the date range bounds the size of every
window partition and collected set, even for hot keys such as house accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    trunc,
    when,
)

from wardledger.functions.dates import calendar_months_between
from wardledger.functions.identity import patient_key
from wardledger.functions.money import sum_billed_cents, total
from wardledger.functions.text import normalize_text
from wardledger.operators.joins import lookup


def get_dated_visits(encounters: DataFrame) -> DataFrame:
    """Filter to encounters with a non-null patient ID and date, and add `patient_key`."""
    return encounters.where(
        isnotnull("patient_id") & isnotnull("encounter_date")
    ).select("*", patient_key())


def compute_readmission_rates(encounters: DataFrame, within_days: int) -> DataFrame:
    """Compute the share of admissions followed by another 1 to `within_days` days later, by department and quarter."""
    join_keys = ["patient_key", "encounter_date"]
    admissions = get_dated_visits(encounters).where(
        normalize_text("encounter_type") == "inpatient"
    )
    next_admission_date = lead("encounter_date").over(
        Window.partitionBy("patient_key").orderBy("encounter_date")
    )
    readmission_flags = (
        admissions.select(*join_keys)
        .distinct()
        .withColumn(
            "readmitted", datediff(next_admission_date, "encounter_date") <= within_days
        )
        .where("readmitted")
    )
    return (
        lookup(admissions, readmission_flags, join_keys)
        .groupBy(
            "source",
            "department_id",
            trunc("encounter_date", "quarter").alias("quarter_start"),
        )
        .agg(
            count("*").alias("n_admissions"), count("readmitted").alias("n_readmitted")
        )
        .withColumn("readmission_rate", col("n_readmitted") / col("n_admissions"))
    )


def build_care_episodes(
    encounters: DataFrame, transactions: DataFrame, max_gap_days: int
) -> DataFrame:
    """Sessionize each patient's visits into numbered episodes with billed totals, split at gaps over `max_gap_days`."""
    join_keys = ["source", "encounter_id"]
    charge_totals = transactions.groupBy(*join_keys).agg(sum_billed_cents())
    patient_window = Window.partitionBy("patient_key").orderBy("encounter_date")
    gap_days = datediff("encounter_date", lag("encounter_date").over(patient_window))
    return (
        get_dated_visits(encounters)
        .join(charge_totals, join_keys, "left")
        .groupBy("patient_key", "encounter_date")
        .agg(
            count("*").alias("n_encounters"),
            total("billed_cents").alias("billed_cents"),
        )
        .withColumn("starts_episode", when(gap_days <= max_gap_days, 0).otherwise(1))
        .withColumn(
            "episode_no", F.sum("starts_episode").over(patient_window).cast("int")
        )
        .groupBy("patient_key", "episode_no")
        .agg(
            F.min("encounter_date").alias("start_date"),
            F.max("encounter_date").alias("end_date"),
            F.sum("n_encounters").alias("n_encounters"),
            F.sum("billed_cents").alias("billed_cents"),
        )
    )


def compute_cohort_retention(encounters: DataFrame) -> DataFrame:
    """Compute the share of active patients by cohort (month of first visit) and months since that visit."""
    # Every patient is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        get_dated_visits(encounters)
        .groupBy("patient_key")
        .agg(collect_set(trunc("encounter_date", "month")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_after"),
        )
        .agg(count("*").alias("n_active"))
        .withColumn("n_cohort", cohort_size)
        .withColumn("return_rate", col("n_active") / col("n_cohort"))
    )
