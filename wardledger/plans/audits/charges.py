"""Charge-level audits: duplicate detection, outlier detection and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    xxhash64,
)

from wardledger.functions.columns import asc_nulls_last_keys, to_comparable_struct
from wardledger.functions.money import is_valid_charge
from wardledger.functions.text import normalize_text
from wardledger.operators.dedup import find_duplicate_candidates
from wardledger.operators.joins import lookup
from wardledger.operators.medians import compute_median_bounds

DUPLICATE_CHARGE_KEY = (
    "source",
    "encounter_id",
    "patient_id",
    "service_date",
    "procedure_code",
    "amount",
)


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Return charges that match an earlier one on `DUPLICATE_CHARGE_KEY`, with the earliest id as `original_id`."""
    candidates = find_duplicate_candidates(
        transactions.where(col("amount") > 0)
        .dropna(subset=DUPLICATE_CHARGE_KEY)
        .withColumn("patient_id", normalize_text("patient_id"))
        .select(*DUPLICATE_CHARGE_KEY, "transaction_id", "insert_date"),
        DUPLICATE_CHARGE_KEY,
    )
    insert_order = to_comparable_struct(
        [*asc_nulls_last_keys("insert_date"), "transaction_id"]
    )
    originals = candidates.groupBy(*DUPLICATE_CHARGE_KEY).agg(
        min_by("transaction_id", insert_order).alias("original_id"),
        count("*").alias("n_alike"),
    )
    return (
        lookup(candidates, originals, DUPLICATE_CHARGE_KEY, "inner")
        .where(col("transaction_id") != col("original_id"))
        .select("source", "transaction_id", "original_id", "amount", "n_alike")
    )


def find_outlier_charges(transactions: DataFrame, factor: float) -> DataFrame:
    """Return charges above `factor` times the exact lower median for the same hospital and procedure."""
    group_keys = ["source", "procedure_code"]
    charges = transactions.where(is_valid_charge() & isnotnull("procedure_code"))
    medians = compute_median_bounds(charges, group_keys, "amount").withColumnsRenamed(
        {"lower": "median_amount", "n": "n_peers"}
    )
    return (
        lookup(charges, medians, group_keys, "inner")
        .where(col("amount") > col("median_amount") * factor)
        .withColumn("procedure_code", col("procedure_code").cast("string"))
        .select(
            "source",
            "transaction_id",
            "procedure_code",
            "amount",
            "median_amount",
            "n_peers",
        )
    )


def sample_per_provider(
    transactions: DataFrame, per_provider: int, seed: int
) -> DataFrame:
    """Sample up to `per_provider` charges per provider. `weight` is the number of charges each row represents.

    Rows with the lowest transaction id hashes are selected, so the sample does not depend on row order.
    Spark applies the rank limit in each task before the shuffle, so high-volume providers do not skew it.
    """
    stratum_keys = ["source", "provider_id"]
    sample_hash = xxhash64(lit(seed), "source", "transaction_id")
    rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash, "transaction_id")
    )
    sampled = transactions.withColumn("place", rank).where(col("place") <= per_provider)
    stratum_sizes = transactions.groupBy(*stratum_keys).agg(
        count("*").alias("n_stratum")
    )
    weight = col("n_stratum") / least("n_stratum", lit(per_provider))
    return lookup(sampled, stratum_sizes, stratum_keys, match_nulls=True).select(
        "source",
        "transaction_id",
        "provider_id",
        "amount",
        "n_stratum",
        weight.alias("weight"),
    )
