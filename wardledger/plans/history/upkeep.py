"""Validation, repair, compaction and change logging for a prepared SCD Type 2 patient history."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wardledger.functions.columns import to_comparable_struct
from wardledger.functions.dates import to_utc_midnight
from wardledger.functions.text import normalize_text
from wardledger.operators.history import (
    OPEN_END_DATE,
    PATIENT_DIMENSION,
    get_current_versions,
)
from wardledger.operators.joins import lookup, union_by_name
from wardledger.operators.ordering import OrderedGroups
from wardledger.scratch import materialize

VERSION_ORDER = ("effective_date", "patient_sk")
# Default effective date for a repaired version whose start is missing and cannot be inferred.
UNKNOWN_START_DATE = date(1900, 1, 1)


class CompactionResult(NamedTuple):
    """The compacted `history` and a mapping from each old `patient_sk` to its `kept_sk` and merged validity period."""

    history: DataFrame
    key_map: DataFrame


def find_scd2_violations(history: DataFrame) -> DataFrame:
    """Return one row per `patient_key` and SCD Type 2 violation (`fault`), with the offending row count `n`.

    Violation types are `many_current`, `no_current`, `repeated_version`, `missing_dates`, `gap` and `overlap`.
    """
    keyed = PATIENT_DIMENSION.keyed(history)
    has_dates = isnotnull("effective_date") & isnotnull("expiry_date")
    n_rows = count("*")
    n_current = count_if("is_current")
    metadata_checks = keyed.groupBy("patient_key").agg(
        when(n_current > 1, n_current).alias("many_current"),
        when(n_current == 0, n_rows).alias("no_current"),
        (n_rows - count_distinct("version")).alias("repeated_version"),
        count_if(~has_dates).alias("missing_dates"),
    )
    start = col("effective_date")
    previous_end = col("previous.expiry_date")
    continuity_checks = (
        OrderedGroups.of(
            keyed.where(has_dates),
            ["patient_key"],
            ["effective_date", "expiry_date", "patient_sk"],
        )
        .with_previous("expiry_date")
        .rows()
        .groupBy("patient_key")
        .agg(
            count_if(start > previous_end).alias("gap"),
            count_if(start < previous_end).alias("overlap"),
        )
    )
    violations = union_by_name(
        counts.unpivot("patient_key", None, "fault", "n")
        for counts in (metadata_checks, continuity_checks)
    )
    return violations.where(col("n") > 0)


def repair_scd2_history(history: DataFrame, reopen: bool = True) -> DataFrame:
    """Fix the violations reported by `find_scd2_violations`, preserving all rows and surrogate keys.

    The version that loads treat as current stays current and sorts last. Other versions are ordered by effective
    date, and a missing effective date is inferred from the preceding rows in `version` order. Each version then
    expires when the next takes effect, and versions are renumbered from 1. If a patient has no current version,
    the last one is reopened unless `reopen` is false.
    """
    open_end = to_utc_midnight(OPEN_END_DATE)
    start = col("effective_date")
    latest_date = greatest(
        start, when(col("expiry_date") < open_end, col("expiry_date"))
    )
    imputed = (
        OrderedGroups.of(
            PATIENT_DIMENSION.keyed(history), ["patient_key"], ["version", "patient_sk"]
        )
        .with_last_known("known_until", latest_date)
        .rows()
        .withColumn(
            "effective_date",
            coalesce(start, "known_until", to_utc_midnight(UNKNOWN_START_DATE)),
        )
    )
    current = get_current_versions(history).select(
        "patient_sk", lit(True).alias("stays_current")
    )
    flagged = materialize(imputed.join(current.distinct(), "patient_sk", "left"))
    is_last = isnull("next")
    is_open = is_last & (isnotnull("stays_current") | lit(reopen))
    end = when(is_last, col("expiry_date")).otherwise(col("next.effective_date"))
    return (
        OrderedGroups.of(
            flagged,
            ["patient_key"],
            ["stays_current", "effective_date", "version", "patient_sk"],
        )
        .with_previous("effective_date")
        .with_next("effective_date")
        .with_running_sums(position=lit(1))
        .rows()
        .withColumns(
            {
                "effective_date": greatest(start, "previous.effective_date"),
                "expiry_date": when(is_open, open_end).otherwise(greatest(start, end)),
                "is_current": is_open,
                "version": col("position").cast("int"),
            }
        )
        .select(*history.columns)
    )


def compact(history: DataFrame) -> CompactionResult:
    """Merge each run of contiguous versions with identical tracked values into its first row."""
    versions = PATIENT_DIMENSION.keyed(history).select(
        "patient_key",
        *VERSION_ORDER,
        "expiry_date",
        "is_current",
        PATIENT_DIMENSION.tracked_values().alias("values"),
    )
    is_contiguous = col("effective_date") == col("previous.expiry_date")
    starts_run = when(
        is_contiguous & (col("values") == col("previous.values")), 0
    ).otherwise(1)
    flagged = materialize(
        OrderedGroups.of(versions, ["patient_key"], VERSION_ORDER)
        .with_previous("expiry_date", "values")
        .rows()
        .withColumn("starts_run", starts_run)
        .drop("values", "previous")
    )
    numbered = (
        OrderedGroups.of(flagged, ["patient_key"], VERSION_ORDER)
        .with_running_sums(run=col("starts_run"))
        .rows()
        .withColumn("version", col("run").cast("int"))
    )
    run_key = ["patient_key", "version"]
    sort_key = to_comparable_struct(VERSION_ORDER)
    runs = materialize(
        numbered.groupBy(*run_key).agg(
            min_by("patient_sk", sort_key).alias("kept_sk"),
            min_by("effective_date", sort_key).alias("effective_date"),
            max_by("expiry_date", sort_key).alias("expiry_date"),
            max_by("is_current", sort_key).alias("is_current"),
        )
    )
    scd_columns = ["version", "effective_date", "expiry_date", "is_current"]
    compacted = history.drop(*scd_columns).join(
        runs, col("patient_sk") == col("kept_sk")
    )
    key_map = lookup(numbered.select("patient_sk", *run_key), runs, run_key, "inner")
    return CompactionResult(
        compacted.select(*history.columns),
        key_map.select("patient_sk", "patient_key", "kept_sk", *scd_columns),
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row per tracked `attribute` that changed between consecutive versions, with old and new values."""
    attributes = [
        struct(
            lit(name).alias("attribute"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in PATIENT_DIMENSION.tracked
    ]
    old, new = col("old_value"), col("new_value")
    return (
        OrderedGroups.of(
            PATIENT_DIMENSION.keyed(history), ["patient_key"], VERSION_ORDER
        )
        .with_previous(*PATIENT_DIMENSION.tracked)
        .rows()
        .where(isnotnull("previous"))
        .select("patient_key", *VERSION_ORDER, inline(array(*attributes)))
        # The first check is logically redundant, but short-circuits normalization for most values.
        .where(
            ~old.eqNullSafe(new) & ~normalize_text(old).eqNullSafe(normalize_text(new))
        )
        .select(
            "patient_sk",
            "attribute",
            "patient_key",
            col("effective_date").alias("changed_at"),
            old,
            new,
        )
    )
