"""Maintain a Type 2 slowly changing dimension (SCD2).

A version is valid from its `effective_date` (inclusive) to its `expiry_date` (exclusive). Keys and tracked
values are stored as received and compared ignoring case and surrounding whitespace. Rows are never deleted:
a key that is missing from a batch stays current.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampType

from wardledger.functions.dates import to_utc_midnight
from wardledger.functions.text import normalize_text
from wardledger.operators.dedup import keep_first, keep_last
from wardledger.operators.joins import lookup, union_by_name
from wardledger.operators.ordering import add_row_numbers
from wardledger.scratch import materialize

# The expiry date of a version that is still open.
OPEN_END_DATE = date(2099, 12, 31)


@dataclass(frozen=True)
class Scd2Dimension:
    """Column configuration for an SCD2 dimension. `match_key` is the output column for the normalized natural key."""

    natural_key: str
    surrogate_key: str
    match_key: str
    tracked: tuple[str, ...]

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the match key column by normalizing the natural key."""
        return df.withColumn(self.match_key, normalize_text(self.natural_key))

    def tracked_values(self) -> Column:
        """Return a struct of the tracked columns, normalized for comparison."""
        return struct(
            *[
                normalize_text(col(name).cast("string")).alias(name)
                for name in self.tracked
            ]
        )


PATIENT_DIMENSION = Scd2Dimension(
    natural_key="unified_patient_id",
    surrogate_key="patient_sk",
    match_key="patient_key",
    tracked=(
        "first_name",
        "last_name",
        "middle_name",
        "ssn",
        "phone_number",
        "gender",
        "dob",
        "address",
    ),
)


def _to_utc_timestamp(column: Column, data_type: DataType) -> Column:
    """Convert an effective or expiry date of any type to a timestamp, assuming UTC if it has no time zone."""
    if isinstance(data_type, TimestampType):
        return column
    text = column.cast("string")
    return coalesce(
        *[
            concat(text, lit(suffix)).try_cast("timestamp")
            for suffix in (" 00:00:00Z", "Z", "")
        ]
    )


def prepare_history(
    history: DataFrame, dimension: Scd2Dimension = PATIENT_DIMENSION
) -> DataFrame:
    """Add or cast the five SCD2 metadata columns on a history table with the current or a legacy schema.

    Missing, null or unparseable values default to null for the validity dates, false for `is_current`, 1 for
    `version` and 0 for the surrogate key.
    """
    dtypes = {field.name: field.dataType for field in history.schema}

    def parse_timestamp(name: str) -> Column:
        return (
            _to_utc_timestamp(col(name), dtypes[name])
            if name in dtypes
            else lit(None).cast("timestamp")
        )

    def cast_or_default(name: str, data_type: str, default: int | bool) -> Column:
        fallback = lit(default).cast(data_type)
        return (
            coalesce(col(name).try_cast(data_type), fallback)
            if name in dtypes
            else fallback
        )

    return history.withColumns(
        {
            "effective_date": parse_timestamp("effective_date"),
            "expiry_date": parse_timestamp("expiry_date"),
            "is_current": cast_or_default("is_current", "boolean", False),
            "version": cast_or_default("version", "int", 1),
            dimension.surrogate_key: cast_or_default(
                dimension.surrogate_key, "long", 0
            ),
        }
    )


def get_current_versions(
    history: DataFrame, *columns: str, dimension: Scd2Dimension = PATIENT_DIMENSION
) -> DataFrame:
    """Return the match key, surrogate key, version and `columns` of each key's current row in a prepared history.

    If a key incorrectly has several current rows, use the highest version, then the highest surrogate key.
    """
    order_by = ["version", dimension.surrogate_key]
    current = dimension.keyed(history.where("is_current")).select(
        dimension.match_key, *order_by, *columns
    )
    return keep_last(current, [dimension.match_key], order_by)


def get_max_surrogate_key(df: DataFrame, surrogate_key: str) -> int:
    """Return the highest assigned surrogate key, or 0 if there is none."""
    return df.agg(F.max(surrogate_key)).first()[0] or 0


def _join_current_versions(
    df: DataFrame, history: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    current = get_current_versions(
        history, *dimension.tracked, dimension=dimension
    ).select(
        dimension.match_key,
        col(dimension.surrogate_key).alias("current_sk"),
        col("version").alias("current_version"),
        dimension.tracked_values().alias("_before"),
    )
    return df.join(current, dimension.match_key, "left").withColumn(
        "_after", dimension.tracked_values()
    )


def detect_changes(
    history: DataFrame, batch: DataFrame, dimension: Scd2Dimension = PATIENT_DIMENSION
) -> DataFrame:
    """Return one batch row per key, with `change_type` set to `new`, `changed` or `unchanged`.

    Also adds the comma-separated `changed_columns`, and the `current_sk` and `current_version` of the matching
    history row. The batch is deduplicated by match key, keeping the smallest natural key. Rows with a null
    key are dropped because they would never match and would be treated as new in every batch.
    """
    order_by = [dimension.natural_key, *dimension.tracked]
    keyed_batch = dimension.keyed(batch.where(isnotnull(dimension.natural_key)))
    deduplicated = keep_first(keyed_batch, [dimension.match_key], order_by)
    before, after = col("_before"), col("_after")
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in dimension.tracked
    ]
    change_metadata = {
        "change_type": when(before.isNull(), "new")
        .when(before == after, "unchanged")
        .otherwise("changed"),
        "changed_columns": when(before.isNull(), "").otherwise(
            concat_ws(",", *changed_columns)
        ),
    }
    return (
        _join_current_versions(deduplicated, history, dimension)
        .withColumns(change_metadata)
        .drop("_before", "_after")
    )


def append_versions(
    history: DataFrame,
    versions: DataFrame,
    dimension: Scd2Dimension = PATIENT_DIMENSION,
) -> DataFrame:
    """Append `versions` to the history, expiring each key's current rows at its earliest new `effective_date`."""
    expiry_dates = (
        dimension.keyed(versions)
        .groupBy(dimension.match_key)
        .agg(F.min("effective_date").alias("_end"))
    )
    should_expire = col("is_current") & col("_end").isNotNull()
    updated_history = lookup(
        dimension.keyed(history), expiry_dates, [dimension.match_key]
    ).withColumns(
        {
            "expiry_date": when(should_expire, col("_end")).otherwise(
                col("expiry_date")
            ),
            "is_current": col("is_current") & ~should_expire,
        }
    )
    return union_by_name([updated_history, versions]).drop("_end", dimension.match_key)


def _find_change_candidate_keys(
    history: DataFrame, batch: DataFrame, dimension: Scd2Dimension
) -> DataFrame:
    """Materialize and return the batch's match keys that are new or whose batch and current row hashes differ."""
    values = [normalize_text(col(name).cast("string")) for name in dimension.tracked]
    # xxhash64 skips nulls, so prefix each value with its column index.
    row_hash = xxhash64(
        *[part for index, value in enumerate(values) for part in (lit(index), value)]
    )
    hashed = union_by_name(
        dimension.keyed(df).select(
            dimension.match_key,
            row_hash.alias("digest"),
            lit(is_stored).alias("stored"),
        )
        for df, is_stored in ((history.where("is_current"), True), (batch, False))
    )
    is_candidate = ~bool_and("stored") & (
        ~bool_or("stored") | (F.min("digest") != F.max("digest"))
    )
    flagged_keys = hashed.groupBy(dimension.match_key).agg(
        is_candidate.alias("in_doubt")
    )
    return materialize(flagged_keys.where("in_doubt").select(dimension.match_key))


def _prune_unchanged_keys(
    history: DataFrame, batch: DataFrame, dimension: Scd2Dimension
) -> list[DataFrame]:
    """Filter both tables to the keys that need a full row comparison, found by shuffling only keys and hashes."""
    candidate_keys = _find_change_candidate_keys(history, batch, dimension)
    join_condition = (
        normalize_text(dimension.natural_key) == candidate_keys[dimension.match_key]
    )
    return [
        df.join(candidate_keys, join_condition, "left_semi") for df in (history, batch)
    ]


def merge_history(
    history: DataFrame,
    batch: DataFrame,
    as_of: date,
    dimension: Scd2Dimension = PATIENT_DIMENSION,
) -> DataFrame:
    """Merge a daily batch into a prepared history and return the full updated history.

    New and changed keys get a version effective from midnight UTC on `as_of`. Their surrogate keys continue
    from the stored maximum, in match key order. The merge is idempotent. Tracked values with the same
    64-bit hash are treated as unchanged.
    """
    max_surrogate_key = get_max_surrogate_key(history, dimension.surrogate_key)
    comparison_inputs = (
        _prune_unchanged_keys(history, batch, dimension)
        if max_surrogate_key
        else (history, batch)
    )
    changes = materialize(
        detect_changes(*comparison_inputs, dimension)
        .where(col("change_type") != "unchanged")
        .select(*batch.columns, dimension.match_key, "current_version")
    )
    new_rows = changes.withColumns(
        {
            "effective_date": to_utc_midnight(as_of),
            "expiry_date": to_utc_midnight(OPEN_END_DATE),
            "is_current": lit(True),
            "version": coalesce("current_version", lit(0)) + 1,
        }
    ).drop("current_version")
    versions = add_row_numbers(
        new_rows,
        [dimension.match_key],
        dimension.surrogate_key,
        after=max_surrogate_key,
    )
    return append_versions(history, versions, dimension)


def build_versions_from_daily_rows(
    history: DataFrame,
    daily_rows: DataFrame,
    dimension: Scd2Dimension = PATIENT_DIMENSION,
) -> DataFrame:
    """Build in one pass the versions that sequential daily merges would add, without assigning surrogate keys.

    `daily_rows` has one row per match key and day, with that day's midnight as its `effective_date`. Window
    partitions are therefore bounded by the number of days, however many updates an account had.
    """
    key_window = Window.partitionBy(dimension.match_key).orderBy("effective_date")
    previous_values = coalesce(lag("_after").over(key_window), "_before")
    changes = (
        _join_current_versions(daily_rows, history, dimension)
        .withColumn("_before", previous_values)
        .where(~col("_after").eqNullSafe(col("_before")))
    )
    next_effective_date = lead("effective_date").over(key_window)
    return changes.withColumns(
        {
            "expiry_date": coalesce(
                next_effective_date, to_utc_midnight(OPEN_END_DATE)
            ),
            "is_current": next_effective_date.isNull(),
            "version": coalesce("current_version", lit(0))
            + row_number().over(key_window),
        }
    ).drop("_before", "_after", "current_sk", "current_version")
