"""Build SCD2 versions from the patient update feed."""

from pyspark.sql import Column, DataFrame

from wardledger.functions.dates import to_utc_date, to_utc_midnight
from wardledger.functions.identity import patient_key, unified_patient_id
from wardledger.operators.cleaning import clean_patient_rows
from wardledger.operators.dedup import keep_last
from wardledger.operators.history import build_versions_from_daily_rows


def get_latest_daily_updates(updates: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest update per patient and UTC day, adding `patient_key` and the day as `effective_date`."""
    keyed_updates = updates.withColumns(
        {
            "patient_key": patient_key(),
            "effective_date": to_utc_midnight(to_utc_date("extracted_at")),
        }
    )
    return keep_last(
        keyed_updates,
        ["patient_key", "effective_date"],
        ["extracted_at", "update_id"],
        **aggregates
    )


def build_versions_from_updates(
    history: DataFrame, daily_updates: DataFrame
) -> DataFrame:
    """Build new versions for `history` from `get_latest_daily_updates` rows, each cleaned as of its effective date."""
    updates_with_ids = daily_updates.withColumn(
        "unified_patient_id", unified_patient_id()
    )
    return build_versions_from_daily_rows(
        history, clean_patient_rows(updates_with_ids, to_utc_date("effective_date"))
    )
