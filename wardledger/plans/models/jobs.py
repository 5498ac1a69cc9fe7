"""Modeling jobs that run on an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans import EXTRACT_DATE
from wardledger.plans.models import charges, forecast, segments
from wardledger.plans.models.charges import TRAINING_CUTOFF
from wardledger.sources.extracts import read_transactions


def predict_denials(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a denial classifier on charges with a service date before `cutoff` and score later settled charges."""
    return charges.score_denials(read_transactions(spark, data_dir), cutoff)


def predict_days_to_payment(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a payment lag model on charges with a service date before `cutoff` and score later paid charges."""
    return charges.predict_payment_lag(read_transactions(spark, data_dir), cutoff)


def segment_patients(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 5,
    first_day: date = date(2023, 1, 1),
    as_of: date = EXTRACT_DATE,
    n_starts: int = 4,
) -> DataFrame:
    """Segment patients by the recency, frequency and monetary value (RFM) of their charges."""
    activity = segments.summarize_patient_activity(
        read_transactions(spark, data_dir), first_day, as_of
    )
    return segments.add_segments(activity, n_segments, n_starts)


def forecast_collections(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    horizon_days: int = 28,
    half_life_weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual daily collections per hospital and payor, starting at `first_day`."""
    return forecast.forecast_by_weekday_median(
        read_transactions(spark, data_dir), first_day, horizon_days, half_life_weeks
    )
