"""Prediction, segmentation and forecasting jobs."""

from wardledger.plans.models.jobs import (
    forecast_collections,
    predict_days_to_payment,
    predict_denials,
    segment_patients,
)

__all__ = [
    "forecast_collections",
    "predict_days_to_payment",
    "predict_denials",
    "segment_patients",
]
