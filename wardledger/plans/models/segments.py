"""Patient clustering by the recency, frequency and monetary value (RFM) of charges."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from wardledger.functions.identity import patient_key
from wardledger.functions.money import is_valid_charge
from wardledger.scratch import materialize_with_metrics
from wardledger.session import run_in_parallel

MEASURES = ("n_transactions", "billed", "days_since")
# A standard deviation at or below this is floating-point noise, so the feature is treated as constant.
ZERO_SPREAD_TOLERANCE = 1e-12


def summarize_patient_activity(
    transactions: DataFrame, first_day: date, as_of: date
) -> DataFrame:
    """Compute `MEASURES` per patient from valid charges with a service date in [`first_day`, `as_of`)."""
    service_date = col("service_date")
    return (
        transactions.where(
            isnotnull("patient_id")
            & is_valid_charge()
            & (service_date >= first_day)
            & (service_date < as_of)
        )
        .groupBy(patient_key())
        .agg(
            count("*").alias("n_transactions"),
            F.sum("amount").alias("billed"),
            datediff(lit(as_of), F.max(service_date)).alias("days_since"),
        )
    )


def add_segments(activity: DataFrame, n_segments: int, n_starts: int) -> DataFrame:
    """Add each patient's k-means `segment` to the output of `summarize_patient_activity`.

    Features are log-transformed and standardized so that neither their units nor the house accounts dominate
    the result. k-means can converge to a poor local optimum, so the lowest-cost model of `n_starts` runs is used.
    """
    log_features = [log1p(name) for name in MEASURES]
    patients, metrics = materialize_with_metrics(
        activity,
        means=array(*map(avg, log_features)),
        spreads=array(*map(stddev_pop, log_features)),
    )
    scaled_features = [
        (value - mean) / stddev
        for value, mean, stddev in zip(log_features, metrics.means, metrics.spreads)
        if stddev and stddev > ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return patients.withColumn("segment", lit(0))

    features_df = patients.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=40, tol=5e-3)
        for seed in range(n_starts)
    ]
    models = run_in_parallel(
        activity.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("segment").transform(features_df).drop("features")
    )
