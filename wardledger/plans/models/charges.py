"""Denial and payment lag models, using features available at billing time.

Charges with identical features are aggregated into weighted rows before training, so the charges are
scanned once and the cost of fitting does not scale with the raw row count.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    log2,
    rint,
    when,
)

from wardledger.functions.money import days_to_payment, is_valid_charge
from wardledger.functions.text import normalize_text
from wardledger.scratch import materialize_with_metrics

TRAINING_CUTOFF = date(2024, 7, 1)

DENIAL_CATEGORIES = (
    "source",
    "payor_id",
    "procedure_code",
    "visit_type",
    "line_of_business",
    "dept_id",
)
PAYMENT_LAG_CATEGORIES = (
    "source",
    "payor_id",
    "visit_type",
    "line_of_business",
    "amount_type",
)

# Feature hashing keeps the model size fixed regardless of payor, provider and code cardinality, and needs
# no special handling for values unseen in training.
NUM_DENIAL_FEATURES = 2**15
# Small enough for the regression to be solved in a single pass over the data.
NUM_PAYMENT_LAG_FEATURES = 2**10

# L2 regularization strength, in total rather than per row: at any dataset size, coefficients of rare
# values shrink towards zero while those of frequent values are barely affected.
DENIAL_REGULARIZATION = 8.0
PAYMENT_LAG_REGULARIZATION = 3.0


def _with_features(
    df: DataFrame, categories: Sequence[str], measures: Sequence[str], size: int
) -> DataFrame:
    """Add a hashed `features` vector. Categories ignore case and padding, and null is treated as a category."""
    normalized_columns = {
        f"_{name}": coalesce(normalize_text(col(name).cast("string")), lit(""))
        for name in categories
    }
    hasher = FeatureHasher(
        inputCols=[*normalized_columns, *measures],
        outputCol="features",
        numFeatures=size,
    )
    return hasher.transform(df.withColumns(normalized_columns))


def score_denials(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict `denial_probability` by logistic regression for settled charges with a service date on or after `cutoff`."""
    amount_features = {
        "_is_price": coalesce(is_valid_charge(), lit(False)),
        # Bucket the amount on a log scale: round(log2(amount / 100)).
        "_price_level": when(
            is_valid_charge(), rint(log2("amount") - math.log2(100))
        ).otherwise(0.0),
    }
    featurize = partial(
        _with_features,
        categories=DENIAL_CATEGORIES,
        measures=list(amount_features),
        size=NUM_DENIAL_FEATURES,
    )
    settled = transactions.where(isnotnull("paid_amount"))
    charges = settled.withColumns(
        {**amount_features, "denied": col("paid_amount") == 0}
    )
    training_df, metrics = materialize_with_metrics(
        charges.where(col("service_date") < cutoff)
        .groupBy(
            *DENIAL_CATEGORIES,
            *amount_features,
            col("denied").cast("double").alias("label"),
        )
        .agg(count("*").alias("weight")),
        n_charges=F.sum("weight"),
    )

    scoring_df = charges.where(col("service_date") >= cutoff)
    probability = lit(0.5)
    if metrics.n_charges:
        reg_param = DENIAL_REGULARIZATION / metrics.n_charges
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        )
        scoring_df = (
            estimator.setWeightCol("weight")
            .fit(featurize(training_df))
            .transform(featurize(scoring_df))
        )
        probability = vector_to_array(col("probability"))[1]
    return scoring_df.select(
        "source", "transaction_id", "denied", probability.alias("denial_probability")
    )


def predict_payment_lag(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict days to payment (`predicted_days`) for paid charges with a service date on or after `cutoff`.

    The target is log-transformed, so the regression predicts the typical lag rather than a mean skewed by
    the slowest payments.
    """
    featurize = partial(
        _with_features,
        categories=PAYMENT_LAG_CATEGORIES,
        measures=[],
        size=NUM_PAYMENT_LAG_FEATURES,
    )
    charges = transactions.withColumn("actual_days", days_to_payment()).where(
        isnotnull("actual_days")
    )
    log_lag = log1p("actual_days")
    training_df, metrics = materialize_with_metrics(
        charges.where(col("service_date") < cutoff)
        .groupBy(*PAYMENT_LAG_CATEGORIES)
        .agg(avg(log_lag).alias("label"), count("*").alias("weight")),
        n_charges=F.sum("weight"),
    )

    scoring_df = charges.where(col("service_date") >= cutoff)
    predicted_days = lit(0.0)
    if metrics.n_charges:
        estimator = LinearRegression(
            regParam=PAYMENT_LAG_REGULARIZATION / metrics.n_charges,
            standardization=False,
            solver="normal",
        )
        scoring_df = (
            estimator.setWeightCol("weight")
            .fit(featurize(training_df))
            .transform(featurize(scoring_df))
        )
        predicted_days = greatest(expm1("prediction"), lit(0.0))
    return scoring_df.select(
        "source",
        "transaction_id",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )
