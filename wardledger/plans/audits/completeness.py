"""Field completeness profiling for each hospital's raw patient records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardledger.functions.identity import FIELD_STATES, classify_field
from wardledger.operators.history import PATIENT_DIMENSION


def profile_field_completeness(patients: DataFrame, as_of: date) -> DataFrame:
    """Count raw records in each state and compute the usable share, per hospital and tracked `field`."""
    # State combinations have low cardinality, so aggregating first leaves very few rows to unpivot.
    pattern_counts = patients.groupBy(
        "source",
        *[
            classify_field(name, as_of).alias(name)
            for name in PATIENT_DIMENSION.tracked
        ],
    ).count()
    count = col("count")
    state_counts = {
        state: F.sum(when(col("state") == state, count).otherwise(0))
        for state in FIELD_STATES
    }
    return (
        pattern_counts.unpivot(
            ["source", "count"], PATIENT_DIMENSION.tracked, "field", "state"
        )
        .groupBy("source", "field")
        .agg(
            *[
                n_records.alias(f"n_{state}")
                for state, n_records in state_counts.items()
            ],
            (state_counts["usable"] / F.sum(count)).alias("usable_share"),
        )
    )
