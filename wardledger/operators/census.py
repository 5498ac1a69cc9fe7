"""Single-scan profiling of transactions, providing the statistics needed to build the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from wardledger.functions.identity import patient_key
from wardledger.operators.joins import MAX_HOT_KEYS, SAMPLE_FRACTION, select_hot_keys
from wardledger.operators.star import TRANSACTION_DATES
from wardledger.scratch import materialize_with_metrics

_PROFILED_COLUMNS = (
    "source",
    "provider_id",
    "procedure_code",
    *TRANSACTION_DATES,
    "sampled_account",
)


class TransactionProfile:
    """Transaction counts by hospital, provider, procedure code and each date column, plus sampled counts by account."""

    def __init__(self, transactions: DataFrame):
        is_sampled = pmod(F.hash("transaction_id"), round(1 / SAMPLE_FRACTION)) == 0
        grouping_column = coalesce(
            *[when(grouping(name) == 0, name) for name in _PROFILED_COLUMNS]
        )
        self._tallies, self._totals = materialize_with_metrics(
            transactions.withColumn(
                "sampled_account", when(is_sampled, xxhash64(patient_key()))
            )
            .groupingSets([[name] for name in _PROFILED_COLUMNS], *_PROFILED_COLUMNS)
            .agg(grouping_column.alias("counted_by"), count("*").alias("count")),
            n_sampled=F.sum(when(isnotnull("sampled_account"), col("count"))),
        )

    def by(self, *columns: str) -> DataFrame:
        """Return one row and its `count` per distinct value of each column, with the other columns null."""
        return self._tallies.where(col("counted_by").isin(*columns)).select(
            *columns, "count"
        )

    def hot_accounts(self) -> list[int]:
        """Return the hashes of the hot patient keys that need salting in joins."""
        top_accounts = (
            self.by("sampled_account")
            .dropna()
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        return select_hot_keys(
            top_accounts.sparkSession,
            top_accounts.collect(),
            self._totals.n_sampled or 0,
        )
