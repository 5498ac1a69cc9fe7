"""Summary reports and denormalized queries over a loaded warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from wardledger.functions.dates import coerce_to_date
from wardledger.functions.money import total
from wardledger.operators.joins import find_hot_keys, salted_lookup, union_by_name
from wardledger.plans.warehouse.model import (
    FOREIGN_KEYS,
    SURROGATE_KEYS,
    STAR_TABLES,
    Warehouse,
)


def _summarize_each_table(
    warehouse: Warehouse, summarize: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    tables = warehouse.read(*STAR_TABLES)
    return union_by_name(
        summarize(name, df).withColumn("table_name", lit(name))
        for name, df in zip(STAR_TABLES, tables)
    )


def _aggregate(data: DataFrame | GroupedData, measures: dict[str, Column]) -> DataFrame:
    return data.agg(*[expr.alias(name) for name, expr in measures.items()])


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Count rows, patients, partition dates and rows with a null foreign key per table, and sum the amount billed."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        has_null_fk = lit(False)
        for fk in FOREIGN_KEYS:
            if fk.fact_table == name:
                has_null_fk |= isnull(fk.fact_key)
        measures = {"n_rows": count("*"), "n_unlinked": count_if(has_null_fk)}
        if "patient_sk" in df.columns:
            measures["n_patients"] = count_distinct("patient_sk")
        if partition_column := STAR_TABLES[name].partition_by:
            # Dates have low cardinality, and collect_set avoids the second full shuffle that a distinct count needs.
            partition_dates = collect_set(
                coerce_to_date(partition_column, df.schema[partition_column].dataType)
            )
            measures["n_days"] = size(partition_dates).cast("long")
        if name == "fact_transactions":
            measures["billed"] = total("amount")
        return _aggregate(df, measures)

    summary = _summarize_each_table(warehouse, summarize)
    return summary.select(
        "table_name", "n_rows", "n_patients", "n_days", "n_unlinked", "billed"
    )


def summarize_keys(warehouse: Warehouse, previous_history: DataFrame) -> DataFrame:
    """Return each table's maximum surrogate key and its total, new-version and current row counts.

    New-version rows are those whose patient version is not in `previous_history`.
    """
    previous_keys = previous_history.select("patient_sk", lit(True).alias("is_earlier"))

    def summarize(name: str, df: DataFrame) -> DataFrame:
        measures = {"n_rows": count("*")}
        if name in SURROGATE_KEYS:
            measures["max_key"] = F.max(SURROGATE_KEYS[name])
        if name == "dim_patients":
            measures["n_current"] = count_if("is_current")
        if "patient_sk" not in df.columns:
            return _aggregate(df, measures)
        # Pre-aggregate by patient version so that hot keys such as house accounts do not skew the join.
        versions = _aggregate(df.groupBy("patient_sk"), measures).join(
            previous_keys, "patient_sk", "left"
        )
        table_measures = {
            measure: F.max(measure) if measure == "max_key" else total(measure)
            for measure in measures
        }
        is_new = isnotnull("patient_sk") & isnull("is_earlier")
        return _aggregate(
            versions,
            table_measures | {"n_new_version": total(when(is_new, col("n_rows")))},
        )

    summary = _summarize_each_table(warehouse, summarize)
    return summary.select(
        "table_name", "n_rows", "max_key", "n_new_version", "n_current"
    )


def read_back_transactions(warehouse: Warehouse, *patient_columns: str) -> DataFrame:
    """Left join the stored transactions to their four dimensions, leaving unmatched attributes null.

    Adds a `patient` struct of `patient_columns`, plus `provider_id`, `procedure_code`, `procedure_description`,
    `service_date` and `day_of_week`.
    """
    table_names = (
        "fact_transactions",
        "dim_patients",
        "dim_providers",
        "dim_procedures",
        "dim_date",
    )
    fact, patients, providers, procedures, dates = warehouse.read(*table_names)
    patients = patients.select("patient_sk", struct(*patient_columns).alias("patient"))
    dates = dates.select("date_sk", "date", "day_of_week").toDF(
        "service_date_sk", "service_date", "day_of_week"
    )
    enriched_df = (
        fact.drop("service_date")
        .join(providers, "provider_sk", "left")
        .join(procedures, "procedure_sk", "left")
        .join(dates, "service_date_sk", "left")
    )
    return salted_lookup(
        enriched_df,
        patients,
        ["patient_sk"],
        ["transaction_id"],
        find_hot_keys(fact, ["patient_sk"]),
    )


def read_denormalized_transactions(warehouse: Warehouse) -> DataFrame:
    """Return each stored transaction with its patient version and address, provider, procedure and service date."""
    return read_back_transactions(warehouse, "version", "address").select(
        "source",
        "transaction_id",
        "patient_sk",
        "amount",
        col("patient.version").alias("patient_version"),
        col("patient.address").alias("patient_address"),
        "provider_id",
        "procedure_description",
        "service_date",
        "day_of_week",
    )


def count_facts_per_patient_version(warehouse: Warehouse) -> DataFrame:
    """Return each patient version with counts of the facts that reference it (`n_transactions`, `n_claims`)."""
    versions = warehouse.patient_history()
    for fact_table, count_column in (
        ("fact_transactions", "n_transactions"),
        ("fact_claims", "n_claims"),
    ):
        counts = (
            warehouse.table(fact_table)
            .read()
            .groupBy("patient_sk")
            .agg(count("*").alias(count_column))
        )
        versions = versions.join(counts, "patient_sk", "left").fillna({count_column: 0})
    return versions
