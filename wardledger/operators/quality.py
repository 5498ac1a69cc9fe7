"""Data quality checks that report violations without failing the load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from wardledger.functions.dates import coerce_to_date
from wardledger.functions.money import nan_to_null, total
from wardledger.functions.text import strip
from wardledger.operators.joins import union_by_name


def get_business_rules(df: DataFrame) -> dict[str, Column]:
    """Map each rule name to its violation condition, skipping rules whose column is missing."""
    rules = {}
    if "amount" in df.columns:
        rules["invalid_amount"] = coalesce(col("amount") <= 0, lit(False))
    if "service_date" in df.columns:
        rules["invalid_service_date"] = coerce_to_date(
            "service_date", df.schema["service_date"].dataType
        ).isNull()
    return rules


def violates_any_rule(df: DataFrame) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule from `get_business_rules`."""
    return array_contains(array(lit(False), *get_business_rules(df).values()), True)


def get_violations_by_rule(df: DataFrame) -> dict[str, DataFrame]:
    """Map each business rule to the rows that violate it, with all their columns."""
    return {
        name: df.where(condition) for name, condition in get_business_rules(df).items()
    }


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return each invalid row with all its columns, once per violated `rule`, in a single scan."""
    violated_rules = [
        when(condition, name) for name, condition in get_business_rules(df).items()
    ]
    rule = explode(array(*violated_rules).cast("array<string>")).alias("rule")
    return df.where(violates_any_rule(df)).select(rule, "*").dropna(subset="rule")


@dataclass(frozen=True)
class ForeignKey:
    """A fact table column and the dimension column it references."""

    fact_table: str
    fact_key: str
    dim_table: str
    dim_key: str


def check_foreign_keys(
    tables: Mapping[str, DataFrame | None], keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, count all fact rows (`n_rows`) and those with a null or orphaned key (`n_missing`).

    A key is skipped if either table is not supplied. If a key column is missing, `status` reports it and the
    counts are null. Each fact table is scanned once and aggregated to distinct key values before any join.
    """
    available_tables = {name: df for name, df in tables.items() if df is not None}
    keys = [
        key
        for key in keys
        if key.fact_table in available_tables and key.dim_table in available_tables
    ]
    statuses = [_get_key_check_status(key, available_tables) for key in keys]
    labels = [
        (key.fact_table, key.fact_key, key.dim_table, status)
        for key, status in zip(keys, statuses)
    ]
    label = lit([list(entry) for entry in labels]).cast("array<array<string>>")[
        col("check")
    ]

    # Seed each check with a zero count so it is reported even if its fact table is empty.
    spark = next(iter(available_tables.values())).sparkSession
    counts = spark.range(len(keys), numPartitions=1).select(
        col("id").cast("int").alias("check"),
        lit(0).alias("count"),
        lit(True).alias("found"),
    )
    keys_to_check = {
        check_id: key
        for check_id, key in enumerate(keys)
        if statuses[check_id] == "checked"
    }
    if keys_to_check:
        counts = union_by_name(
            [counts, _count_key_references(available_tables, keys_to_check)]
        )
    was_checked = label[3] == "checked"
    return (
        counts.groupBy("check")
        .agg(
            total("count").alias("n_rows"),
            total(when(isnull("found"), col("count"))).alias("n_missing"),
        )
        .select(
            *[
                label[i].alias(name)
                for i, name in enumerate(
                    ("fact_table", "fact_key", "dim_table", "status")
                )
            ],
            *[
                when(was_checked, col(name)).alias(name)
                for name in ("n_rows", "n_missing")
            ],
        )
    )


def _get_key_check_status(key: ForeignKey, tables: Mapping[str, DataFrame]) -> str:
    if key.fact_key not in tables[key.fact_table].columns:
        return "fact_key_absent"
    return (
        "checked" if key.dim_key in tables[key.dim_table].columns else "dim_key_absent"
    )


def _count_key_references(
    tables: Mapping[str, DataFrame], keys: Mapping[int, ForeignKey]
) -> DataFrame:
    """Count fact rows per check and key value, flagging values that exist in the dimension as `found`."""

    def unpivot_keys(columns: Mapping[int, tuple[str, str]]) -> DataFrame:
        entries_by_table: dict[str, list[Column]] = {}
        for check_id, (table, column) in columns.items():
            entry = struct(lit(check_id).alias("check"), col(column).alias("value"))
            entries_by_table.setdefault(table, []).append(entry)
        return union_by_name(
            tables[table].select(inline(array(*entries)))
            for table, entries in entries_by_table.items()
        )

    fact_values = unpivot_keys(
        {check_id: (key.fact_table, key.fact_key) for check_id, key in keys.items()}
    )
    dim_values = unpivot_keys(
        {check_id: (key.dim_table, key.dim_key) for check_id, key in keys.items()}
    )
    return (
        fact_values.groupBy("check", "value")
        .count()
        .join(
            dim_values.distinct().withColumn("found", lit(True)),
            ["check", "value"],
            "left",
        )
    )


def row_counts(
    patients: DataFrame,
    transaction_counts: DataFrame,
    claim_files: DataFrame,
    sources: Sequence[str],
) -> DataFrame:
    """Return `n_rows` per `stage` and `item` for sources, accepted claims files, unions and duplicate patient ids.

    `transaction_counts` holds the `count` for each `source`.
    """

    def count_by_source(df: DataFrame, stage: str) -> DataFrame:
        counts = [
            (stage, source, total(when(col("source") == source, col("count"))))
            for source in sources
        ]
        return _aggregate_stage_counts(df, [*counts, ("union", stage, total("count"))])

    accepted_files = claim_files.where(col("status") == "accepted")
    duplicate_counts = patients.groupBy("patient_id").agg(
        (F.count("*") - 1).alias("n_repeats")
    )
    return union_by_name(
        [
            count_by_source(patients.withColumn("count", lit(1)), "patients"),
            count_by_source(transaction_counts, "transactions"),
            accepted_files.select(lit("claims_file"), "file_name", "n_records").toDF(
                "stage", "item", "n_rows"
            ),
            _aggregate_stage_counts(
                accepted_files, [("union", "claims", total("n_records"))]
            ),
            _aggregate_stage_counts(
                duplicate_counts, [("duplicates", "patient_id", total("n_repeats"))]
            ),
        ]
    )


def _aggregate_stage_counts(
    df: DataFrame, counts: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    rows = [
        struct(
            lit(stage).alias("stage"), lit(item).alias("item"), count.alias("n_rows")
        )
        for stage, item, count in counts
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, exact distinct, most-frequent-value and whitespace-padded counts per `column_name`.

    All columns are profiled with one scan and one pre-aggregated shuffle.
    """
    dtypes = dict(df.dtypes)
    column_names = lit(list(dtypes))

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            nan_to_null(name) + 0.0
            if dtypes[name] in ("float", "double")
            else col(name)
        ).cast("string")

    unpivoted = df.select(
        posexplode(array(*map(cast_to_string, dtypes))).alias("position", "value")
    )
    # Seed each column with a zero count so it appears in the profile even if the table is empty.
    zero_counts = df.sparkSession.range(len(dtypes), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    return (
        union_by_name([unpivoted.groupBy("position", "value").count(), zero_counts])
        .groupBy(column_names[col("position")].alias("column_name"))
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(when(value.isNull(), 0).otherwise(count)).alias("top_count"),
            total(when(value != strip(value), count)).alias("n_padded"),
        )
    )
