"""Dimension and fact tables of the billing star schema.

Surrogate keys are consecutive from 1 in natural key order, nulls last, so they depend only on the data.
They can change when new members appear; use `build_new_members` where they must remain stable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    monotonically_increasing_id,
    month,
    quarter,
    weekday,
    year,
)

from wardledger.functions.columns import asc_nulls_last_keys
from wardledger.functions.identity import unified_patient_id
from wardledger.functions.text import strip
from wardledger.operators.cleaning import parse_dates
from wardledger.operators.history import (
    PATIENT_DIMENSION,
    get_current_versions,
    get_max_surrogate_key,
)
from wardledger.operators.joins import lookup, salted_lookup
from wardledger.operators.ordering import add_row_numbers
from wardledger.scratch import materialize

UNKNOWN_PROCEDURE = "Unknown Procedure"
UNKNOWN_SPECIALIZATION = "Unknown"
TRANSACTION_DATES = ("visit_date", "service_date", "paid_date")
CLAIM_DATES = ("service_date", "paid_date")
CLAIM_ORDER = (
    "source",
    "claim_id",
    "patient_id",
    "service_date",
    "paid_date",
    "claim_amount",
    "file_name",
)

PATIENT_SNAPSHOT_COLUMNS = (
    "patient_sk",
    "unified_patient_id",
    "first_name",
    "last_name",
    "middle_name",
    "gender",
    "dob",
    "ssn",
    "phone_number",
    "address",
    "source",
)

TRANSACTION_FACT_COLUMNS = (
    "source",
    "transaction_id",
    "patient_sk",
    "provider_sk",
    "procedure_sk",
    "service_date_sk",
    "service_date",
    "amount",
    "amount_type",
    "paid_amount",
    "claim_id",
    "payor_id",
    "visit_type",
)


def assign_surrogate_keys(
    natural_keys: DataFrame, surrogate_key: str, after: int = 0
) -> DataFrame:
    """Deduplicate `natural_keys` and assign a surrogate key to each row."""
    members = materialize(natural_keys.distinct())
    numbered = add_row_numbers(
        members, asc_nulls_last_keys(*members.columns), surrogate_key, after
    )
    return numbered.select(surrogate_key, *members.columns)


def build_new_members(
    dimension: DataFrame, natural_keys: DataFrame, surrogate_key: str
) -> DataFrame:
    """Return the distinct `natural_keys` missing from `dimension`, with surrogate keys continuing from its maximum."""
    new_keys = lookup(
        natural_keys.distinct(),
        dimension,
        natural_keys.columns,
        "left_anti",
        match_nulls=True,
    )
    return assign_surrogate_keys(
        new_keys, surrogate_key, after=get_max_surrogate_key(dimension, surrogate_key)
    )


def build_patient_snapshot_dimension(patients: DataFrame) -> DataFrame:
    """Build a patient dimension without history by assigning a surrogate key to every input row."""
    return add_row_numbers(patients, ["unified_patient_id"], "patient_sk").select(
        *PATIENT_SNAPSHOT_COLUMNS
    )


def build_provider_dimension(transactions: DataFrame) -> DataFrame:
    """Build the dimension of billing providers. Ids are not qualified by hospital, and null gets its own row."""
    return assign_surrogate_keys(transactions.select("provider_id"), "provider_sk")


def add_specialization(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Look up `specialization` by hospital and provider, defaulting to `Unknown`."""
    specializations = providers.select("source", "provider_id", "specialization")
    return df.join(specializations, ["source", "provider_id"], "left").fillna(
        {"specialization": UNKNOWN_SPECIALIZATION}
    )


def get_procedure_descriptions(procedure_lookup: DataFrame) -> DataFrame:
    """Return the minimum description per trimmed code, so duplicate codes cannot cause join fan-out."""
    return procedure_lookup.groupBy(strip("cpt_code").alias("procedure_code")).agg(
        F.min("description").alias("procedure_description")
    )


def describe_procedures(
    df: DataFrame, descriptions: DataFrame, row_id: Sequence[str] = ()
) -> DataFrame:
    """Cast `procedure_code` to string and add its description from `get_procedure_descriptions`, or a placeholder.

    Hot codes are salted if `row_id`, the columns that identify a row, is provided.
    """
    keyed = df.withColumn("procedure_code", col("procedure_code").cast("string"))
    join_keys = ["procedure_code"]
    joined = (
        salted_lookup(keyed, descriptions, join_keys, row_id)
        if row_id
        else lookup(keyed, descriptions, join_keys)
    )
    return joined.fillna({"procedure_description": UNKNOWN_PROCEDURE})


def get_billed_codes(transactions: DataFrame) -> DataFrame:
    """Return each transaction's `procedure_code` as a trimmed string."""
    code = col("procedure_code").cast("string")
    is_string = dict(transactions.dtypes)["procedure_code"] == "string"
    return transactions.select(
        (strip(code) if is_string else code).alias("procedure_code")
    )


def build_procedure_keys(transactions: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct code from `get_billed_codes`, including null."""
    return assign_surrogate_keys(get_billed_codes(transactions), "procedure_sk")


def build_procedure_dimension(
    transactions: DataFrame, procedure_lookup: DataFrame
) -> DataFrame:
    """Build the procedure dimension with surrogate keys and descriptions. Codes never billed are excluded."""
    return describe_procedures(
        build_procedure_keys(transactions), get_procedure_descriptions(procedure_lookup)
    )


def get_observed_dates(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_DATES
) -> DataFrame:
    """Unpivot the parseable dates in `columns` into a single `date` column."""
    return (
        parse_dates(df, columns).select(explode(array(*columns)).alias("date")).dropna()
    )


def build_date_dimension(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_DATES
) -> DataFrame:
    """Build the date dimension from the dates that occur in `columns`. Gaps are not filled."""
    return describe_dates(
        assign_surrogate_keys(get_observed_dates(df, columns), "date_sk")
    )


def describe_dates(days: DataFrame) -> DataFrame:
    """Add calendar attributes derived from `date`. `day_of_week` is 0 for Monday."""
    return days.withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "day": dayofmonth("date"),
            "quarter": quarter("date"),
            "day_of_week": weekday("date"),
        }
    )


def current_patient_keys(history: DataFrame) -> DataFrame:
    """Map `patient_key` to the current version's `patient_sk`, so joins never duplicate fact rows."""
    return get_current_versions(history).select("patient_key", "patient_sk")


def get_all_patient_keys(history: DataFrame) -> DataFrame:
    """Map `patient_key` to the `patient_sk` of every version. Joining to this repeats a fact row per version."""
    return PATIENT_DIMENSION.keyed(history).select("patient_key", "patient_sk")


def build_initial_patient_keys(patients: DataFrame) -> DataFrame:
    """Map `patient_key` to the `patient_sk` an initial load would assign, without building the dimension."""
    return assign_surrogate_keys(
        PATIENT_DIMENSION.keyed(patients).select("patient_key"), "patient_sk"
    )


def add_patient_sk(
    df: DataFrame,
    patient_keys: DataFrame,
    row_id: Sequence[str] = (),
    hot_accounts: list[int] | None = None,
) -> DataFrame:
    """Add `unified_patient_id` and look up its `patient_sk`, which is null for unknown patients.

    There are too many patients to broadcast, and house accounts heavily skew the fact tables. Those accounts
    are salted if `row_id`, the columns that identify a row, is provided.
    """
    keyed = PATIENT_DIMENSION.keyed(
        df.withColumn("unified_patient_id", unified_patient_id())
    )
    join_keys = ["patient_key"]
    joined = (
        salted_lookup(keyed, patient_keys, join_keys, row_id, hot_accounts)
        if row_id
        else lookup(keyed, patient_keys, join_keys)
    )
    return joined.drop(*join_keys)


def add_date_keys(
    df: DataFrame, dim_date: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_sk` for each of `columns` present in `df`. Dates missing from `dim_date` get a null key."""
    date_columns = [name for name in columns if name in df.columns]
    keyed = parse_dates(df, date_columns)
    for name in date_columns:
        date_keys = dim_date.select(
            col("date").alias(name), col("date_sk").alias(f"{name}_sk")
        )
        keyed = lookup(keyed, date_keys, [name], grouped=False)
    return keyed.select(*df.columns, *[f"{name}_sk" for name in date_columns])


def build_transaction_fact(
    transactions: DataFrame,
    patient_keys: DataFrame,
    dim_providers: DataFrame,
    dim_procedures: DataFrame,
    dim_date: DataFrame,
    carried: Sequence[str] = (),
    hot_accounts: list[int] | None = None,
) -> DataFrame:
    """Build one fact row per cleaned transaction, replacing natural keys with surrogate keys.

    Orphaned rows are retained. The `carried` columns are passed through after the fact columns.
    """
    return (
        transactions.transform(
            add_patient_sk, patient_keys, ["transaction_id"], hot_accounts
        )
        .transform(
            lookup, dim_providers, ["provider_id"], match_nulls=True, grouped=False
        )
        .transform(
            lookup, dim_procedures, ["procedure_code"], match_nulls=True, grouped=False
        )
        .transform(add_date_keys, dim_date, ["service_date"])
        .select(*TRANSACTION_FACT_COLUMNS, *carried)
    )


def add_claim_keys(
    claims: DataFrame, patient_keys: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add the patient, service date and paid date keys to claim records, with or without `claim_sk`."""
    row_id = ["claim_sk"] if "claim_sk" in claims.columns else []
    return claims.transform(add_patient_sk, patient_keys, row_id).transform(
        add_date_keys, dim_date, CLAIM_DATES
    )


def assign_claim_surrogate_keys(
    claims: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the claim dates and add a unique `claim_sk` as the first column."""
    # The materialized row id breaks ties, so a large group of identical records can be numbered by several tasks.
    parsed = parse_dates(claims, CLAIM_DATES, date_formats)
    records = materialize(parsed.withColumn("_id", monotonically_increasing_id()))
    sort_columns = [name for name in CLAIM_ORDER if name in claims.columns]
    tie_breakers = sorted(set(claims.columns) - set(sort_columns))
    numbered = add_row_numbers(
        records, [*asc_nulls_last_keys(*sort_columns), *tie_breakers, "_id"], "claim_sk"
    )
    return numbered.select("claim_sk", *claims.columns)


def build_claim_fact(
    claims: DataFrame, patient_keys: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build one fact row per claim record, with all input columns, a `claim_sk`, and patient and date keys."""
    return add_claim_keys(assign_claim_surrogate_keys(claims), patient_keys, dim_date)
