"""Conform each hospital's source tables to a common schema."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DoubleType, FloatType, StructField, StructType

from wardledger.functions.dates import coerce_to_date
from wardledger.functions.identity import unified_patient_id
from wardledger.functions.money import nan_to_null
from wardledger.operators.joins import union_by_name


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def make_unique_column_name(header: str, used_names: Collection[str]) -> str:
    """Convert a header to a snake_case column name, adding a numeric suffix if it is already in use."""
    words = re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header))
    base_name = "_".join(words).lower() or "unnamed"
    name, suffix = base_name, 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def find_column(
    df: DataFrame, name: str, column_mapping: Mapping[str, str]
) -> StructField | None:
    """Find the source field for `name`, ignoring case and non-alphanumerics, so `PatientID` matches `patient_id`."""
    fields_by_name = {_normalize_column_name(field.name): field for field in df.schema}
    return fields_by_name.get(
        _normalize_column_name(column_mapping.get(name, name))
    ) or fields_by_name.get(_normalize_column_name(name))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _cast_field(
    field: StructField | None, target: StructField, date_formats: Sequence[str]
) -> Column | str:
    if field is None:
        return lit(None).cast(target.dataType).alias(target.name)
    if (field.name, field.dataType) == (target.name, target.dataType):
        return target.name
    if isinstance(target.dataType, DateType):
        return coerce_to_date(
            _quoted_col(field.name), field.dataType, date_formats
        ).alias(target.name)
    return _quoted_col(field.name).try_cast(target.dataType).alias(target.name)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
    keep_extra_columns: bool = False,
    reserved_names: Collection[str] = (),
) -> DataFrame:
    """Select, order and cast columns to match `schema`. Missing columns and failed casts become null.

    `column_mapping` maps target names to source names for columns that `find_column` would otherwise miss.
    Extra columns are dropped unless `keep_extra_columns` is set, in which case they are appended under names
    from `make_unique_column_name`, avoiding `reserved_names`.
    """
    source_fields = [
        find_column(df, target.name, column_mapping or {}) for target in schema
    ]
    columns = [
        _cast_field(field, target, date_formats)
        for field, target in zip(source_fields, schema)
    ]
    used_names = [*schema.names, *reserved_names]
    for extra_field in [
        field
        for field in df.schema
        if keep_extra_columns and field not in source_fields
    ]:
        used_names.append(make_unique_column_name(extra_field.name, used_names))
        columns.append(_quoted_col(extra_field.name).alias(used_names[-1]))
    return df.select(*columns)


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_columns})
        if float_columns
        else df
    )


def filter_date_range(
    df: DataFrame, column: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter rows to an inclusive date range. Return all rows if either bound is None."""
    if start_date is None or end_date is None:
        return df
    if not (isinstance(start_date, date) and isinstance(end_date, date)):
        raise TypeError("the bounds of a date range must be dates")
    return df.where(col(column).between(start_date, end_date))


def union_hospital_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-hospital tables, adding `source` (the hospital name) and `unified_patient_id`.

    Columns whose types differ between hospitals are cast to string.
    """
    types_by_column = defaultdict(set)
    for name, data_type in (column for df in tables.values() for column in df.dtypes):
        types_by_column[name].add(data_type)

    def prepare_for_union(source: str, df: DataFrame) -> DataFrame:
        string_casts = {
            name: col(name).cast("string")
            for name in df.columns
            if len(types_by_column[name]) > 1
        }
        return df.withColumns({**string_casts, "source": lit(source)})

    combined = union_by_name(
        prepare_for_union(source, df) for source, df in tables.items()
    )
    return combined.withColumn("unified_patient_id", unified_patient_id())
