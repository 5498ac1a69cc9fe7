"""Small helpers for naming and ordering columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, struct
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def to_comparable_struct(columns: Iterable[ColumnOrName]) -> Column:
    """Pack columns into a struct for null-safe, field-by-field comparison, with nulls sorting first."""
    return struct(
        *[as_column(column).alias(f"_{i}") for i, column in enumerate(columns)]
    )


def asc_nulls_last_keys(*columns: ColumnOrName) -> list[Column]:
    """Return sort keys that order each column ascending with nulls last."""
    return [
        sort_key
        for column in map(as_column, columns)
        for sort_key in (column.isNull(), column)
    ]


def json_literal(json_str: str, data_type: DataType | str) -> Column:
    """Build an array or map literal from JSON as a single plan node; `lit` would create one per element."""
    return from_json(lit(json_str), data_type)
