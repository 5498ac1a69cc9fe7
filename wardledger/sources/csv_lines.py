"""Parse CSV from a DataFrame of lines (`file_name`, `line_no`, `line_text`), which makes any file splittable.

Quoted fields may contain commas and doubled quotes. Backslashes are not escape characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from wardledger.operators.ordering import OrderedGroups
from wardledger.scratch import materialize

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def _has_balanced_quotes(line: Column) -> Column:
    return line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is unterminated."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        _has_balanced_quotes(line), quoted_fields
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Split a line into fields and unquote them."""
    return when(line.contains('"'), transform(split_fields(line), _unquote)).otherwise(
        split(line, ",")
    )


def strip_bom(line: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def strip_trailing_carriage_return(lines: DataFrame) -> DataFrame:
    """Strip the trailing CR left by CRLF line endings. Any other CR is preserved as data."""
    line = col("line_text")
    return lines.withColumn(
        "line_text",
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, joined by LF. Records may span any number of lines.

    Each line either resets the quote state (ending inside or outside quotes regardless of how it started),
    preserves it, or toggles it. The state at any line is therefore determined by the last reset and the number
    of toggles since. A quote only opens at the start of a field, and lines after an unterminated quote are
    not merged.
    """
    line = col("line_text")
    opens_quote = ~_has_balanced_quotes(strip_bom(line))
    stays_open = ~_has_balanced_quotes(concat(lit('"'), line))
    flagged = lines.withColumns(
        {
            "opens": opens_quote.cast("int"),
            "flips": (opens_quote & ~stays_open).cast("int"),
        }
    )
    flagged = materialize(
        flagged.withColumns(
            {"settles": opens_quote == stays_open, "closes": ~stays_open}
        )
    )
    is_continuation = (zeroifnull("settled") + col("n_flips") - col("flips")) % 2 == 1
    numbered = materialize(
        OrderedGroups.of(flagged, ["file_name"], ["line_no"])
        .with_running_sums(n_flips=col("flips"))
        .with_last_known("settled", when(col("settles"), col("opens") + col("n_flips")))
        .with_running_sums(record=~is_continuation)
        .rows()
    )
    join_keys = ["file_name", "record"]
    multiline = numbered.where(is_continuation & col("closes")).select(*join_keys)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    merged = (
        numbered.join(multiline, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    return (
        numbered.join(multiline, join_keys, "left_anti")
        .select(*lines.columns)
        .union(merged.select(*lines.columns))
    )
