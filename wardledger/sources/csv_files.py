"""Read and write standard CSV: a header row, quotes escaped by doubling, and multiline quoted fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    left,
    length,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from wardledger.operators.joins import lookup
from wardledger.scratch import materialize, compute_metrics
from wardledger.sources.csv_lines import merge_multiline_records, strip_bom

# Up to this size, reading a file in a single task is faster than splitting it and shuffling its lines.
MAX_UNSPLIT_FILE_BYTES = 1 << 30

_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in the data to distinguish quoted from unquoted empty fields.
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\0"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with all columns as raw strings.

    Unquoted empty fields become null, and quoted empty fields become empty strings. Spark matches columns
    across files by position, so mismatched headers raise an error. Fields may contain line breaks, so each
    file is read by a single task. If a file's first line ends in CRLF, Spark converts CRLF inside its fields
    to LF; if it ends in LF, embedded CRLF is preserved.
    """
    return spark.read.csv(
        path, header=True, multiLine=True, enforceSchema=False, **_READ_OPTIONS
    )


def _normalize_line_endings(lines: DataFrame) -> DataFrame:
    """Strip each line's trailing CR in files whose first line has one. In other files, CR is treated as data."""
    line = col("line_text")
    endings = materialize(
        lines.groupBy("file_name").agg(
            min_by(line.endswith("\r"), "line_no").alias("is_windows")
        )
    )
    text = when(
        col("is_windows") & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    return (
        lookup(lines, endings, ["file_name"], grouped=False)
        .withColumn("line_text", text)
        .drop("is_windows")
    )


def read_large_csv(
    spark: SparkSession, path: str, largest_whole_file: int = MAX_UNSPLIT_FILE_BYTES
) -> DataFrame:
    """Read CSV like `read_csv`, splitting files across tasks if any exceeds `largest_whole_file` bytes.

    Split files are read as plain text lines, and multiline records are reassembled before parsing.
    """
    unsplit_df = read_csv(spark, path)
    max_bytes = (
        compute_metrics(
            spark.read.format("binaryFile").load(path), n_bytes=F.max("length")
        ).n_bytes
        or 0
    )
    if max_bytes <= largest_whole_file:
        return unsplit_df

    def parse_record(record: Column) -> Column:
        return from_csv(
            record,
            ", ".join(f"_{i} string" for i in range(len(unsplit_df.columns))),
            _READ_OPTIONS,
        )

    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("line_no"),
        col("value").alias("line_text"),
    )
    records = merge_multiline_records(_normalize_line_endings(lines)).where(
        col("line_text") != ""
    )
    headers = materialize(
        records.groupBy("file_name").agg(
            F.min(struct("line_no", "line_text")).alias("header")
        )
    )
    if (
        headers.select(parse_record(lower(strip_bom(col("header.line_text")))))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"the files of {path} have different headers")
    data_rows = lookup(
        records,
        headers.select("file_name", "header.line_no"),
        ["file_name", "line_no"],
        "left_anti",
    )
    return data_rows.select(inline(array(parse_record(col("line_text"))))).toDF(
        *unsplit_df.columns
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new CSV directory in a format that round-trips through `read_csv`."""
    df.write.csv(path, header=True, **_OPTIONS)
