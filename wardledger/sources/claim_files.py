"""Read and validate claims CSV files, each with its own header.

Spark's CSV reader maps columns by position across a folder and cannot reject a whole file, so the files
are read as lines instead. One aggregation validates all files, and each record is then parsed using its own
file's header. The query plan is the same for any number of files and headers, and large files are split.

Quoted fields may contain line breaks. Only files that may have multiline records are shuffled to merge their lines.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    size,
    transform,
    try_divide,
    when,
)

from wardledger.functions.identity import FILE_MARKERS, infer_source_from_filename
from wardledger.functions.text import empty_to_null
from wardledger.operators.conform import make_unique_column_name
from wardledger.scratch import materialize, materialize_with_metrics
from wardledger.sources.csv_lines import (
    parse_fields,
    merge_multiline_records,
    split_fields,
    strip_bom,
    strip_trailing_carriage_return,
)
from wardledger.sources.text_folders import is_csv_file, read_lines

log = logging.getLogger(__name__)

# Maps known claims file headers to column names.
KNOWN_HEADERS = {
    "ClaimID": "claim_id",
    "PatientID": "patient_id",
    "EncounterID": "encounter_id",
    "PayorID": "payor_id",
    "ServiceDate": "service_date",
    "ClaimDate": "claim_date",
    "PaidDate": "paid_date",
    "ClaimAmount": "claim_amount",
    "PaidAmount": "paid_amount",
    "ClaimStatus": "claim_status",
    "Remark": "remark",
    "BatchNo": "batch_no",
}
REQUIRED_HEADER = "PatientID"
REPORT_COLUMNS = ("file_name", "status", "source", "n_records")

# Columns that the load adds to claims. These names are reserved, so CSV headers must not map to them.
_ADDED_COLUMNS = (
    "file_name",
    "source",
    "unified_patient_id",
    "patient_key",
    "claim_sk",
    "patient_sk",
    "service_date_sk",
    "paid_date_sk",
)


class NoClaimFilesError(ValueError):
    """Raised when the claims folder contains no valid claims file."""


def validate_claim_files(
    lines: DataFrame, markers: Mapping[str, str] = FILE_MARKERS
) -> DataFrame:
    """Validate each file, treating every line as one record.

    Returns one row per file with `REPORT_COLUMNS`, `headings`, `header_line_no` and `may_span`.
    `status` is `ignored` for non-CSV files; `unreadable` for a missing header, an unclosed quote or a record
    with more fields than the header; `no_patient_id` if `REQUIRED_HEADER` is missing; otherwise `accepted`.
    `may_span` flags possible multiline records: a line has an unclosed quote that a later line could close.
    """
    file_name = col("file_name")
    status = col("status")
    is_nonempty_csv_line = is_csv_file(file_name) & (col("line_text") != "")
    line_stats = lines.select(
        "file_name",
        when(is_nonempty_csv_line, col("line_no")).alias("line_no"),
        when(is_nonempty_csv_line, strip_bom(col("line_text"))).alias("line"),
    ).withColumn("n_fields", array_size(split_fields(col("line"))))
    first_unclosed_line_no = F.min(when(isnull("n_fields"), col("line_no")))
    last_quote_line_no = F.max(when(col("line").contains('"'), col("line_no")))
    file_stats = line_stats.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        parse_fields(min_by("line", "line_no")).alias("headings"),
        count("line").alias("n_lines"),
        count("n_fields").alias("n_closed"),
        F.max("n_fields").alias("widest"),
        (first_unclosed_line_no < last_quote_line_no).alias("may_span"),
    )
    is_unreadable = (
        (col("n_lines") == 0)
        | (col("n_closed") < col("n_lines"))
        | (col("widest") > size("headings"))
    )
    status_expr = (
        when(~is_csv_file(file_name), "ignored")
        .when(is_unreadable, "unreadable")
        .when(array_contains("headings", REQUIRED_HEADER), "accepted")
        .otherwise("no_patient_id")
    )
    return (
        file_stats.withColumns(
            {
                "status": status_expr,
                "source": infer_source_from_filename(file_name, markers),
            }
        )
        .withColumn(
            "n_records", when(status == "accepted", col("n_lines") - 1).otherwise(0)
        )
        .select(*REPORT_COLUMNS, "headings", "header_line_no", "may_span")
    )


def summarize_header_usage(files: DataFrame) -> DataFrame:
    """Count files and records by hospital, `heading` and `status` in the output of `validate_claim_files`.

    Rejected files are included with zero records, since a renamed key column causes a file to be rejected.
    """
    # Every accepted file has the required header, so that header's record count is the hospital's total.
    total_records = F.max("n_records").over(Window.partitionBy("source"))
    return (
        files.withColumn("heading", explode(array_distinct("headings")))
        .groupBy(
            "source",
            "heading",
            col("heading").isin(*KNOWN_HEADERS).alias("is_known"),
            "status",
        )
        .agg(count("*").alias("n_files"), F.sum("n_records").alias("n_records"))
        .withColumn("record_share", try_divide("n_records", total_records))
    )


def map_headers_to_columns(headers: Sequence[str]) -> dict[str, str]:
    """Map `headers` and all known headers to snake_case column names, adding a numeric suffix on collision."""
    column_mapping = dict(KNOWN_HEADERS)
    used_names = {*column_mapping.values(), *_ADDED_COLUMNS}
    for header in sorted(set(headers) - set(column_mapping)):
        column_mapping[header] = make_unique_column_name(header, used_names)
        used_names.add(column_mapping[header])
    return column_mapping


@dataclass(frozen=True)
class ClaimFiles:
    """A batch of claims files with their materialized validation results."""

    _lines: DataFrame
    _files: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        markers: Mapping[str, str] = FILE_MARKERS,
        multiline: bool = True,
    ) -> "ClaimFiles":
        """Build a batch from a materialized DataFrame of `file_name`, `line_no` and `line_text`.

        If `multiline` is false, every line is treated as one record.
        """
        records = strip_trailing_carriage_return(lines)
        files, metrics = materialize_with_metrics(
            validate_claim_files(records, markers), n_spanning=count_if("may_span")
        )
        if not (multiline and metrics.n_spanning):
            return cls(records, files)
        multiline_files = files.where("may_span").select("file_name")
        merged_records = merge_multiline_records(
            lines.join(multiline_files, "file_name", "left_semi")
        )
        merged_records = materialize(strip_trailing_carriage_return(merged_records))
        return cls(
            records.join(multiline_files, "file_name", "left_anti").unionByName(
                merged_records
            ),
            materialize(
                files.where("may_span IS NOT TRUE").union(
                    validate_claim_files(merged_records, markers)
                )
            ),
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        markers: Mapping[str, str] = FILE_MARKERS,
        only: Sequence[str] | None = None,
        multiline: bool = True,
    ) -> "ClaimFiles":
        """Build a batch from the files currently in `folder`, or those named in `only`. Each file is read once."""
        return cls.from_lines(
            materialize(read_lines(spark, folder, only)), markers, multiline
        )

    def report(self) -> DataFrame:
        """Return one row per file with its status, hospital and record count."""
        return self._files.select(*REPORT_COLUMNS)

    def log_report(self) -> int:
        """Log one line per file, sorted by name, and return the number of accepted files."""
        n_accepted = 0
        for file in sorted(self.report().collect()):
            if file.status == "accepted":
                n_accepted += 1
                log.info("claims file %s: %d records", file.file_name, file.n_records)
            else:
                log.warning("claims file %s skipped: %s", file.file_name, file.status)
        return n_accepted

    def records(self) -> DataFrame:
        """Return the records of all accepted files: `file_name`, `source`, then string columns aligned by header.

        Unknown columns pass through. Empty fields and missing trailing fields are null.
        """
        accepted_files = self._files.where(col("status") == "accepted")
        distinct_headers = (
            accepted_files.select(explode("headings")).distinct().collect()
        )
        column_mapping = map_headers_to_columns([row[0] for row in distinct_headers])
        positions = transform(
            lit(list(column_mapping)),
            lambda header: array_position("headings", header) - 1,
        )
        file_layouts = accepted_files.select(
            "file_name",
            "source",
            "header_line_no",
            positions.cast("array<int>").alias("positions"),
        )
        field_exprs = [
            empty_to_null(get("fields", col("positions")[i]))
            for i in range(len(column_mapping))
        ]
        return (
            self._lines.where(col("line_text") != "")
            .join(file_layouts, "file_name")
            .where(col("line_no") != col("header_line_no"))
            .withColumn("fields", parse_fields(col("line_text")))
            .select("file_name", "source", *field_exprs)
            .toDF("file_name", "source", *column_mapping.values())
        )


def open_claims_folder(
    spark: SparkSession,
    folder: str,
    markers: Mapping[str, str] = FILE_MARKERS,
    multiline: bool = True,
) -> ClaimFiles:
    """Validate and log the files in a claims folder. Invalid files are skipped, but at least one must be valid."""
    files = ClaimFiles.in_folder(spark, folder, markers, multiline=multiline)
    if not files.log_report():
        raise NoClaimFilesError(f"no claims file in {folder} could be accepted")
    return files
