"""Streaming ingestion of claim files and matching of claims to encounters."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from wardledger.files import StoragePath
from wardledger.functions.dates import parse_date
from wardledger.functions.identity import (
    FILE_MARKERS,
    patient_key,
    infer_source_from_filename,
)
from wardledger.operators.joins import lookup, salted_lookup, union_by_name
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize_with_metrics
from wardledger.session import run_in_parallel
from wardledger.sources.claim_files import ClaimFiles
from wardledger.sources.tables import TableLayout, Table
from wardledger.sources.text_folders import (
    list_hidden_files,
    parse_file_uri,
    get_chunks_folder,
)
from wardledger.streaming.feeds import UNLIMITED_FILE_AGE_OPTIONS
from wardledger.streaming.sinks import start_foreach_batch

CLAIM_RECORDS = "claim_records"
CLAIM_FILE_LOG = "claim_file_log"
CLAIM_MATCHES = "claim_matches"
# Files beyond this limit are deferred to the next micro-batch.
MAX_FILES_PER_BATCH = 10_000
MAX_DAYS_TO_FILE = 30
# A 30-day window can cross two month boundaries, e.g. from the end of January to the start of March.
_FILING_MONTH_OFFSETS = (0, 1, 2)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ENCOUNTER_KEY = ["source", "encounter_id"]
_MATCH_COLUMNS = [*_ENCOUNTER_KEY, "claim_id", "claim_date"]


def start_claims_intake(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    markers: Mapping[str, str] = FILE_MARKERS,
    multiline: bool = True,
) -> StreamingQuery:
    """Append the records of each valid file that arrives in `folder` to `claim_records`, exactly once.

    The stream contains only file names; each micro-batch then parses every file using its own header. The outcome
    for each file is recorded in `claim_file_log`, which also prevents a chunked file from being loaded twice.

    Spark ignores files whose names begin with `_` or `.`. These hidden files are listed at startup and after
    every batch, and registered by writing a notification file to a second watched folder.
    """
    spark = warehouse.spark
    records = warehouse.table(CLAIM_RECORDS)
    file_log = warehouse.table(CLAIM_FILE_LOG)
    root = StoragePath(spark, folder)
    notifications_dir = StoragePath(spark, warehouse.checkpoint("hidden_claim_files"))

    def register_hidden_files() -> None:
        notifications_dir.make_folder()
        for name in list_hidden_files(root):
            path = get_chunks_folder(notifications_dir, name) / "piece=0/note"
            temp_path = notifications_dir / f"_draft-{uuid4().hex}"
            if not path.exists():
                temp_path.create_text(name)
                temp_path.move_to(path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = (
            batch.join(file_log.read(), "file_name", "left_anti")
            if file_log.exists()
            else batch
        )
        file_names = sorted({row.file_name for row in new_files.collect()})
        files = ClaimFiles.in_folder(
            spark, folder, markers, only=file_names, multiline=multiline
        )
        files.log_report()
        records.append(files.records(), batch_id)
        file_log.append(files.report(), batch_id)
        register_hidden_files()

    register_hidden_files()
    file_name_stream = _stream_file_names(root).union(
        _stream_file_names(notifications_dir)
    )
    return start_foreach_batch(
        file_name_stream, warehouse.checkpoint(CLAIM_RECORDS), process_batch, every
    )


def _stream_file_names(folder: StoragePath) -> DataFrame:
    reader = (
        folder.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    listing = reader.load(
        str(folder), recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    return listing.select(
        parse_file_uri(col("_metadata.file_path"), folder)[0].alias("file_name")
    )


def summarize_loaded_files(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Count rows, distinct claims, parseable service dates and rows with a registered patient for each claim file."""
    registered_patients = patients.select(
        patient_key(), lit(True).alias("known")
    ).distinct()
    keyed_records = records.select("*", patient_key())
    return (
        salted_lookup(
            keyed_records,
            registered_patients,
            ["patient_key"],
            row_id=["file_name", "claim_id", "service_date"],
        )
        .groupBy("file_name", "source")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("claim_id").alias("n_claims"),
            count(parse_date("service_date")).alias("n_dated"),
            count("known").alias("n_known"),
        )
    )


def start_claim_matching(
    claims: DataFrame,
    encounters: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each claim filed within 30 days of its encounter to `claim_matches`, exactly once.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state, and would
    process all claims for one encounter in a single task. Instead, both sides are stored in tables partitioned
    by month. Each batch is joined only with stored rows for its encounter keys in the months it can match,
    and adaptive query execution (AQE) handles skewed encounter keys.
    """
    parsed_claims = claims.select(
        infer_source_from_filename().alias("source"),
        "encounter_id",
        "claim_id",
        parse_date("claim_date").alias("claim_date"),
    )
    encounter_dates = encounters.select(*_ENCOUNTER_KEY, "encounter_date")
    events = union_by_name(
        [
            parsed_claims.dropna(subset=["encounter_id", "claim_id"]),
            encounter_dates.dropna(),
        ]
    )
    return start_foreach_batch(
        events,
        warehouse.checkpoint(CLAIM_MATCHES),
        partial(_match_batch, warehouse),
        every,
    )


def _match_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    batch, months = materialize_with_metrics(
        batch.distinct().withColumn("batch_id", lit(batch_id).cast("long")),
        of_claims=collect_set(_month_number("claim_date")),
        of_visits=collect_set(_month_number("encounter_date")),
    )
    new_claims = batch.where(isnotnull("claim_date")).select(
        *_MATCH_COLUMNS, "batch_id"
    )
    new_encounters = batch.where(isnotnull("encounter_date")).select(
        *_ENCOUNTER_KEY, "encounter_date", "batch_id"
    )

    def append_and_read_prior(
        table: Table, df: DataFrame, month_column: str, target_months: set[int]
    ) -> DataFrame:
        stored = table.append(df, batch_id).read()
        candidates = stored.where(
            (col("batch_id") < batch_id)
            & _month_number(month_column).isin(target_months)
        )
        return lookup(
            candidates,
            batch.select(*_ENCOUNTER_KEY).distinct(),
            _ENCOUNTER_KEY,
            "left_semi",
        )

    claims_table = warehouse.table(
        "seen_claims", TableLayout("claim_date", grain="month")
    )
    encounters_table = warehouse.table(
        "seen_visits", TableLayout("encounter_date", grain="month")
    )
    claim_months = {
        month + offset for month in months.of_visits for offset in _FILING_MONTH_OFFSETS
    } | set(months.of_claims)
    encounter_months = {
        month - offset for month in months.of_claims for offset in _FILING_MONTH_OFFSETS
    }
    prior_claims, prior_encounters = run_in_parallel(
        warehouse.spark,
        partial(
            append_and_read_prior, claims_table, new_claims, "claim_month", claim_months
        ),
        partial(
            append_and_read_prior,
            encounters_table,
            new_encounters,
            "encounter_month",
            encounter_months,
        ),
    )
    prior_claims = prior_claims.select(*_MATCH_COLUMNS).distinct()
    matches = [
        _match_timely_claims(
            new_claims.join(prior_claims, _MATCH_COLUMNS, "left_anti"),
            union_by_name([prior_encounters, new_encounters]),
        ),
        _match_timely_claims(prior_claims, new_encounters),
    ]
    warehouse.table(CLAIM_MATCHES).append(union_by_name(matches), batch_id)


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column)


def _match_timely_claims(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    return (
        claims.join(encounters, _ENCOUNTER_KEY)
        .select(
            *_MATCH_COLUMNS,
            "encounter_date",
            datediff("claim_date", "encounter_date").alias("days_to_file"),
        )
        .where(col("days_to_file").between(0, MAX_DAYS_TO_FILE))
    )
