"""Convert between a directory of text files and a DataFrame of lines (`file_name`, `line_no`, `line_text`).

Most files are stored as regular files. A file that is too large for one task to write, or whose name Spark would
misinterpret, is stored as numbered chunks in a `pieces=<URL-encoded name>` directory and read as one logical file.

Spark readers skip files whose names start with `_` or `.`, so those are read from a scratch copy.
"""

import re
from collections.abc import Sequence
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from wardledger.files import ManagedDirectory, StoragePath
from wardledger.operators.joins import union_by_name
from wardledger.scratch import new_scratch_path

LINES_PER_CHUNK = 1_000_000

_SAFE_SEGMENT_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_ .-]*"
_SAFE_NAME_PATTERN = re.compile(
    rf"[_.]{_SAFE_SEGMENT_PATTERN}|{_SAFE_SEGMENT_PATTERN}(/{_SAFE_SEGMENT_PATTERN})*"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")
_CHUNK_PATH_PATTERN = r"^pieces=([^/]*)/piece=(-?\d+)/"


def _unquote(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def parse_file_uri(uri: Column, folder: StoragePath) -> tuple[Column, Column]:
    """Parse `uri` into a logical file name, relative to `folder`, and a chunk index."""
    prefix = f"{folder.address()}/"
    relative_uri = substr(uri, instr(uri, prefix) + len(prefix))
    path = _unquote(relative_uri)
    is_chunk = relative_uri.startswith("pieces=") & relative_uri.rlike(
        _CHUNK_PATH_PATTERN
    )
    name = when(
        is_chunk, _unquote(regexp_extract(path, _CHUNK_PATH_PATTERN, 1))
    ).otherwise(path)
    chunk_index = when(
        is_chunk, regexp_extract(path, _CHUNK_PATH_PATTERN, 2).cast("long")
    ).otherwise(0)
    # This runs for every line, so plain files take a fast path: use the basename, with no offsets or URL decoding.
    scheme = substring_index(uri, prefix, 1)
    basename = substring_index(uri, "/", -1)
    is_plain_file = (uri == concat(scheme, lit(prefix), basename)) & ~basename.contains(
        "%"
    )
    return when(is_plain_file, basename).otherwise(name), when(
        is_plain_file, 0
    ).otherwise(chunk_index)


def get_chunks_folder(root: StoragePath, name: str) -> StoragePath:
    """Return the directory used when the named file is stored in chunks."""
    return root / f"pieces={quote(name, safe='')}"


def list_hidden_files(folder: StoragePath) -> list[str]:
    """List the top-level files in `folder` that Spark skips because their names start with `_` or `.`."""
    return folder.files_matching("[_.]*")


def _scan_lines(root: StoragePath, paths: Sequence[StoragePath]) -> DataFrame:
    escaped_paths = [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", str(path)) for path in paths
    ]
    text_df = root.spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    )
    name, chunk_index = parse_file_uri(col("_metadata.file_path"), root)
    line_no = struct(
        chunk_index.alias("piece"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return text_df.where(is_csv_file(name)).select(
        name.alias("file_name"),
        line_no.alias("line_no"),
        col("value").alias("line_text"),
    )


def is_csv_file(file_name: Column) -> Column:
    """Check whether `file_name` is a top-level file with a `.csv` extension (case-sensitive)."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def _create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({column: pa.array(values, pa.string())})
    ).coalesce(1)


def read_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read LF-delimited lines from files matching `is_csv_file`, plus an empty placeholder line for every file.

    The placeholder keeps skipped and empty files in the result. If `file_names` is given, only those files are
    included and the directory is not listed. `line_no` orders the lines within a file but is nondeterministic
    across scans, so materialize the result before reusing it.
    """
    root = StoragePath(spark, folder)
    scratch = StoragePath(spark, new_scratch_path(spark, "hidden-files"))
    names = list_hidden_files(root) if file_names is None else file_names
    csv_names = [name for name in names if name.endswith(".csv")]
    chunked = {name for name in csv_names if get_chunks_folder(root, name).exists()}
    hidden = {name for name in csv_names if name.startswith(("_", "."))} - chunked
    for name in hidden:
        (root / name).copy_to(get_chunks_folder(scratch, name) / "piece=0/copy")

    listing = _create_string_df(spark, "file_name", names)
    if file_names is None:
        lines = _scan_lines(root, [root])
        listing = listing.union(
            _create_string_df(spark, "uri", lines.inputFiles()).select(
                parse_file_uri(col("uri"), root)[0]
            )
        )
    else:
        plain_paths = [
            root / name
            for name in csv_names
            if name not in hidden and name not in chunked
        ]
        lines = _scan_lines(
            root, [*plain_paths, *[get_chunks_folder(root, name) for name in chunked]]
        )
    return union_by_name(
        [
            lines,
            _scan_lines(scratch, [scratch] if hidden else []),
            listing.withColumn("line_text", lit("")),
        ]
    )


def write_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write a DataFrame of numbered lines as text files in `folder`, publishing each file atomically."""
    spark = lines.sparkSession
    root = StoragePath(spark, folder)
    staging_dir = ManagedDirectory(spark, f"{root}/_unpacking-{uuid4().hex}")
    chunked_lines = lines.withColumns(
        {
            "file": sha2("file_name", 256),
            "piece": floor(col("line_no") / lines_per_piece),
        }
    )
    try:
        (
            chunked_lines.repartition("file", "piece")
            .sortWithinPartitions("file", "piece", "line_no")
            .select("file", "piece", "line_text")
            .write.partitionBy("file", "piece")
            .option("maxRecordsPerFile", 0)
            .text(f"{staging_dir}/files")
        )
        for name, name_hash in (
            chunked_lines.select("file_name", "file").distinct().collect()
        ):
            _publish_file(staging_dir / f"files/file={name_hash}", root, name)
    finally:
        staging_dir.remove()


def _publish_file(staged_path: StoragePath, root: StoragePath, name: str) -> None:
    chunk_names = staged_path.names()
    if len(chunk_names) == 1 and _SAFE_NAME_PATTERN.fullmatch(name):
        chunk_dir = staged_path / chunk_names[0]
        (chunk_dir / chunk_dir.last_name()).move_to(root / name)
    else:
        staged_path.move_to(get_chunks_folder(root, name))
