"""Versioned Parquet warehouse tables with atomic commits.

Spark's overwrite mode clears a directory before writing, which loses the table if the job fails or reads from
the same directory. Instead, each load is written to a new subdirectory and then committed through a small version
file listing the table's subdirectories. Published data is never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnull, lit, trunc
from pyspark.sql.types import DateType, NullType, StringType, StructField, StructType

from wardledger.files import ManagedDirectory, StoragePath, write_parquet
from wardledger.functions.dates import is_in_dates, coerce_to_date
from wardledger.operators.joins import lookup
from wardledger.session import run_in_parallel, session_setting

log = logging.getLogger(__name__)

# Streaming appends and upserts compact small loads once the load count exceeds this threshold.
MAX_LOADS = 50

_LOAD_COLUMN = "_load"
_RELEASES_DIR = "_releases"
_VERSIONS_DIR = "_versions"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TableNotFoundError(FileNotFoundError):
    """Raised when a table has no committed version."""


class TableNotEmptyError(RuntimeError):
    """Raised when `load_if_empty` is called on a non-empty table."""


@dataclass(frozen=True)
class TableLayout:
    """Partitioning by day, month or year of `partition_by`, with each file sorted by `cluster_by`.

    At day grain, a date column is used directly as the partition column. Otherwise one is derived and named after
    the grain: `effective_date` yields `effective_day` or `effective_month`. Null dates get their own partition.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month", "year"):
            raise ValueError(f"unknown partition grain: {self.grain}")

    def partitioned(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Derive the partition column if needed, and return the DataFrame and its partition column names."""
        if self.partition_by is None:
            return df, []
        data_type = df.schema[self.partition_by].dataType
        if self.grain == "day" and isinstance(data_type, DateType):
            return df, [self.partition_by]
        day = coerce_to_date(self.partition_by, data_type)
        column = f"{self.partition_by.removesuffix('_date')}_{self.grain}"
        return df.withColumn(
            column, day if self.grain == "day" else trunc(day, self.grain)
        ), [column]

    def arrange(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Rebalance and sort `df` for writing, and return it with its partition column names.

        `NullType` columns are cast to string.
        """
        untyped = [
            field.name for field in df.schema if isinstance(field.dataType, NullType)
        ]
        output_df, columns = self.partitioned(
            df.withColumns({name: col(name).cast("string") for name in untyped})
        )
        if columns:
            # Rebalance so that small partitions produce one file and skewed partitions are split across tasks.
            output_df = output_df.hint("rebalance", *columns)
        sort_columns = [*columns, *self.cluster_by]
        return (
            output_df.sortWithinPartitions(*sort_columns) if sort_columns else output_df
        ), columns


@dataclass(frozen=True)
class TableVersion:
    """A manifest of a table's schema and loads. `loads` maps each load ID to its overwritten date partitions.

    If `keys` is set, rows in a load supersede all rows with the same key in earlier loads. If `release` is set,
    the version becomes visible only once the commit marker with that name exists alongside the tables.
    """

    schema: dict
    loads: dict[str, list[str | None]]
    partition_columns: list[str]
    batch_id: int | None = None
    keys: list[str] | None = None
    release: str | None = None


class Table:
    """A versioned Parquet table. Write errors propagate to the caller and leave the previous version readable."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.layout = layout
        self._folder = StoragePath(spark, path)
        self._versions = self._folder / _VERSIONS_DIR

    def __str__(self) -> str:
        return str(self._folder)

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later loads do not affect the result."""
        return self._read(self._required())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Overwrite the table with `df`, which may be derived from this table."""
        self._commit(dataclasses.replace(self.stage(df).version, batch_id=batch_id))
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Append rows with schema evolution. New columns are null in existing rows.

        Streaming callers pass `batch_id` to make the write idempotent when a batch is replayed after a restart.
        A replayed batch is still computed, since a stateful query needs it to rebuild its state.
        """
        self._add(df, batch_id, keys=None)
        return self if batch_id is None else self._merge_small_loads(MAX_LOADS)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        max_loads: int = MAX_LOADS,
    ) -> Table:
        """Write rows like `append`, superseding all existing rows with the same keys. Only `df` is written.

        This is merge-on-read: readers join the table to just the changed keys, so the base load is not shuffled
        as long as that set is small.
        """
        self._add(df, batch_id, list(keys))
        return self._merge_small_loads(max_loads)

    def _add(self, df: DataFrame, batch_id: int | None, keys: list[str] | None) -> None:
        staged = self.stage(df)
        current = self._keyed_by(keys)
        committed_batch_id = current.batch_id if current else None
        if (
            batch_id is not None
            and committed_batch_id is not None
            and batch_id <= committed_batch_id
        ):
            staged.discard()
        else:
            latest_batch_id = committed_batch_id if batch_id is None else batch_id
            merged = _merge_versions(
                current or staged.version, staged.version, latest_batch_id
            )
            self._commit(dataclasses.replace(merged, keys=keys))

    def _keyed_by(self, keys: list[str] | None) -> TableVersion | None:
        """Return the current version, compacting first if its upsert keys differ from `keys`."""
        current = self._current()
        return (
            self.compact()._current() if current and current.keys != keys else current
        )

    def load_if_empty(self, df: DataFrame) -> Table:
        """Load `df` if the table is missing or empty. Otherwise raise `TableNotEmptyError` without writing."""
        if self.exists() and not self.read().isEmpty():
            raise TableNotEmptyError(f"{self} already holds rows")
        return self.replace(df)

    def replace_days(self, df: DataFrame, days: Collection[date | None]) -> Table:
        """Overwrite only the given date partitions with matching rows of `df`. None selects the null partition."""
        if self.layout.partition_by is None or self.layout.grain != "day":
            raise ValueError(f"{self} is not partitioned by day")
        current = self._keyed_by(None) or self._required()
        partitioned_df, (partition_column,) = self.layout.partitioned(df)
        staged = self.stage(partitioned_df.where(is_in_dates(partition_column, days)))
        iso_dates = [day and day.isoformat() for day in days]
        loads = {
            load_id: list(dict.fromkeys([*replaced, *iso_dates]))
            for load_id, replaced in current.loads.items()
        }
        self._commit(
            _merge_versions(
                dataclasses.replace(current, loads=loads),
                staged.version,
                current.batch_id,
            )
        )
        return self

    def stage(self, df: DataFrame) -> StagedLoad:
        """Write rows without committing them, so they can be validated before publishing."""
        output_df, partition_columns = self.layout.arrange(df)
        load_id = uuid4().hex
        load_dir = ManagedDirectory(self.spark, self._load_path(load_id))
        # Opening one file per date partition is slow even for tiny partitions, so spread the write over all cores.
        with (
            session_setting(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "1b")
            if partition_columns
            else nullcontext()
        ):
            write_parquet(output_df, str(load_dir), partition_columns)
        return StagedLoad(
            self,
            TableVersion(
                output_df.schema.jsonValue(), {load_id: []}, partition_columns
            ),
            load_dir,
        )

    def compact(self) -> Table:
        """Rewrite the table as a single load, so small files from repeated appends do not slow down reads."""
        current = self._required()
        return self._merge_loads(current, 0) if len(current.loads) > 1 else self

    def _merge_small_loads(self, max_loads: int) -> Table:
        """Compact the most recent loads if the load count exceeds `max_loads`.

        Start at the first load that is no larger than all later loads combined, or else merge the last two.
        """
        current = self._required()
        if len(current.loads) <= max_loads:
            return self
        sizes = [
            StoragePath(self.spark, self._load_path(load_id)).size()
            for load_id in current.loads
        ]
        start_candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return self._merge_loads(current, next(start_candidates, len(sizes) - 2))

    def _merge_loads(self, current: TableVersion, start_index: int) -> Table:
        loads = list(current.loads.items())
        df = self._read(dataclasses.replace(current, loads=dict(loads[start_index:])))
        # Preserve the stored partitioning even if the table was opened without its layout.
        layout = TableLayout(
            next(iter(current.partition_columns), None), self.layout.cluster_by
        )
        merged = Table(self.spark, str(self), layout).stage(df).version
        self._commit(
            dataclasses.replace(current, loads=dict(loads[:start_index]) | merged.loads)
        )
        return self

    def count_loads(self) -> int:
        """Return the number of loads in the current version, or 0 if the table does not exist."""
        current = self._current()
        return len(current.loads) if current else 0

    def unused_folders(self) -> list[str]:
        """List superseded and failed load directories, for a retention job to delete once no reader needs them."""
        current = self._current()
        active_dirs = {
            f"{_LOAD_COLUMN}={load_id}"
            for load_id in (current.loads if current else ())
        }
        load_dirs = [
            name for name in self._folder.names() if name.startswith(f"{_LOAD_COLUMN}=")
        ]
        return [f"{self}/{name}" for name in load_dirs if name not in active_dirs]

    def _load_path(self, load_id: str) -> str:
        return f"{self}/{_LOAD_COLUMN}={load_id}"

    def _read(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_LOAD_COLUMN, StringType())])
        )
        # Cap listing parallelism, since by default Spark launches one task per partition directory.
        with session_setting(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            df = reader.option("basePath", str(self)).parquet(
                *map(self._load_path, version.loads)
            )
        for load_id, replaced in version.loads.items():
            if replaced:
                days = [day and date.fromisoformat(day) for day in replaced]
                df = df.where(
                    (col(_LOAD_COLUMN) != load_id)
                    | ~is_in_dates(version.partition_columns[0], days)
                )
        if version.keys and len(version.loads) > 1:
            df = _get_latest_by_key(df, list(version.loads), version.keys)
        return df.select(*schema.names)

    def _commit(self, version: TableVersion) -> None:
        temp_file = self._folder / f"_draft-{uuid4().hex}.json"
        temp_file.create_text(json.dumps(dataclasses.asdict(version)))
        version_number = (
            int((self._versions.last_name() or "0").removesuffix(".json")) + 1
        )
        temp_file.move_to(self._versions / f"{version_number:012d}.json")
        log.info("stored version %d of %s", version_number, self)

    def _current(self) -> TableVersion | None:
        name = self._versions.last_name()
        for version_number in range(
            int(name.removesuffix(".json")) if name else 0, 0, -1
        ):
            version = TableVersion(
                **json.loads(
                    (self._versions / f"{version_number:012d}.json").read_text()
                )
            )
            if version.release is None or self._release_file(version.release).exists():
                return version
        if any(not name.startswith("_") for name in self._folder.names()):
            raise ValueError(f"{self} holds files that were not written as a table")
        return None

    def _release_file(self, release_id: str) -> StoragePath:
        return StoragePath(
            self.spark, f"{str(self).rpartition('/')[0]}/{_RELEASES_DIR}/{release_id}"
        )

    def _required(self) -> TableVersion:
        current = self._current()
        if current is None:
            raise TableNotFoundError(str(self))
        return current


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been written but not yet committed to its table."""

    table: Table
    version: TableVersion
    folder: ManagedDirectory

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table._read(self.version)

    def discard(self) -> None:
        """Delete the staged files without publishing them."""
        self.folder.remove()


def publish_atomically(loads: Sequence[StagedLoad]) -> None:
    """Overwrite each table with its staged load in one atomic commit. The tables must share a parent directory."""
    release_id = uuid4().hex
    for load in loads:
        load.table._commit(dataclasses.replace(load.version, release=release_id))
    loads[0].table._release_file(release_id).create_text("")


def read_consistent_snapshot(tables: Sequence[Table]) -> list[DataFrame]:
    """Read a point-in-time snapshot across tables, even during a concurrent publish."""
    versions = [table._required() for table in tables]
    previous_versions = None
    while versions != previous_versions:
        versions, previous_versions = [table._required() for table in tables], versions
    return (
        run_in_parallel(
            tables[0].spark, *map(partial, [table._read for table in tables], versions)
        )
        if tables
        else []
    )


def _get_latest_by_key(
    df: DataFrame, load_ids: list[str], keys: Sequence[str]
) -> DataFrame:
    load_index = array_position(lit(load_ids), col(_LOAD_COLUMN))
    changed = (
        df.where(col(_LOAD_COLUMN) != load_ids[0])
        .groupBy(*keys)
        .agg(F.max(load_index).alias("_newest"))
    )
    return lookup(df, changed, keys, match_nulls=True).where(
        isnull("_newest") | (load_index == col("_newest"))
    )


def _merge_versions(
    current: TableVersion, incoming: TableVersion, batch_id: int | None
) -> TableVersion:
    if incoming.partition_columns != current.partition_columns:
        raise ValueError(
            f"the table is partitioned by {current.partition_columns}, not {incoming.partition_columns}"
        )
    fields = {field.name: field for field in StructType.fromJson(current.schema)}
    for field in StructType.fromJson(incoming.schema):
        stored_type = fields.setdefault(field.name, field).dataType.simpleString()
        if stored_type != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is stored as {stored_type}, not {field.dataType.simpleString()}"
            )
    schema = StructType(list(fields.values())).jsonValue()
    return TableVersion(
        schema, current.loads | incoming.loads, current.partition_columns, batch_id
    )
