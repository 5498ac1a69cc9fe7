"""Scratch space on shared cluster storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from wardledger.files import ManagedDirectory, write_parquet
from wardledger.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders_lock = Lock()
_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardledger-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        shared_folder = _get_shared_folder(spark).rstrip("/")
        if shared_folder not in _run_folders:
            folder = ManagedDirectory(
                spark, f"{shared_folder}/wardledger-{uuid4().hex}"
            )
            folder.remove_on_exit()
            _run_folders[shared_folder] = str(folder)
        return _run_folders[shared_folder]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, removed when the enclosing scope or the application exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex}"


def new_app_scoped_path(spark: SparkSession, suffix: str) -> str:
    """Return a unique path ending in `suffix`, retained until the application exits even if created in a scope."""
    return f"{_get_run_folder(spark)}/{uuid4().hex}-{suffix}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames that read it must not be used outside the block."""
    folder = ManagedDirectory(spark, new_scratch_path(spark, "scope"))
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but downstream steps also get column pruning and accurate
    size statistics, which Spark uses to decide whether to broadcast the result.
    """
    path = new_scratch_path(df.sparkSession, "step")
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize `df` and return it with global aggregates of the written data."""
    # An `Observation` would save a job, but in Spark 4.1 it leaves the session unable to serialize MLlib models.
    materialized_df = materialize(df)
    return materialized_df, compute_metrics(materialized_df, **aggregates)


def compute_metrics(df: DataFrame, **aggregates: Column) -> Row:
    """Compute global aggregates of `df` and return them as a single row."""
    return df.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    ).collect()[0]
