"""Helpers for running NumPy code inside Spark tasks in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.files import StoragePath
from wardledger.llm.arrays import iter_batch_slices
from wardledger.scratch import new_app_scoped_path

# Intermediate arrays are tens of times larger than the input text, so Arrow batches are split into slices of this size.
UDF_BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def stage_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to shared storage and return its path. Executors that are added later can still fetch it."""
    path = StoragePath(spark, new_app_scoped_path(spark, name))
    path.create_bytes(content)
    return str(path)


@cache
def _distribute_library(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    context.addPyFile(
        stage_shared_file(
            SparkSession.active(), f"{package_dir.name}.zip", archive.getvalue()
        )
    )


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors, so it only needs to be installed on the driver.

    Also caps the Arrow batch size unless the session already sets it. Spark's default suits narrow rows; with
    documents, the copies of a single batch would use hundreds of megabytes per task.
    """
    _distribute_library(spark.sparkContext)
    if not spark.conf.get(_ARROW_BATCH_BYTES_KEY, None):
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * UDF_BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_batched_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on batches of about `UDF_BATCH_BYTES` of texts or lists.

    Individual values are never split, and only the input column is transferred out of the JVM.
    """
    prepare_workers(spark)

    def apply_in_batches(column: pa.Array) -> pa.Array:
        _release_memory()
        length_func = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        row_sizes = pc.fill_null(length_func(column), 0).to_numpy() + _BYTES_PER_ROW
        return pa.concat_arrays(
            [
                func(column[batch_slice])
                for batch_slice in iter_batch_slices(row_sizes, UDF_BATCH_BYTES)
            ]
        )

    # The UDF is deterministic; marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()


def apply_per_group(
    dfs: Sequence[DataFrame],
    key: str,
    func: Callable[..., pa.Table],
    output_schema: str | StructType,
) -> DataFrame:
    """Group by `key` and call `func(key, table)` per group, or `func(key, left, right)` to cogroup two DataFrames.

    Each group is loaded into memory, so the caller must choose a key that bounds the group size.
    """
    prepare_workers(dfs[0].sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _release_memory()
        return func(keys[0].as_py(), table).cast(arrow_schema)

    def apply_to_cogroup(
        keys: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        _release_memory()
        return func(keys[0].as_py(), left, right).cast(arrow_schema)

    first, *others = [df.groupBy(key) for df in dfs]
    return (
        first.cogroup(*others).applyInArrow(apply_to_cogroup, schema)
        if others
        else first.applyInArrow(apply_to_group, schema)
    )
