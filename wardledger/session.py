"""Spark session setup and helpers for sharing a session between jobs."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings affect performance and resilience, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file it writes; vfork reduces that overhead.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}

_overrides_lock = Lock()
_overrides: dict[tuple[int, str], tuple[str | None, int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Under spark-submit, leave `master` unset."""
    builder = SparkSession.builder.appName("wardledger")
    if master:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=_LOCAL_LINUX_SETTINGS)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting. With concurrent overrides, the last thread to exit restores it."""
    override_key = (id(spark), key)
    with _overrides_lock:
        original_value, ref_count = _overrides.get(override_key) or (
            spark.conf.get(key, None),
            0,
        )
        _overrides[override_key] = (original_value, ref_count + 1)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _overrides.pop(override_key)
            if ref_count > 1:
                _overrides[override_key] = (original_value, ref_count - 1)
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before raising the first failure, so none is left running.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
