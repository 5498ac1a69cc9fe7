from contextlib import ExitStack

import pytest

from tests.rough_extract import generate_dirty_tables
from tests.support import write_extract
from wardledger.operators.ordering import ROWS_PER_SLICE_SETTING
from wardledger.session import build_session, session_setting


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to catch time zone dependencies. Limit the JIT to C1, which is faster for short jobs.
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def rough_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture
def small_slices(spark):
    """Lower the slice size so a few hundred rows exercise the code paths for very large groups."""
    with session_setting(spark, ROWS_PER_SLICE_SETTING, "10"):
        yield


@pytest.fixture
def like_a_cluster(spark):
    """Override Spark settings so small tables get the same query plans as very large ones."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        ROWS_PER_SLICE_SETTING: "500",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield
