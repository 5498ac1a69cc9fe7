"""File stream sources, and helpers that replay stored data through them to backfill streaming tables."""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from wardledger.files import StoragePath, write_parquet
from wardledger.operators.conform import nans_to_null
from wardledger.plans.warehouse.model import Warehouse
from wardledger.session import run_in_parallel

DEFAULT_NUM_DELIVERIES = 2
MAX_BATCH_BYTES = 16 * 2**30
# By default Spark ignores files over a week older than the newest one, which can skip moved or synced files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500000d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a folder in size-limited micro-batches, converting NaN to null."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return nans_to_null(reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(folder))


def get_replay_folder(warehouse: Warehouse, name: str) -> StoragePath:
    """Return the folder for a replay's files, which stay in the warehouse because the checkpoint references them."""
    return StoragePath(warehouse.spark, f"{warehouse.location}/replays/{name}")


def replay_files(
    folder: StoragePath,
    writers: Sequence[Callable[[str], None]],
    start: Callable[..., StreamingQuery],
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Split each writer's files into several deliveries and run the streaming query after each one.

    `start` receives one watched folder per writer. The query terminates after each delivery and is restarted
    for the next, so only its checkpoint and tables persist between runs. If `folder` contains files from
    an earlier replay, only the files that are still pending are delivered.
    """
    feeds = [folder / str(index) for index in range(len(writers))]
    pending_files = run_in_parallel(
        folder.spark,
        *[
            partial(_stage_feed_files, feed, write)
            for feed, write in zip(feeds, writers)
        ],
    )
    for delivery in range(deliveries):
        for feed, file_names in zip(feeds, pending_files):
            for name in file_names[delivery::deliveries]:
                (feed / f"outbox/{name}").move_to(feed / f"inbox/{name}")
        start(*[f"{feed}/inbox" for feed in feeds]).awaitTermination()


def _stage_feed_files(feed: StoragePath, write: Callable[[str], None]) -> list[str]:
    """Stage a feed's files atomically and idempotently, and return the names of those pending delivery."""
    outbox = feed / "outbox"
    temp_dir = feed / f"draft-{uuid4().hex}"
    (feed / "inbox").make_folder()
    if not outbox.exists():
        write(str(temp_dir))
        temp_dir.move_to(outbox)
    return [name for name in outbox.names() if name != "_SUCCESS"]


def replay_tables(
    folder: StoragePath,
    tables: Sequence[DataFrame],
    start: Callable[..., StreamingQuery],
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows of the given tables, passing one stream per table to `start`.

    Rows are randomly assigned to deliveries, so they arrive out of order and duplicates can span batches.
    """

    def write_random_splits(seed: int, df: DataFrame, path: str) -> None:
        write_parquet(
            df.withColumn("delivery", floor(rand(seed) * deliveries)),
            path,
            ["delivery"],
        )
        # An empty file still triggers a batch, which ensures the query creates its output tables.
        if not StoragePath(folder.spark, f"{path}/delivery=0").exists():
            write_parquet(df.limit(0), f"{path}/delivery=0")

    def start_query(*inboxes: str) -> StreamingQuery:
        return start(
            *[
                read_parquet_stream(folder.spark, inbox, df.schema)
                for inbox, df in zip(inboxes, tables)
            ]
        )

    replay_files(
        folder,
        [partial(write_random_splits, seed, df) for seed, df in enumerate(tables)],
        start_query,
        deliveries,
    )
