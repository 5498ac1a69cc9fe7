"""Maintain the SCD Type 2 patient history from a stream of patient updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.operators.history import (
    PATIENT_DIMENSION,
    append_versions,
    get_max_surrogate_key,
    prepare_history,
)
from wardledger.operators.joins import lookup
from wardledger.operators.ordering import add_row_numbers
from wardledger.plans.history.updates import (
    get_latest_daily_updates,
    build_versions_from_updates,
)
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize, materialize_with_metrics
from wardledger.session import run_in_parallel
from wardledger.sources.keyed_tables import KeyedTable
from wardledger.sources.tables import TableLayout
from wardledger.streaming.sinks import start_foreach_batch

UPDATE_LOG = "patient_update_log"
INITIAL_HISTORY = "starting_patient_history"
KEY_RESERVATIONS = "patient_key_reservations"
# A batch with more patients than this touches nearly the whole table, so predicate pushdown would skip nothing.
_MAX_PUSHDOWN_KEYS = 2_000
_PATIENT_LAYOUT = TableLayout(cluster_by=("key_hash",))


def get_live_patient_history(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `start_patient_history`."""
    return KeyedTable(warehouse.table("live_patient_history"), ["patient_key"])


def _with_key_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("key_hash", xxhash64("patient_key"))


def _build_key_hash_filter(patient_keys: DataFrame) -> Column:
    """Build a `key_hash` predicate for the given patients that enables data skipping in sorted Parquet files."""
    key_rows = _with_key_hash(patient_keys).limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    if not key_rows or len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return lit(bool(key_rows))
    return expr(f"key_hash IN ({', '.join(f'{row.key_hash}L' for row in key_rows)})")


def start_patient_history(
    updates: DataFrame,
    starting_history: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_patient_history` as if each day's latest updates had been merged in date order.

    A late-arriving row can split, replace or remove existing versions. Updates are therefore logged, and each
    batch rebuilds the affected patients' versions from the immutable initial history and their logged daily
    updates. Each (patient, date) pair is assigned a stable surrogate key when it is first logged.
    """
    history = get_live_patient_history(warehouse)
    reservations = warehouse.table(KEY_RESERVATIONS)
    initial_table, update_log = (
        warehouse.table(name, _PATIENT_LAYOUT) for name in (INITIAL_HISTORY, UPDATE_LOG)
    )
    if not initial_table.exists():
        initial_table.replace(
            _with_key_hash(
                PATIENT_DIMENSION.keyed(prepare_history(starting_history))
            ).repartitionByRange("key_hash")
        )
    initial_history = initial_table.read()
    max_initial_key = get_max_surrogate_key(initial_history, "patient_sk")

    def upsert_history(versions: DataFrame, batch_id: int | None = None) -> None:
        history.put(
            PATIENT_DIMENSION.keyed(versions.select(*schemas.PATIENT_HISTORY.names)),
            batch_id,
        )

    def reserve_keys(n_keys: int, batch_id: int) -> int:
        """Reserve a surrogate key range and return the key preceding it. A retried batch gets the same result."""
        key_offset = max_initial_key
        if reservations.exists():
            key_offset = max(
                key_offset,
                get_max_surrogate_key(
                    reservations.read().where(col("batch_id") < batch_id), "last_key"
                ),
            )
        reservation = warehouse.spark.range(
            batch_id, batch_id + 1, numPartitions=1
        ).toDF("batch_id")
        reservations.append(
            reservation.withColumn("last_key", lit(key_offset + n_keys).cast("long")),
            batch_id,
        )
        return key_offset

    def append_to_update_log(
        daily_updates: DataFrame, n_updates: int, batch_id: int
    ) -> DataFrame:
        keyed_updates = add_row_numbers(
            daily_updates,
            ["effective_date", "patient_key"],
            "patient_sk",
            reserve_keys(n_updates, batch_id),
        )
        return update_log.append(_with_key_hash(keyed_updates), batch_id).read()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates, metrics = materialize_with_metrics(
            get_latest_daily_updates(batch), n_days=count("*")
        )
        patient_keys = new_updates.select("patient_key").distinct()
        key_hash_filter = _build_key_hash_filter(patient_keys)

        def filter_to_batch_patients(df: DataFrame) -> DataFrame:
            return lookup(
                df.where(key_hash_filter).drop("key_hash"),
                patient_keys,
                ["patient_key"],
                "left_semi",
            )

        logged_updates, initial_versions = run_in_parallel(
            warehouse.spark,
            lambda: append_to_update_log(new_updates, metrics.n_days, batch_id),
            lambda: materialize(filter_to_batch_patients(initial_history)),
        )
        daily_updates = get_latest_daily_updates(
            filter_to_batch_patients(logged_updates), patient_sk=F.min("patient_sk")
        )
        upsert_history(
            append_versions(
                initial_versions,
                materialize(
                    build_versions_from_updates(initial_versions, daily_updates)
                ),
            ),
            batch_id,
        )

    if not history.exists():
        upsert_history(initial_history)
    return start_foreach_batch(
        updates, warehouse.checkpoint("live_patient_history"), process_batch, every
    )
