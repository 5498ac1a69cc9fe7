"""Tests that streaming results are independent of how input is delivered and where a query crashes."""

import os
import time
from datetime import UTC, date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from wardledger import schemas, streaming
from wardledger.definitions import SqlDefinitions
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize
from wardledger.sources.tables import Table
from wardledger.streaming import claims, feeds, patients, transactions


@pytest.mark.parametrize(
    ("name", "crash_after"),
    [
        ("stream_claims_folder", "claim_records"),
        ("stream_claim_matching", "seen_claims"),
        ("stream_patient_history", "patient_update_log"),
        ("stream_fact_transactions", "fact_transaction_updates"),
        ("stream_transaction_state", "transaction_states"),
    ],
)
def test_mid_batch_crash_preserves_exactly_once_output(
    spark, rough_extract, monkeypatch, name, crash_after
):
    original_add = Table._add
    original_replay_files = feeds.replay_files
    crashed_batch_ids = []

    def append_and_crash_once(table, rows, batch_id, keys):
        original_add(table, rows, batch_id, keys)
        if str(table).endswith(crash_after) and batch_id == 1 and not crashed_batch_ids:
            crashed_batch_ids.append(batch_id)
            raise OSError("machine lost")

    def replay_with_restarts(
        folder, writers, start, deliveries=feeds.DEFAULT_NUM_DELIVERIES
    ):
        def start_with_retry(*folders):
            query = start(*folders)
            try:
                query.awaitTermination()
            except StreamingQueryException:
                return start(*folders)
            return query

        original_replay_files(folder, writers, start_with_retry, deliveries)

    monkeypatch.setattr(Table, "_add", append_and_crash_once)
    monkeypatch.setattr(feeds, "replay_files", replay_with_restarts)
    assert_matches_sql(
        getattr(streaming, name)(spark, rough_extract),
        SqlDefinitions().statement(name),
        rough_extract,
    )
    assert crashed_batch_ids


@pytest.mark.parametrize(
    "job", [streaming.stream_daily_revenue, streaming.stream_claims_folder]
)
def test_replay_is_idempotent(spark, rough_extract, tmp_path, job):
    location = str(tmp_path / "ward 7 é")
    first_result = collect_sorted_rows(job(spark, rough_extract, location))
    assert (
        first_result
        and collect_sorted_rows(job(spark, rough_extract, location)) == first_result
    )


def test_uses_rocksdb_state_store_on_cluster(
    spark, rough_extract, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardledger.streaming.sinks.is_local", lambda session: False)
    states_df = streaming.stream_transaction_state(spark, rough_extract, str(tmp_path))
    assert_matches_sql(
        states_df, SqlDefinitions().statement("stream_transaction_state"), rough_extract
    )
    assert (
        "RocksDB" in (tmp_path / "checkpoints/transaction_states/offsets/1").read_text()
    )


def test_late_updates_split_and_revert_versions_without_changing_surrogate_keys(
    spark, tmp_path
):
    def make_timestamp(day, hour=0):
        return datetime(2025, 1, day, hour, tzinfo=UTC)

    # Synthetic patient; only the address changes between updates.
    patient = {
        "source": "h",
        "patient_id": "P1",
        "unified_patient_id": "h_P1",
        "dob": date(1990, 1, 1),
    }
    initial_version = {
        **patient,
        "address": "old",
        "effective_date": make_timestamp(1),
        "is_current": True,
        "version": 1,
        "patient_sk": 7,
    }
    warehouse = Warehouse(spark)
    input_dir = str(tmp_path / "inbox")
    start_query = partial(
        patients.start_patient_history,
        starting_history=create_df(spark, schemas.PATIENT_HISTORY, [initial_version]),
    )

    def process_update(update_id, extracted_at, address):
        update = {
            **patient,
            "update_id": update_id,
            "extracted_at": extracted_at,
            "address": address,
        }
        create_df(spark, schemas.PATIENT_UPDATES, [update]).write.mode(
            "append"
        ).parquet(input_dir)
        start_query(
            feeds.read_parquet_stream(spark, input_dir, schemas.PATIENT_UPDATES),
            warehouse=warehouse,
        ).awaitTermination()
        history_df = patients.get_live_patient_history(warehouse).read()
        return collect_sorted_rows(
            history_df, "version", "patient_sk", "address", "is_current"
        )

    assert process_update(1, make_timestamp(9), "new") == [
        (1, 7, "old", False),
        (2, 8, "new", True),
    ]
    assert process_update(2, make_timestamp(5), "between") == [
        (1, 7, "old", False),
        (2, 9, "between", False),
        (3, 8, "new", True),
    ]
    assert process_update(3, make_timestamp(5, 23), "OLD") == [
        (1, 7, "old", False),
        (2, 8, "new", True),
    ]


def test_backdated_and_hidden_files_are_ingested_once(spark, tmp_path):
    warehouse = Warehouse(spark)
    one_year_ago = time.time() - 365 * 86_400
    claims_dir = tmp_path / "claims"
    transactions_dir = tmp_path / "charges"
    claims_dir.mkdir()
    transactions_dir.mkdir()

    def write_input_files(name):
        (claims_dir / f"{name}.csv").write_text(f"PatientID\n{name}\n")
        pq.write_table(
            pa.table({"dept_id": [name]}), transactions_dir / f"{name}.parquet"
        )

    def process_available_files():
        claims.start_claims_intake(str(claims_dir), warehouse).awaitTermination()
        stream_df = feeds.read_parquet_stream(
            spark, str(transactions_dir), schemas.LANDED_TRANSACTIONS
        )
        transactions.start_daily_revenue(stream_df, warehouse).awaitTermination()

    write_input_files("fresh")
    process_available_files()
    write_input_files("old")
    for path in tmp_path.glob("*/old.*"):
        os.utime(path, (one_year_ago, one_year_ago))
    (claims_dir / "_x.csv").write_text("PatientID\n_x\n")
    process_available_files()
    (claims_dir / ".x.csv").write_text("PatientID\n.x\n")
    process_available_files()
    assert collect_sorted_rows(
        warehouse.table("claim_records").read(), "patient_id"
    ) == [(".x",), ("_x",), ("fresh",), ("old",)]
    revenue_df = transactions.daily_revenue(warehouse).read()
    assert collect_sorted_rows(revenue_df, "dept_id", "n_transactions") == [
        ("fresh", 1),
        ("old", 1),
    ]


def test_compacting_sink_table_preserves_totals(spark, rough_extract, tmp_path):
    before = collect_sorted_rows(
        streaming.stream_daily_revenue(spark, rough_extract, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).table("daily_revenue").compact().read()
        )
        == before
    )


def test_hot_patient_key_is_distributed_across_micro_batch_tasks(
    spark, tmp_path, like_a_cluster
):
    skewed_patient_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    updates_df = spark.range(30_000).withColumns(
        {"update_id": col("id"), "source": lit("h"), "patient_id": skewed_patient_id}
    )
    updates_df.write.parquet(str(tmp_path / "inbox"))
    patient_keys_df = create_df(
        spark, "patient_key string, patient_sk long", [("h_0", 1)]
    )
    descriptions_df = create_df(
        spark, "procedure_code string, procedure_description string", [("1", "Scan")]
    )
    warehouse = Warehouse(spark)
    stream_df = feeds.read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.TRANSACTION_UPDATES
    )
    file_row_counts = []

    def materialize_and_record_counts(df):
        materialized_df = materialize(df)
        file_row_counts.append(
            [
                count
                for _, count in materialized_df.groupBy("_metadata.file_path")
                .count()
                .collect()
            ]
        )
        return materialized_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(transactions, "materialize", materialize_and_record_counts)
        transactions.start_transaction_routing(
            stream_df, patient_keys_df, descriptions_df, warehouse
        ).awaitTermination()
    assert sum(file_row_counts[-1]) == 30_000 and max(file_row_counts[-1]) < 3_000
