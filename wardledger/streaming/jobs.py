"""Jobs that replay an extract folder through a streaming query, restarting it between deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.identity import patient_key
from wardledger.operators import star
from wardledger.operators.dedup import keep_last
from wardledger.operators.history import get_max_surrogate_key, prepare_history
from wardledger.operators.joins import union_by_name
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize
from wardledger.session import run_in_parallel
from wardledger.sources.extracts import (
    get_hospital_sources,
    read_extract,
    read_patients,
)
from wardledger.sources.text_folders import write_files
from wardledger.streaming import claims, feeds, patients, transactions


def stream_claims_folder(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest claim files as they arrive in a watched folder and return a per-file load summary."""
    warehouse = Warehouse(spark, location)
    write_claim_files = partial(
        write_files, read_extract(spark, data_dir, "claim_lines")
    )
    start = partial(claims.start_claims_intake, warehouse=warehouse)
    feeds.replay_files(
        feeds.get_replay_folder(warehouse, "claim_files"), [write_claim_files], start
    )
    return claims.summarize_loaded_files(
        warehouse.table(claims.CLAIM_RECORDS).read(), read_patients(spark, data_dir)
    )


def stream_claim_matching(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Match the claim and encounter streams and return the claims filed within 30 days."""
    warehouse = Warehouse(spark, location)
    claim_reports = read_extract(spark, data_dir, "claims").select(
        "file_name", "encounter_id", "claim_id", "claim_date"
    )
    encounters = read_extract(spark, data_dir, "encounters").select(
        "source", "encounter_id", "encounter_date"
    )
    start = partial(claims.start_claim_matching, warehouse=warehouse)
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "claim_matches"),
        [claim_reports, encounters],
        start,
    )
    return warehouse.table(claims.CLAIM_MATCHES).read()


def stream_patient_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream patient updates into the history table and return each updated patient's current version."""
    warehouse = Warehouse(spark, location)
    updates, initial_history = (
        read_extract(spark, data_dir, table)
        for table in ("patient_updates", "patient_history")
    )
    start = partial(
        patients.start_patient_history,
        starting_history=initial_history,
        warehouse=warehouse,
    )
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "patient_history"), [updates], start
    )

    output_columns = (
        "version",
        "effective_date",
        "last_name",
        "phone_number",
        "address",
    )
    versions = (
        patients.get_live_patient_history(warehouse)
        .read()
        .select("patient_key", "is_current", "patient_sk", *output_columns)
    )
    current_versions = keep_last(
        versions,
        ["patient_key"],
        ["is_current", "version", "patient_sk"],
        n_added=count_if(
            col("patient_sk") > get_max_surrogate_key(initial_history, "patient_sk")
        ),
        n_current=count_if("is_current"),
    )
    updated_patients = current_versions.join(
        updates.select(patient_key()).distinct(), "patient_key", "left_semi"
    )
    return updated_patients.select(
        "patient_key", "n_added", "n_current", *output_columns
    )


def stream_transaction_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream transaction updates and return each transaction's latest state and payment status."""
    warehouse = Warehouse(spark, location)
    updates = read_extract(spark, data_dir, "transaction_updates")
    start = partial(transactions.start_transaction_states, warehouse=warehouse)
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "transaction_states"), [updates], start
    )
    return transactions.transaction_states(warehouse).read()


def stream_fact_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream transaction updates into the fact and quarantine tables and return their union."""
    warehouse = Warehouse(spark, location)
    history = prepare_history(read_extract(spark, data_dir, "patient_history"))
    patient_keys, descriptions = run_in_parallel(
        spark,
        lambda: materialize(star.current_patient_keys(history)),
        lambda: materialize(
            star.get_procedure_descriptions(
                read_extract(spark, data_dir, "procedure_lookup")
            )
        ),
    )
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "transaction_routing"),
        [read_extract(spark, data_dir, "transaction_updates")],
        lambda updates: transactions.start_transaction_routing(
            updates, patient_keys, descriptions, warehouse
        ),
    )
    routed = union_by_name(
        warehouse.table(table).read() for table in transactions.ROUTES.values()
    )
    lookup_columns = ("patient_sk", "procedure_description")
    return routed.select(
        "update_id",
        "source",
        "transaction_id",
        *lookup_columns,
        "service_date",
        "amount",
        "route"
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream both hospitals' charges and return the billing totals per department and service date."""
    warehouse = Warehouse(spark, location)
    hospitals = get_hospital_sources(data_dir)

    def start(*streams: DataFrame) -> StreamingQuery:
        tagged_streams = [
            stream.withColumn("source", lit(hospital.name))
            for hospital, stream in zip(hospitals, streams)
        ]
        return transactions.start_daily_revenue(
            union_by_name(tagged_streams), warehouse
        )

    required_columns = (
        "dept_id",
        "service_date",
        "insert_date",
        "amount",
        "paid_amount",
    )
    charges = [
        hospital.transactions(spark).select(*required_columns) for hospital in hospitals
    ]
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "daily_revenue"), charges, start
    )
    return transactions.daily_revenue(warehouse).read()


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream transaction updates and return rule violation and denial metrics per sliding window."""
    warehouse = Warehouse(spark, location)
    updates = read_extract(spark, data_dir, "transaction_updates")
    start = partial(transactions.start_rule_monitor, warehouse=warehouse)
    feeds.replay_tables(
        feeds.get_replay_folder(warehouse, "rule_monitor"), [updates], start
    )
    return transactions.rule_monitor(warehouse).read()
