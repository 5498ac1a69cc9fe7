"""Tests for the CLI commands, run with the shared test SparkSession."""

from datetime import date

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows
from wardledger.catalog import JOBS
from wardledger.cli import main
from wardledger.definitions import SqlDefinitions
from wardledger.plans.warehouse.load import get_extract_sources
from wardledger.plans.warehouse.model import Warehouse
from wardledger.streaming.claims import CLAIM_FILE_LOG
from wardledger.streaming.transactions import daily_revenue


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("wardledger.cli.build_session", lambda master: spark)


@pytest.fixture(scope="module")
def sources_file(spark, rough_extract, tmp_path_factory):
    sources = get_extract_sources(spark, rough_extract)
    lines = [
        f"claims_folder = '{sources.claims_folder}'",
        f"procedure_file = '{sources.procedure_file}'",
    ]
    for hospital in sources.hospitals:
        lines += [
            f"[hospitals.{hospital.name}]",
            f"patients_path = '{hospital.patients_path}'",
            f"transactions_path = '{hospital.transactions_path}'",
            *[
                f"patient_columns.{name} = '{source_name}'"
                for name, source_name in hospital.patient_columns.items()
            ],
        ]
    path = tmp_path_factory.mktemp("settings") / "sources.toml"
    path.write_text("\n".join(lines))
    return str(path)


def test_help_shows_docstring_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_run_parses_typed_job_options(spark, rough_extract, tmp_path):
    output_path = str(tmp_path / "out")
    date_args = ["--first-day", "2024-02-01", "--last-day", "2024-02-29"]
    main(
        [
            "run",
            "extract_transactions_range",
            "--data",
            rough_extract,
            "--output",
            output_path,
            *date_args,
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(output_path), "service_date")
    ) == {(date(2024, 2, 1),)}


def test_query_runs_sql_against_loaded_warehouse(spark, sources_file, tmp_path):
    location_args = ["--location", str(tmp_path / "warehouse")]
    output_path = str(tmp_path / "out")
    main(["load", "--sources", sources_file, "--as-of", "2025-01-01", *location_args])
    query = "SELECT source, count(*) AS n FROM fact_transactions JOIN dim_providers USING (provider_sk) GROUP BY 1"
    main(["query", query, "--output", output_path, *location_args])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("hospital_a", 360),
        ("hospital_b", 361),
    ]


def test_watch_processes_landed_transactions_incrementally(
    spark, rough_extract, sources_file, tmp_path
):
    input_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    main(["land", "--sources", sources_file, "--folder", str(tmp_path / "landed")])
    input_dir.mkdir()
    for hospital in ("hospital_a", "hospital_b"):
        (tmp_path / "landed" / hospital / "transactions").rename(input_dir / hospital)
        main(
            [
                "watch",
                "daily_revenue",
                "--folder",
                str(input_dir),
                "--location",
                warehouse.location,
            ]
        )
    expected_sql = SqlDefinitions().statement("stream_daily_revenue")
    assert_matches_sql(daily_revenue(warehouse).read(), expected_sql, rough_extract)


def test_watch_claims_logs_validation_result_for_every_file(
    spark, rough_extract, sources_file, tmp_path
):
    main(["watch-claims", "--sources", sources_file, "--location", str(tmp_path)])
    file_log_df = Warehouse(spark, str(tmp_path)).table(CLAIM_FILE_LOG).read()
    assert_matches_sql(
        file_log_df, SqlDefinitions().statement("claims_file_report"), rough_extract
    )
