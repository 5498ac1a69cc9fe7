"""Tests for scratch storage, session helpers and configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wardledger.config import load_sources_config
from wardledger.files import ManagedDirectory
from wardledger.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from wardledger.session import run_in_parallel, session_setting
from wardledger.sources.hospitals import (
    CsvHospital,
    DatabaseHospital,
    ParquetHospital,
    get_claim_file_markers,
)


def test_scratch_scope_uses_shared_directory_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "step")


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_nested_overrides_restore_setting_on_outermost_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    with session_setting(spark, key, "3"):
        with session_setting(spark, key, "3"):
            pass
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == original


def test_example_config_loads_and_omits_secrets_from_repr(monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("HOSPITAL_A_PASSWORD", "not-a-secret")
    sources = load_sources_config(Path(__file__).parents[1] / "examples/sources.toml")
    assert [type(hospital) for hospital in sources.hospitals] == [
        DatabaseHospital,
        ParquetHospital,
        CsvHospital,
    ]
    assert list(get_claim_file_markers(sources.hospitals).values()) == [
        "hospital_a",
        "hospital_b",
        "riverside",
    ]
    assert sources.hospitals[0].properties["password"] == "not-a-secret"
    assert "not-a-secret" not in repr(sources)
