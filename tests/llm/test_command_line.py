import pyarrow.parquet as pq
import pytest

from tests.support import get_sample_extract_path
from wardledger.llm.__main__ import JOBS, main


@pytest.mark.parametrize("job", JOBS)
def test_each_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert "--data" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_writes_shards_and_manifest_to_given_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardledger.cli.build_session", lambda master: spark)
    data_dir = get_sample_extract_path("sf0.001")
    shards_dir = tmp_path / "shards"
    manifest_dir = tmp_path / "listing"
    main(
        [
            "shuffled_shards",
            "--data",
            data_dir,
            "--location",
            str(shards_dir),
            "--output",
            str(manifest_dir),
        ]
    )
    input_ids, written_ids, manifest_ids = (
        sorted(pq.read_table(path)["doc_id"].to_pylist())
        for path in (f"{data_dir}/documents.parquet", shards_dir, manifest_dir)
    )
    assert written_ids == manifest_ids == input_ids
