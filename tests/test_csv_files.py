"""Tests that splitting large CSV files across tasks gives the same rows as whole-file reads. All data is synthetic."""

import csv
import random

import pytest

from tests.support import collect_sorted_rows
from wardledger.session import session_setting
from wardledger.sources.csv_files import read_csv, read_large_csv


def test_split_read_preserves_records_across_partition_boundaries(
    spark, tmp_path, small_slices
):
    rng = random.Random(1)
    fragments = ["a", "é ", ",", '"', "\n", "\n\n", "\\", "ID,Note.1"]
    notes = [
        (f"{i:03}", "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for i in range(120)
    ]
    with (tmp_path / "1.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("ID", "Note.1"), *notes])
    (tmp_path / "2.csv").write_bytes(
        b'\xef\xbb\xbf"id",Note.1\r\nnull,\r\n\r\nempty,""\r\nshort\r\nID,Note.1\r\n'
    )
    expected = {
        *notes,
        ("null", None),
        ("empty", ""),
        ("short", None),
        ("ID", "Note.1"),
    }

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        split_df = read_large_csv(spark, str(tmp_path), largest_whole_file=1_000)
    for df in (split_df, read_csv(spark, str(tmp_path))):
        rows = collect_sorted_rows(df.toDF("id", "note"))
        assert [name.lower() for name in df.columns] == ["id", "note.1"]
        assert (set(rows), len(rows)) == (expected, len(expected))


def test_embedded_carriage_returns_match_in_split_and_whole_file_reads(
    spark, tmp_path, small_slices
):
    notes = [
        "a\r\nb",
        "a\nb",
        "a\rb",
        "a\r\r\nb\r",
        "\r\n\r\n",
        '"\r\n",\r\n',
        "plain",
    ] * 4
    for name, line_ending in (("lf", "\n"), ("crlf", "\r\n")):
        quoted = ['"' + note.replace('"', '""') + '"' for note in notes]
        lines = [
            "First,ID,Last",
            *[f"{note},{name}{i},{note}" for i, note in enumerate(quoted)],
            f"x,{name},y\r\n",
        ]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        split_rows = collect_sorted_rows(
            read_large_csv(spark, str(tmp_path), largest_whole_file=1)
        )
    assert split_rows == collect_sorted_rows(read_csv(spark, str(tmp_path)))
    assert len(split_rows) == 2 * (len(notes) + 1)
    assert {(note, f"lf{i}", note) for i, note in enumerate(notes)} <= set(split_rows)


def test_split_read_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("ID,Note\n1,a\n")
    (tmp_path / "2.csv").write_text("Note,ID\nb,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_large_csv(spark, str(tmp_path), largest_whole_file=1)
