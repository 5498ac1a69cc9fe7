"""Tests for reading claims folders, hospital exports and the procedure code file. All test data is synthetic."""

import csv
import random
from datetime import date

import pytest

from tests.rough_extract import CLAIM_FILES
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_extract,
)
from wardledger import schemas
from wardledger.definitions import SqlDefinitions
from wardledger.plans.intake import claims_heading_drift
from wardledger.plans.warehouse import fact_claims
from wardledger.session import session_setting
from wardledger.sources.claim_files import (
    ClaimFiles,
    NoClaimFilesError,
    map_headers_to_columns,
    validate_claim_files,
    open_claims_folder,
)
from wardledger.sources.csv_lines import merge_multiline_records
from wardledger.sources.hospitals import CsvHospital
from wardledger.sources.procedure_codes import read_procedure_file, write_procedure_file
from wardledger.sources.text_folders import write_files


def test_claims_folder_validates_each_file(spark, tmp_path, caplog):
    files = {
        "hospital_a 1+1%.csv": b'\xef\xbb\xbf"PatientID",Ward No\r\n007,5" nail\r\n',
        "hospital_b.csv": b'ClaimID,PatientID,source\nC1,"P"1,fax',
        "empty.csv": b"",
        "binary.csv": bytes(range(128, 256)),
        "notes.csv": b"ClaimID\nC1\n",
        "broken.csv.gz": b"not gzip",
        "old/hospital_a.csv": b"PatientID\nP1\n",
    }
    (tmp_path / "old").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    claim_files = open_claims_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        claim_files.report(), "file_name", "status", "n_records"
    ) == [
        ("binary.csv", "no_patient_id", 0),
        ("broken.csv.gz", "ignored", 0),
        ("empty.csv", "unreadable", 0),
        ("hospital_a 1+1%.csv", "accepted", 1),
        ("hospital_b.csv", "accepted", 1),
        ("notes.csv", "no_patient_id", 0),
        ("old/hospital_a.csv", "ignored", 0),
    ]
    assert collect_sorted_rows(
        claim_files.records(), "source", "claim_id", "patient_id", "ward_no", "source_2"
    ) == [
        ("hospital_a", None, "007", '5" nail', None),
        ("hospital_b", "C1", "P1", None, "fax"),
    ]
    assert "notes.csv skipped: no_patient_id" in caplog.text


def test_claims_folder_without_valid_files_raises(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("ClaimID\nC1\n")
    with pytest.raises(NoClaimFilesError):
        open_claims_folder(spark, str(tmp_path))


def test_csv_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(4)
    records = [
        (f"P{n:04}", "".join(rng.choices('a,"\\ é', k=rng.randrange(12))) or None)
        for n in range(1500)
    ]
    records.append(("P9999", '", ' * 20_000))
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("PatientID", "Remark"), *records])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        assert (
            collect_sorted_rows(
                open_claims_folder(spark, str(tmp_path)).records(),
                "patient_id",
                "remark",
            )
            == records
        )


def test_multiline_records_are_parsed_unless_disabled(spark, tmp_path, small_slices):
    rng = random.Random(7)
    records = [
        (f"P{n:03}", "".join(rng.choices('a,"\n\n\ré', k=rng.randrange(8))) or None)
        for n in range(200)
    ]
    with open(tmp_path / "remarks.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("PatientID", "Remark"), *records])
    (tmp_path / "cut_off.csv").write_text('PatientID,Remark\nP1,"never\nclosed\nP2,x\n')

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        claim_files = open_claims_folder(spark, str(tmp_path))
    assert collect_sorted_rows(claim_files.records(), "patient_id", "remark") == records
    assert collect_sorted_rows(claim_files.report(), "status", "n_records") == [
        ("accepted", 200),
        ("unreadable", 0),
    ]
    without_multiline = ClaimFiles.in_folder(spark, str(tmp_path), multiline=False)
    assert (
        collect_sorted_rows(without_multiline.report(), "status")
        == [("unreadable",)] * 2
    )


def test_multiline_merge_handles_long_records_and_leaves_unclosed_quotes_unmerged(
    spark,
):
    records = [
        '5" nail,x',
        '"one\n' + "more\n" * 12_000 + 'end",6" nail',
        '"a\n",b,"\n"""',
        '"never',
        'cl""osed',
    ]
    lines = [
        ("a.csv", n, text) for n, text in enumerate("\n".join(records).split("\n"))
    ]
    merged_df = merge_multiline_records(create_df(spark, schemas.CLAIM_LINES, lines))
    assert [text for _, _, text in collect_sorted_rows(merged_df)] == records


@pytest.mark.parametrize("by_name", [False, True])
def test_reads_hidden_files_and_preserves_embedded_carriage_returns(
    spark, tmp_path, by_name
):
    files = {
        "_x.csv": ["PatientID,Remark", 'P1,"a\rb"'],
        ".x.csv": ["PatientID,Remark\r", "P2,a\rb\r"],
        "x [1].csv": ["PatientID", "P3"],
        "_SUCCESS": [""],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    claim_files = ClaimFiles.in_folder(
        spark, str(tmp_path), only=list(files) if by_name else None
    )
    assert collect_sorted_rows(claim_files.records(), "patient_id", "remark") == [
        ("P1", "a\rb"),
        ("P2", "a\rb"),
        ("P3", None),
    ]
    lines = create_df(
        spark,
        schemas.CLAIM_LINES,
        [(name, *line) for name in files for line in enumerate(files[name])],
    )
    assert collect_sorted_rows(claim_files.report()) == collect_sorted_rows(
        validate_claim_files(lines), *claim_files.report().columns
    )


@pytest.mark.parametrize("lines_per_piece", [7, 1000])
def test_written_files_yield_same_records_as_source_lines(
    spark, rough_extract, tmp_path, lines_per_piece
):
    lines_df = spark.read.parquet(f"{rough_extract}/claim_lines.parquet")
    folder = tmp_path / "claims"
    write_files(lines_df, str(folder), lines_per_piece)
    claim_files = ClaimFiles.in_folder(spark, str(folder))
    assert collect_sorted_rows(claim_files.records()) == collect_sorted_rows(
        ClaimFiles.from_lines(lines_df).records()
    )
    assert (folder / "surplus.csv").read_text().splitlines() == CLAIM_FILES[
        "surplus.csv"
    ]
    assert list(tmp_path.iterdir()) == [folder]


def test_renamed_key_column_is_reported_as_schema_drift(spark, tmp_path):
    files = {
        "hospital_a_1.csv": ["PatientID", "P1"],
        "hospital_a_2.csv": ["Patient_ID", "P2"],
    }
    lines = [
        dict(zip(schemas.CLAIM_LINES.names, (name, *line)))
        for name in files
        for line in enumerate(files[name])
    ]
    assert collect_sorted_rows(
        claims_heading_drift(spark, write_extract(tmp_path, claim_lines=lines))
    ) == [
        ("hospital_a", "PatientID", True, "accepted", 1, 1, 1.0),
        ("hospital_a", "Patient_ID", False, "no_patient_id", 1, 0, 0.0),
    ]


def test_unknown_headers_map_to_unique_columns():
    column_mapping = map_headers_to_columns(
        ["patientId", "Ward No", "WardNo", "", "claim_sk"]
    )
    assert len(set(column_mapping.values())) == len(column_mapping)
    assert (
        column_mapping["PatientID"],
        column_mapping["patientId"],
        column_mapping["claim_sk"],
    ) == ("patient_id", "patient_id_2", "claim_sk_2")


def test_fact_claims_preserves_all_csv_columns(spark, rough_extract):
    fact_df = fact_claims(spark, rough_extract)
    assert fact_df.where("ward_no = 'w'").count() == 40
    assert_matches_sql(
        fact_df.drop("ward_no"),
        SqlDefinitions().statement("claim_fact_rows"),
        rough_extract,
    )


def test_procedure_file_round_trips(spark, tmp_path):
    rows = [(" 007\t", 'a, "b"\\', None), ("#1", "two\nlines", ""), (None, None, None)]
    write_procedure_file(
        create_df(spark, schemas.PROCEDURE_LOOKUP, rows), str(tmp_path / "codes")
    )
    assert (
        collect_sorted_rows(read_procedure_file(spark, str(tmp_path / "codes"))) == rows
    )


def test_procedure_file_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "Procedure Code Descriptions,CPT Codes\nx-ray,007\n"
    )
    (tmp_path / "other.csv").write_text("Code\n007\n")
    assert collect_sorted_rows(
        read_procedure_file(spark, str(tmp_path / "swapped.csv"))
    ) == [("007", "x-ray", None)]
    with pytest.raises(ValueError, match="CPT Codes"):
        read_procedure_file(spark, str(tmp_path / "other.csv"))


def test_csv_export_columns_are_cast_by_header(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        '\ufeffID,Address,DOB,Shoe\n007,"1 Elm St\nBack",01/05/1985,38\n8,"",soon,\n'
    )
    (tmp_path / "charges").mkdir()
    (tmp_path / "charges/1.csv").write_text(
        "TransactionID,Amount,ProcedureCode\nT1,10.5,99213\nT2,n/a,G0439\n"
    )
    clinic = CsvHospital(
        name="clinic",
        patients_path=str(tmp_path / "people.csv"),
        transactions_path=str(tmp_path / "charges"),
        patient_columns={"patient_id": "id"},
    )
    for source in (clinic, clinic.snapshot(spark)):
        assert collect_sorted_rows(
            source.patients(spark), "patient_id", "address", "dob", "ssn"
        ) == [
            ("007", "1 Elm St\nBack", date(1985, 1, 5), None),
            ("8", "", None, None),
        ]
        assert collect_sorted_rows(
            source.transactions(spark), "amount", "procedure_code"
        ) == [(10.5, "99213"), (None, "G0439")]

    (tmp_path / "charges/2.csv").write_text(
        "Amount,TransactionID,ProcedureCode\n3.0,T3,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        clinic.transactions(spark).collect()
