"""Tests that evaluate models on holdout data or known ground truth. All patients and charges built here are synthetic."""

import math
import random
import string
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, weekday, when

from tests.rough_extract import generate_dirty_tables
from tests.support import collect_sorted_rows, get_sample_extract_path, write_extract
from wardledger.functions.identity import normalize_ssn
from wardledger.functions.money import to_cents, days_to_payment
from wardledger.plans import audits, identity, models
from wardledger.plans.identity.learned import score_patient_pairs
from wardledger.plans.models.charges import TRAINING_CUTOFF
from wardledger.sources.extracts import read_patients, read_transactions

PREDICTION_COLUMNS = {
    models.predict_denials: "denial_probability",
    models.predict_days_to_payment: "predicted_days",
    models.forecast_collections: "forecast_cents",
}


@pytest.fixture(scope="module")
def sample():
    return get_sample_extract_path("sf0.01")


def test_denial_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = models.predict_denials(spark, sample).toArrow().to_pandas()
    n_denied = predictions.denied.sum()
    n_paid = (~predictions.denied).sum()
    auc = (
        predictions.denial_probability.rank()[predictions.denied].mean()
        - (n_denied + 1) / 2
    ) / n_paid
    assert auc > 0.72
    assert predictions.denial_probability.mean() == pytest.approx(
        predictions.denied.mean(), abs=0.02
    )


def test_days_to_payment_model_beats_median_baseline(spark, sample):
    train_df = read_transactions(spark, sample).where(
        col("service_date") < TRAINING_CUTOFF
    )
    median = train_df.agg(F.median(days_to_payment())).first()[0]
    predictions_df = models.predict_days_to_payment(spark, sample)
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df, "actual_days", "predicted_days")
    ).T
    assert np.abs(actual - predicted).mean() < 0.6 * np.abs(actual - median).mean()


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    last_week_df = read_transactions(spark, sample).where(
        col("paid_date").between("2024-11-24", "2024-11-30")
    )
    totals_df = last_week_df.groupBy("source", "payor_id", weekday("paid_date")).agg(
        F.sum(to_cents("paid_amount"))
    )
    baseline = {row[:3]: row[3] for row in collect_sorted_rows(totals_df)}
    forecast_rows = collect_sorted_rows(models.forecast_collections(spark, sample))
    assert len(forecast_rows) == 28 * len({row[:2] for row in forecast_rows})
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
    baseline_error = sum(
        abs(actual - baseline.get((source, payor, day.weekday()), 0))
        for source, payor, day, actual, _ in forecast_rows
    )
    assert model_error < 0.8 * baseline_error


def test_patient_segments_have_low_within_cluster_variance(spark, sample):
    rows = np.array(
        collect_sorted_rows(models.segment_patients(spark, sample).drop("patient_key"))
    )
    features, segments = np.log1p(rows[:, :3]), rows[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    assert ((features - centroids[segments]) ** 2).sum() < 0.3 * (features**2).sum()


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_predictions_are_valid_on_dirty_data_without_target_leakage(
    spark, rough_extract, tmp_path, job
):
    tables = generate_dirty_tables()
    for row in tables["transactions_a"] + tables["transactions_b"]:
        if min(row["service_date"] or date.min, row["paid_date"] or date.min) < date(
            2024, 12, 1
        ):
            continue
        paid = row["paid_amount"]
        row.update(paid_amount=paid and paid * 3, modified_date=None)
        if job is models.predict_denials and paid is not None and not math.isnan(paid):
            row["paid_amount"] = 0.0 if paid else 50.0
        if row["paid_date"] >= row["service_date"]:
            row["paid_date"] += timedelta(days=9)
    results = [
        job(spark, data_dir)
        for data_dir in (rough_extract, write_extract(tmp_path, **tables))
    ]
    assert collect_sorted_rows(
        results[0].drop(PREDICTION_COLUMNS[job])
    ) != collect_sorted_rows(results[1].drop(PREDICTION_COLUMNS[job]))
    predictions, perturbed_predictions = (
        [value for (value,) in collect_sorted_rows(result, PREDICTION_COLUMNS[job])]
        for result in results
    )
    assert predictions and all(0 <= value < float("inf") for value in predictions)
    assert perturbed_predictions == pytest.approx(predictions)


@pytest.mark.parametrize(
    "service_dates", [[], [date(2024, 8, 1)], [date(2024, 1, 1), date(2024, 8, 1)]]
)
def test_models_handle_empty_and_minimal_input(spark, tmp_path, service_dates):
    charge = {
        "patient_id": "P1",
        "provider_id": "D1",
        "amount": 5.0,
        "paid_amount": 5.0,
    }
    rows = [
        {**charge, "transaction_id": str(day), "service_date": day, "paid_date": day}
        for day in service_dates
    ]
    data_dir = write_extract(tmp_path, transactions_a=rows)
    n_expected = min(len(rows), 1)
    for job in (
        models.predict_denials,
        models.predict_days_to_payment,
        models.segment_patients,
    ):
        assert job(spark, data_dir).dropna().count() == n_expected
    assert (
        collect_sorted_rows(
            audits.provider_billing_anomalies(spark, data_dir), "anomaly_score"
        )
        == [(0.0,)] * n_expected
    )
    assert identity.learned_patient_matching(spark, data_dir).count() == 0


def test_providers_with_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(5)
    volumes = {"price": 150, "mix": 150, "denial": 150, "busy": 4000, "tiny": 2} | {
        f"D{n}": 150 for n in range(25)
    }
    charges = []
    for provider, volume in volumes.items():
        for n in range(volume):
            code = rng.randrange(3 if provider == "mix" else 12)
            price = (
                (code + 1)
                * 20
                * rng.lognormvariate(0, 0.2)
                * (1.6 if provider == "price" else 1)
            )
            denied = rng.random() < (0.5 if provider == "denial" else 0.1)
            charges.append(
                {
                    "transaction_id": f"{provider}-{n}",
                    "provider_id": provider,
                    "procedure_code": code if n % 50 else None,
                    "amount": price if n % 40 else float("nan"),
                    "paid_amount": 0.0 if denied else price,
                }
            )
    providers = [
        {"source": "hospital_a", "provider_id": name, "specialization": "Eyes"}
        for name in volumes
    ]
    data_dir = write_extract(tmp_path, transactions_a=charges, providers=providers)
    ranked = sorted(
        audits.provider_billing_anomalies(spark, data_dir).collect(),
        key=lambda row: -row.anomaly_score,
    )
    expected_anomalies = {(name, name) for name in ("price", "mix", "denial")}
    assert {
        (row.provider_id, row.main_reason) for row in ranked[:3]
    } == expected_anomalies
    assert ranked[3].anomaly_score < 5 < ranked[2].anomaly_score


def test_learned_matching_finds_injected_duplicates(spark, tmp_path):
    rng = random.Random(6)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def generate_patient():
        return {
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "dob": rng.choice(
                [
                    date(1900, 1, 1),
                    *[date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))] * 2,
                ]
            ),
            "ssn": rng.choice(["000-00-0000", *[f"9{rng.randrange(10**8):08}"] * 4]),
            "phone_number": f"{rng.randrange(200, 999)}555{rng.randrange(10**4):04}",
            "address": rng.choice(
                [
                    "no fixed address",
                    *[f"{rng.randrange(999)} {generate_word()} st"] * 4,
                ]
            ),
        }

    def generate_near_duplicate(record):
        typo_field = rng.choice(["first_name", "last_name"])
        changed_field = rng.choice(["ssn", "phone_number", "address"])
        return {
            **record,
            typo_field: record[typo_field][:-1].upper(),
            changed_field: rng.choice([None, generate_patient()[changed_field]]),
        }

    first_names = [generate_word() for _ in range(60)]
    last_names = [generate_word() for _ in range(300)]
    patients_a = [generate_patient() for _ in range(900)]
    patients_b = [
        *map(generate_near_duplicate, patients_a[:200]),
        *(generate_patient() for _ in range(400)),
    ]
    tables = [
        [{**record, "patient_id": str(n)} for n, record in enumerate(records)]
        for records in (patients_a, patients_b)
    ]
    data_dir = write_extract(tmp_path, patients_a=tables[0], patients_b=tables[1])
    scored_df = identity.learned_patient_matching(spark, data_dir)

    matched_pairs = set(
        collect_sorted_rows(
            scored_df.where("match_probability > 0.5"), "left_id", "right_id"
        )
    )
    expected_pairs = {(f"hospital_a_{n}", f"hospital_b_{n}") for n in range(200)}
    assert len(matched_pairs & expected_pairs) >= 0.97 * max(
        len(matched_pairs), len(expected_pairs)
    )
    assert scored_df.count() < 6 * (len(patients_a) + len(patients_b))


def test_records_with_same_ssn_and_dob_share_person_id(spark, sample):
    matches_df = identity.learned_patient_matching(spark, sample).dropna(
        subset="person_id"
    )
    person_id_by_record = dict(
        collect_sorted_rows(matches_df, "left_id", "person_id")
        + collect_sorted_rows(matches_df, "right_id", "person_id")
    )
    groups = defaultdict(list)
    patients_df = read_patients(spark, sample).select(
        "unified_patient_id", normalize_ssn().alias("ssn"), "dob"
    )
    for record_id, ssn, dob in collect_sorted_rows(patients_df.dropna()):
        groups[ssn, dob].append(record_id)
    assert max(map(len, groups.values())) > 2
    for left_id, right_id in (
        pair for group in groups.values() for pair in combinations(group, 2)
    ):
        assert person_id_by_record[left_id] == person_id_by_record[right_id] <= left_id


def test_all_pairs_sharing_last_name_are_scored_within_placeholder_block(spark):
    # All records share an address. The first three also share a last name, and a third of the records are identical.
    row_id = col("id")
    patients_df = spark.range(100_000).select(
        row_id.cast("string").alias("unified_patient_id"),
        when(row_id < 3, "triple")
        .when(row_id < 66_000, F.hex("id"))
        .otherwise("unknown")
        .alias("last_name"),
        lit("no fixed address").alias("address"),
        lit(None).cast("date").alias("dob"),
        *[
            lit(None).cast("string").alias(name)
            for name in ("first_name", "ssn", "phone_number")
        ],
    )
    pairs = collect_sorted_rows(score_patient_pairs(patients_df), "left_id", "right_id")
    assert pairs == [
        ("0", "1"),
        ("0", "2"),
        ("1", "2"),
        *[("66000", str(n)) for n in range(66_001, 100_000)],
    ]


def generate_fake_patient(rng):
    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    return {
        "first_name": generate_word(),
        "last_name": generate_word(),
        "dob": date(rng.randrange(1930, 2020), rng.randint(1, 12), rng.randint(10, 18)),
        "ssn": f"9{rng.randrange(10**7):07}0",
        "phone_number": f"{rng.randrange(200, 999)}555{rng.randrange(10**3):03}0",
        "address": f"{rng.randrange(999)} {generate_word()} st",
    }


def add_typos(record, *fields):
    typos = {
        name: (
            record[name] + timedelta(days=1)
            if name == "dob"
            else record[name][:-1] + "1"
        )
        for name in fields
    }
    return record | typos


def write_patient_extract(folder, records):
    return write_extract(
        folder,
        patients_a=[
            {**record, "patient_id": f"{n:03}"} for n, record in enumerate(records)
        ],
    )


@pytest.mark.parametrize("n_equal", [50, 51])
def test_large_duplicate_cluster_includes_records_with_typo_or_null_in_any_field(
    spark, tmp_path, n_equal
):
    # The patient and the typos are synthetic.
    rng = random.Random(7)
    patient = generate_fake_patient(rng)
    duplicates = [patient] * n_equal + [add_typos(patient, name) for name in patient]
    duplicates += [patient | {name: None} for name in patient]
    duplicates += [patient | {"dob": date(1850 + n, 1, 1)} for n in range(60)]
    data_dir = write_patient_extract(
        tmp_path, duplicates + [generate_fake_patient(rng) for _ in range(600)]
    )

    pairs = collect_sorted_rows(
        identity.learned_patient_matching(spark, data_dir),
        "left_id",
        "right_id",
        "person_id",
    )
    member_ids = {
        record_id
        for *pair, person_id in pairs
        if person_id == "hospital_a_000"
        for record_id in pair
    }
    assert member_ids == {f"hospital_a_{n:03}" for n in range(len(duplicates))}


def test_oversized_block_yields_same_matches_as_exhaustive_scoring(
    spark, tmp_path, monkeypatch
):
    # Synthetic residents of one shelter. Each duplicate matches its original exactly on address only.
    monkeypatch.setattr(
        "wardledger.plans.identity.learned.RECORDS_PER_PART", 20, raising=False
    )
    rng = random.Random(8)
    residents = [
        generate_fake_patient(rng) | {"address": "1 shelter st"} for _ in range(70)
    ]
    duplicates = [
        add_typos(record, "first_name", "last_name", "dob", "ssn", "phone_number")
        for record in residents[:20]
    ]
    duplicates[15:] = [
        record | dict.fromkeys(["first_name", "dob", "phone_number"])
        for record in duplicates[15:]
    ]
    data_dir = write_patient_extract(
        tmp_path,
        residents + duplicates + [generate_fake_patient(rng) for _ in range(800)],
    )

    columns = ("left_id", "right_id", "match_probability")
    matches = collect_sorted_rows(
        identity.learned_patient_matching(spark, data_dir).dropna(subset="person_id"),
        *columns,
    )
    assert [row[:2] for row in matches] == [
        (f"hospital_a_{n:03}", f"hospital_a_{n + 70:03}") for n in range(20)
    ]
    all_pairs = collect_sorted_rows(
        score_patient_pairs(read_patients(spark, data_dir), min_probability=0), *columns
    )
    assert set(combinations([f"hospital_a_{n:03}" for n in range(90)], 2)) <= {
        row[:2] for row in all_pairs
    }
    assert matches == [row for row in all_pairs if row[2] >= 0.5]


def test_forecast_uses_full_history(spark, tmp_path):
    sundays = [date(2024, 12, 1) - timedelta(weeks=n) for n in range(1, 101)]
    payments = [
        {
            "transaction_id": str(n),
            "payor_id": "P",
            "paid_date": day,
            "paid_amount": 1.0 if n < 30 else 9.0,
        }
        for n, day in enumerate(sundays)
    ]
    data_dir = write_extract(tmp_path, transactions_a=payments)
    for half_life_weeks, expected in ((13, 100.0), (1_000, 900.0)):
        forecast_df = models.forecast_collections(
            spark, data_dir, horizon_days=2, half_life_weeks=half_life_weeks
        )
        assert collect_sorted_rows(forecast_df, "day", "forecast_cents") == [
            (date(2024, 12, 1), expected),
            (date(2024, 12, 2), 0.0),
        ]
