"""Edge cases for each report, with hand-computed expected values. All patients and charges are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, write_extract
from wardledger.plans import audits, care, claims, history, identity, revenue

TODAY = date(2025, 1, 1)
NAN = float("nan")


def day(n):
    """Return the date `n` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=n)


def instant(n):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=n)


def table(columns, *rows, **constants):
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def make_transactions(columns, *rows, **constants):
    return [
        {"transaction_id": f"T{n:02}", **row}
        for n, row in enumerate(table(columns, *rows, **constants))
    ]


def make_encounters(columns, *rows, **constants):
    rows = table(columns, *rows, source="hospital_a", **constants)
    return [{"encounter_id": f"E{n}", **row} for n, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_extract(tmp_path, **tables)).drop("source")
    )


def test_receivables_change_bucket_after_days_30_60_and_90(run):
    unpaid = [
        (TODAY - timedelta(days=age), 1.0, None)
        for age in (-1, 0, 30, 31, 60, 61, 90, 91)
    ]
    rows = make_transactions(
        "service_date amount paid_amount",
        *unpaid,
        (None, 3.0, 1.0),
        (TODAY, 1.0, 1.0),
        (TODAY, 1.0, 2.0),
    )
    assert run(revenue.receivables_aging, transactions_a=rows) == [
        (None, "0-30", 2, 200, 0.2),
        (None, "31-60", 2, 200, 0.2),
        (None, "61-90", 2, 200, 0.2),
        (None, "future", 1, 100, 0.1),
        (None, "over_90", 1, 100, 0.1),
        (None, "undated", 1, 200, 0.2),
    ]


def test_credit_balance_is_overdue_after_60_days(run):
    paid_60_days_ago, paid_61_days_ago = (TODAY - timedelta(days=n) for n in (60, 61))
    rows = make_transactions(
        "amount paid_amount paid_date",
        (1.0, 2.0, paid_60_days_ago),
        (1.0, 5.0, paid_61_days_ago),
        (0.0, 9.0, day(0)),
    )
    assert run(revenue.credit_balances, transactions_a=rows) == [
        (None, 2, 500, 400, paid_61_days_ago)
    ]


def test_payment_rates_exclude_pending_charges(run):
    rows = make_transactions(
        "paid_amount",
        (None,),
        (NAN,),
        (0.0,),
        (2.0,),
        (4.0,),
        (6.0,),
        amount=4.0,
        payor_id="P",
    )
    assert run(revenue.payor_payment_status, transactions_a=rows) == [
        ("P", 2, 1, 1, 2, 0.25, 0.75)
    ]


def test_payment_lag_percentiles_are_not_interpolated(run):
    payments = [(day(n), 1.0) for n in (-1, *range(9), 64)]
    rows = make_transactions(
        "paid_date paid_amount", *payments, (day(99), 0.0), service_date=day(0)
    )
    assert run(revenue.payment_lag_percentiles, transactions_a=rows) == [
        (None, 2024, 10, 10.0, 4, 8, 64, 64)
    ]


def test_collection_triangle_uses_calendar_month_lags_up_to_12(run):
    paid_dates = [
        (date(2023, 12, 31),),
        (date(2024, 2, 1),),
        (date(2025, 1, 31),),
        (date(2025, 2, 1),),
    ]
    rows = make_transactions(
        "paid_date", *paid_dates, service_date=day(30), amount=1.0, paid_amount=1.0
    )
    expected = [
        (0, 100, 0.25),
        (1, 100, 0.5),
        *[(n, 0, 0.5) for n in range(2, 12)],
        (12, 100, 0.75),
    ]
    actual = run(revenue.collection_triangle, transactions_a=rows)
    assert actual == [
        (day(0), n, 400, collected, share) for n, collected, share in expected
    ]


def test_days_in_receivables_uses_90_day_lookback(run):
    columns = "service_date amount paid_date paid_amount"
    rows = make_transactions(
        columns, (date(2020, 1, 1), 1.0, None, 1.0), (day(0), 4.0, day(1), 3.0)
    )
    actual = run(revenue.daily_receivables, transactions_a=rows)
    assert [
        row for row in actual if row[3] and row[0] in (day(0), day(1), day(89), day(90))
    ] == [
        (day(0), 400, 0, 500, 112.5),
        (day(1), 0, 300, 200, 45.0),
        (day(89), 0, 0, 200, 45.0),
        (day(90), 0, 0, 200, None),
    ]


def test_patient_ledger_sorts_null_dates_last_and_rounds_half_to_even(run):
    entries = [
        ("p", None, 1.0),
        ("P ", day(1), 0.125),
        ("p", day(1), -2.0),
        (None, day(0), 9.0),
    ]
    assert run(
        revenue.patient_ledger,
        transactions_a=make_transactions("patient_id service_date amount", *entries),
    ) == [
        ("T00", "hospital_a_p", 3, None, 100, -88),
        ("T01", "hospital_a_p", 1, day(1), 12, 12),
        ("T02", "hospital_a_p", 2, day(1), -200, -188),
    ]


def test_revenue_rollup_counts_distinct_patients_per_level(run):
    rows = make_transactions(
        "patient_id service_date amount paid_amount",
        ("p", day(0), 4.0, 1.0),
        ("P", day(31), NAN, None),
    )
    assert run(revenue.revenue_rollup, transactions_a=rows) == [
        ("month", 2024, 1, 1, 1, 1, 4.0, 1.0, 0.25),
        ("month", 2024, 1, 2, 1, 1, 0.0, 0.0, None),
        ("quarter", 2024, 1, None, 2, 1, 4.0, 1.0, 0.25),
        ("source", None, None, None, 2, 1, 4.0, 1.0, 0.25),
        ("total", None, None, None, 2, 1, 4.0, 1.0, 0.25),
        ("year", 2024, None, None, 2, 1, 4.0, 1.0, 0.25),
    ]


def test_top_procedures_break_ties_by_lowest_numeric_code(run):
    rows = make_transactions(
        "procedure_code",
        *[(code,) for code in (100, 9, 20, 3, 50, 7)],
        dept_id="D",
        amount=1.0,
    )
    top = run(revenue.top_procedures_by_department, transactions_a=rows)
    assert [row[1:3] for row in top] == [
        (1, "3"),
        (2, "7"),
        (3, "9"),
        (4, "20"),
        (5, "50"),
    ]


def test_price_comparison_uses_exact_medians(run):
    rows_a = make_transactions(
        "amount", (1.0,), (2.0,), (4.0,), (90.0,), (0.0,), procedure_code=1
    )
    rows_b = make_transactions("procedure_code amount", (1, 6.0), (2, 5.0))
    actual = run(
        revenue.hospital_price_comparison, transactions_a=rows_a, transactions_b=rows_b
    )
    assert actual == [("1", 4, 1, 3.0, 6.0, 2.0), ("2", 0, 1, None, 5.0, None)]


def test_tied_providers_share_a_rank(run):
    rows = make_transactions(
        "provider_id amount paid_amount",
        ("A", 2.0, 0.0),
        ("B", 2.0, None),
        ("C", 1.0, 1.0),
    )
    ranked = run(revenue.provider_scorecard, transactions_a=rows)
    assert [(row[0], *row[-2:]) for row in ranked] == [
        ("A", 1.0, 1),
        ("B", None, 1),
        ("C", 0.0, 3),
    ]


def test_three_patients_are_assigned_to_deciles_1_4_and_7(run):
    rows = make_transactions(
        "patient_id amount", ("a", 1.0), ("b", 1.0), ("B", 1.0), ("c", 1.0)
    )
    deciles = run(revenue.spend_deciles, transactions_a=rows)
    assert deciles == [
        (1, 1, 200, 200, 200, 0.5),
        (4, 1, 100, 100, 100, 0.75),
        (7, 1, 100, 100, 100, 1.0),
    ]


def test_adult_age_band_starts_at_18_years_of_365_days(run):
    patients = [
        (str(days), TODAY - timedelta(days=days))
        for days in (18 * 365 - 1, 18 * 365, -1)
    ]
    rows = make_transactions(
        "patient_id", *[(patient_id,) for patient_id, _ in patients], ("stranger",)
    )
    bands = run(
        revenue.revenue_by_age_and_gender,
        patients_a=table("patient_id dob", *patients),
        transactions_a=rows,
    )
    assert [(row[0], *row[3:5]) for row in bands] == [
        ("0-17", 1, 1),
        ("18-44", 1, 1),
        ("unknown", 2, 1),
    ]


def test_admission_on_day_30_is_readmission_and_on_day_31_starts_new_episode(run):
    stays = make_encounters(
        "encounter_date", (day(0),), (day(30),), (day(61),), (day(61),), patient_id="p"
    )
    stays = [{**stay, "encounter_type": " INPATIENT"} for stay in stays]
    assert run(care.readmissions, encounters=stays) == [(None, day(0), 4, 1, 0.25)]
    assert run(
        care.care_episodes,
        encounters=stays,
        transactions_a=make_transactions("encounter_id amount", ("E1", 2.0)),
    ) == [
        ("hospital_a_p", 1, day(0), day(30), 2, 200),
        ("hospital_a_p", 2, day(61), day(61), 2, 0),
    ]


def test_patient_cohorts_group_by_calendar_month(run):
    encounters = make_encounters(
        "patient_id encounter_date",
        ("a", day(30)),
        ("A", day(31)),
        ("b", day(0)),
        ("b", day(30)),
    )
    assert run(care.patient_cohorts, encounters=encounters) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 1, 2, 0.5),
    ]


def test_visits_are_classified_by_revenue_cycle_stage(run):
    payments = [
        ("E1", 0.0, day(1)),
        ("E1", 1.0, day(5)),
        ("E2", NAN, None),
        ("E3", None, None),
    ]
    transactions = make_transactions(
        "encounter_id paid_amount paid_date", *payments, amount=2.0
    )
    claim_values = [
        ("E2", None, "2024-01-02"),
        ("E3", "C", "01/03/2024"),
        ("E3", "C", "soon"),
    ]
    claim_rows = table(
        "encounter_id claim_id claim_date", *claim_values, file_name="Hospital_A.csv"
    )
    encounters = make_encounters(
        "encounter_date", (None,), (day(0),), (day(0),), (day(0),)
    )
    assert run(
        care.visit_revenue_cycle,
        encounters=encounters,
        transactions_a=transactions,
        claims=claim_rows,
    ) == [
        ("E0", None, 0, 0, 0, 0, None, None, None, None, "unbilled"),
        ("E1", day(0), 2, 0, 400, 100, None, None, day(5), 5, "settled"),
        ("E2", day(0), 1, 0, 200, 0, None, None, None, None, "unclaimed"),
        ("E3", day(0), 1, 1, 200, 0, None, day(2), None, None, "awaiting_payment"),
    ]


def test_denied_claims_are_tracked_across_resubmissions(run):
    claim_rows = table(
        "claim_id prior_claim_id claim_status paid_amount received_at",
        ("won", None, "pending", None, instant(0)),
        ("won", None, " Denied", 0.0, instant(1)),
        ("won2", "won", "denied", 0.0, instant(2)),
        ("won3", "won2", "partial", 3.0, instant(3)),
        ("lost", None, "denied", 0.0, instant(0)),
        ("clean", None, "denied", 0.0, instant(0)),
        ("clean", None, "paid", 5.0, instant(0)),
        claim_amount=5.0,
        payor_id="P",
        file_name="week.csv",
    )
    assert run(claims.latest_claim_state, claims=claim_rows)[0] == (
        "clean",
        "paid",
        5.0,
        5.0,
        instant(0),
        instant(0),
        1,
    )
    assert run(claims.claim_first_pass_rate, claims=claim_rows) == [
        ("P", 3, 1, 2, 1, 1 / 3)
    ]
    assert run(claims.denial_recovery, claims=claim_rows) == [
        ("P", 2, 1, 1, 2, 1000, 300, 1.0)
    ]


def test_golden_record_uses_latest_valid_value_per_field(run):
    records = table(
        "patient_id first_name phone_number dob modified_date",
        ("1", "ann", "202-555-0100", date(1990, 1, 1), day(0)),
        ("2", "anna", "555", date(1900, 1, 1), day(1)),
        ("3", " ", None, None, day(2)),
        ssn="900-12-3456",
    )
    assert run(identity.golden_patient_records, patients_a=records) == [
        (
            "hospital_a_1",
            "Anna",
            None,
            None,
            "900-12-3456",
            "+1-202-555-0100",
            None,
            date(1990, 1, 1),
            None,
            day(2),
            3,
        )
    ]
    quality_counts = {
        field: counts
        for field, *counts, _ in run(audits.patient_field_quality, patients_a=records)
    }
    assert (
        quality_counts["first_name"],
        quality_counts["phone_number"],
        quality_counts["dob"],
    ) == ([2, 0, 1, 0], [1, 1, 0, 1], [1, 1, 0, 1])


@pytest.mark.parametrize("reopen", [True, False])
def test_history_repair_does_not_restore_superseded_address(spark, tmp_path, reopen):
    versions = table(
        "patient_sk unified_patient_id address version is_current effective_date expiry_date",
        (1, "undated", "old", 1, False, instant(0), instant(5)),
        (2, "undated", "new", 2, True, None, None),
        (3, "backdated", "old", 1, False, instant(7), instant(9)),
        (4, "backdated", "new", 2, True, instant(3), None),
        (5, "left", "last", 1, False, instant(0), instant(4)),
    )
    repaired_df = history.repair_patient_history(
        spark, write_extract(tmp_path, patient_history=versions), reopen=reopen
    )
    open_ended_expiry = datetime(2099, 12, 31, tzinfo=UTC)
    assert collect_sorted_rows(
        repaired_df,
        "patient_sk",
        "address",
        "is_current",
        "effective_date",
        "expiry_date",
    ) == [
        (1, "old", False, instant(0), instant(5)),
        (2, "new", True, instant(5), open_ended_expiry),
        (3, "old", False, instant(7), instant(7)),
        (4, "new", True, instant(7), open_ended_expiry),
        (5, "last", reopen, instant(0), open_ended_expiry if reopen else instant(4)),
    ]
