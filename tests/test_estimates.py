"""Tests that sketches and samples match the exact results within their documented error bounds."""

import numpy as np
import pytest

from tests.rough_extract import generate_dirty_tables
from tests.support import (
    collect_sorted_rows,
    run_sql,
    get_sample_extract_path,
    write_extract,
)
from wardledger.definitions import SqlDefinitions
from wardledger.plans import audits, revenue


@pytest.fixture(scope="module", params=["sample", "rough"])
def data_dir(request, rough_extract):
    return (
        get_sample_extract_path("sf0.1") if request.param == "sample" else rough_extract
    )


def compute_exact_results(select_sql, data_dir):
    query = (
        f"WITH all_charges AS ({SqlDefinitions().statement('charges')}) {select_sql}"
    )
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_approx_distinct_patients_within_error_bounds(spark, data_dir):
    expected = compute_exact_results(
        """SELECT source, period, count(*), count(DISTINCT patient_key)
        FROM all_charges, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all']) AS p(period)
        WHERE patient_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    estimated = collect_sorted_rows(revenue.approx_distinct_patients(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in expected], rel=0.03, abs=1
    )


def test_approx_amount_quantiles_within_error_bounds(spark, data_dir):
    query = "SELECT source, line_of_business, list(amount) FROM all_charges WHERE isfinite(amount) GROUP BY ALL"
    groups = compute_exact_results(query, data_dir)
    amounts_by_group = {
        (source, line_of_business): np.array(values)
        for source, line_of_business, values in groups
    }
    estimated = collect_sorted_rows(revenue.approx_amount_quantiles(spark, data_dir))
    assert len(estimated) == 5 * len(amounts_by_group)
    for source, line_of_business, percentile, n_amounts, amount in estimated:
        values = amounts_by_group[source, line_of_business]
        assert n_amounts == len(values) and amount in values
        assert (
            (values < amount).mean() - 0.005
            <= percentile / 100
            <= (values <= amount).mean() + 0.005
        )


def test_approx_heavy_accounts_within_error_bounds(spark, data_dir):
    exact_counts = compute_exact_results(
        """SELECT patient_key, count(*), (sum(count(*)) OVER (PARTITION BY source))::BIGINT
        FROM all_charges WHERE patient_id IS NOT NULL GROUP BY source, patient_key""",
        data_dir,
    )
    heavy_hitters = {
        key: (count, total)
        for _, key, count, total in collect_sorted_rows(
            revenue.approx_heavy_accounts(spark, data_dir)
        )
    }
    assert heavy_hitters
    for key, count, total in exact_counts:
        if key in heavy_hitters:
            assert count >= total * 0.001
            assert heavy_hitters[key] == (
                pytest.approx(count, abs=total * 0.001),
                total,
            )
        else:
            assert count < total * 0.002


def test_audit_sample_has_exact_sizes_and_no_bias(spark, data_dir):
    query = "SELECT source, provider_id, list(transaction_id ORDER BY transaction_id) FROM all_charges GROUP BY ALL"
    strata = compute_exact_results(query, data_dir)
    ids_by_stratum = {(source, provider): ids for source, provider, ids in strata}
    sample = audits.audit_sample(spark, data_dir).collect()
    assert (
        len({row[:2] for row in sample})
        == len(sample)
        == sum(min(5, len(ids)) for ids in ids_by_stratum.values())
    )
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, ids_by_stratum.values()))
    )
    relative_ranks = [
        (ids_by_stratum[row.source, row.provider_id].index(row.transaction_id) + 0.5)
        / row.n_stratum
        for row in sample
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=1 / np.sqrt(len(sample)))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, rough_extract, tmp_path):
    reversed_extract = write_extract(
        tmp_path, **{name: rows[::-1] for name, rows in generate_dirty_tables().items()}
    )
    sample = collect_sorted_rows(audits.audit_sample(spark, rough_extract))
    assert collect_sorted_rows(audits.audit_sample(spark, reversed_extract)) == sample
    assert (
        collect_sorted_rows(audits.audit_sample(spark, rough_extract, seed=1)) != sample
    )
