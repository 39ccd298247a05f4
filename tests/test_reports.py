"""Report tests with no exact SQL reference: approximate aggregates, the full exploratory report and parameters."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from duecast.jobs import analysis, profiling
from duecast.storage.output import read_output
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    records,
    values,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(sorted_values, estimate, probability, relative_error):
    """Assert that the estimate is in ``sorted_values`` and its rank is within tolerance of the target rank."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = probability * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_rate_quantiles_are_within_rank_error(spark, data_dir):
    rates = defaultdict(list)
    for row in run_reference_query(data_dir, "finite_invoices").to_pylist():
        if row["currency"] is not None and row["root_exchange_rate_value"] is not None:
            rates[row["currency"]].append(row["root_exchange_rate_value"])
    actual = collect_by_key(
        profiling.approx_rate_quantiles(spark, data_dir), "currency", "basis_points"
    )
    assert len(actual) == 5 * len(rates)
    for (currency, basis_points), row in actual.items():
        assert row["invoices"] == len(rates[currency])
        assert_near_rank(
            sorted(rates[currency]),
            row["rate_estimate"],
            basis_points / 10_000,
            0.00005,
        )


def test_period_rollups_count_distinct_invoices(spark, data_dir, output_dir):
    invoice_ids_by_period = defaultdict(list)
    for row in run_reference_query(data_dir, "finite_payments").to_pylist():
        if row["transaction_date"] and row["invoice_id"] is not None:
            for period in (
                f"{row['transaction_date']:%Y-%m}",
                f"{row['transaction_date']:%Y}",
                "all",
            ):
                invoice_ids_by_period[period].append(row["invoice_id"])
    actual = collect_by_key(
        profiling.approx_paid_invoice_counts(spark, data_dir, output_dir), "period"
    )
    assert actual == {
        period: {
            "period": period,
            "payments": len(ids),
            "invoices_estimate": approx_count(len(set(ids))),
        }
        for period, ids in invoice_ids_by_period.items()
    }
    assert read_output(spark, output_dir, "monthly_sketches").count() == sum(
        "-" in period for period in invoice_ids_by_period
    )


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    tables = {"invoices": "finite_invoices", "invoice_payments": "finite_payments"}
    tables = {
        name: run_reference_query(data_dir, query_name)
        for name, query_name in tables.items()
    }
    profile_rows = records(profiling.approx_column_profile(spark, data_dir))
    assert len(profile_rows) == 17
    for row in profile_rows:
        column_values = sorted(
            tables[row["table_name"]][row["column_name"]].drop_null().to_pylist()
        )
        assert (row["populated"], row["distinct_estimate"]) == (
            len(column_values),
            approx_count(len(set(column_values))),
        )
        if column_values and isinstance(column_values[0], float | date):
            numeric_values = [
                (value - date(1970, 1, 1)).days if isinstance(value, date) else value
                for value in column_values
            ]
            for name in ("q25", "q50", "q75"):
                assert_near_rank(numeric_values, row[name], int(name[1:]) / 100, 0.001)
        else:
            assert row["q25"] is row["q50"] is row["q75"] is None


def test_exploratory_report_writes_all_reports_after_interrupted_run(
    spark, empty_dir, odd_dir, output_dir, stop_at_commit
):
    with stop_at_commit("customer_risk"):
        analysis.exploratory_report(spark, empty_dir, output_dir)
    row_counts = dict(
        values(
            analysis.exploratory_report(spark, odd_dir, output_dir),
            "report",
            "row_count",
        )
    )
    assert len(row_counts) == 26
    for name, row_count in row_counts.items():
        report = read_output(spark, output_dir, name).toArrow()
        assert len(report) == row_count
        assert_same_rows(report, run_reference_query(odd_dir, name))


def test_customer_risk_respects_min_invoices_and_major_currencies(spark, odd_dir):
    inputs = run_reference_query(odd_dir, "monthly_model_inputs").to_pandas()
    jpy_counts = inputs[inputs.currency == "JPY"].groupby("customer_id").size()
    risk_df = analysis.customer_risk(
        spark, odd_dir, min_invoices=8, major_currencies=["JPY"]
    )
    assert 0 < (jpy_counts >= 8).sum() < len(jpy_counts)
    assert values(risk_df.where("scope = 'major'"), "customer_id", "invoices") == list(
        jpy_counts[jpy_counts >= 8].items()
    )
