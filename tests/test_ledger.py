"""Tests for the ledger against hand-calculated cases and a row-by-row reference implementation."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns
from duecast.jobs import preparation
from duecast.jobs.catalogue import JOBS
from duecast.operators.joins import HotKeys
from duecast.plans.daily import AuditedDailyPlan, DailyPlan
from duecast.receivables.features import with_features
from duecast.receivables.ledger import ledger_entries, payment_history
from duecast.receivables.outcomes import with_labels, with_outcomes
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.output import read_output
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    run_reference_query,
    invoice,
    make_payment,
    table,
    values,
    write_tables,
)

# Invoice ID -> (cleared date or None if open, payments).
INVOICE_PAYMENT_CASES = {
    1: ("02-10", [(100.0, "02-10")]),
    2: ("04-05", [(25.0, "01-20"), (75.0, "04-05")]),
    3: ("03-01", [(50.0, "03-01"), (50.0, "03-01")]),
    4: ("03-20", [(75.0, "01-25"), (50.0, "03-20")]),
    5: (None, []),
    6: ("02-20", [(99.996, "02-05"), (0.004, "02-20")]),
    7: (None, [(40.0, "02-01")]),
    8: ("04-30", [(None, "02-02"), (100.0, "04-30")]),
    9: (None, [(100.0, "03-10")]),
}


@pytest.fixture(scope="module")
def cases(spark):
    invoices = [
        invoice(invoice_id, cleared_date)
        for invoice_id, (cleared_date, _) in INVOICE_PAYMENT_CASES.items()
    ]
    payment_specs = [
        (invoice_id, *payment)
        for invoice_id, (_, payments) in INVOICE_PAYMENT_CASES.items()
        for payment in payments
    ]
    payments = [make_payment(seq, *spec) for seq, spec in enumerate(payment_specs)]
    return DailyPlan(
        table(spark, "invoices", invoices), table(spark, "invoice_payments", payments)
    )


def test_ledger_keeps_payments_that_increase_the_cumulative_paid_share(cases):
    assert values(
        cases.ledger, "invoice_id", "transaction_date", "amount_pmt_pct_cum"
    ) == [
        (1, day("02-10"), 1),
        (2, day("01-20"), 0.25),
        (2, day("04-05"), 1),
        (3, day("03-01"), 1),
        (4, day("01-25"), 0.75),
        (5, day("04-30"), 0),
        (6, day("02-05"), 1),
        (7, day("02-01"), 0.4),
        (8, day("04-30"), 1),
        (9, day("03-10"), 1),
    ]


def test_features_use_only_payments_before_the_forecast_date_and_labels_use_the_rest(
    cases,
):
    outcomes_df = with_columns(
        with_outcomes(cases.history), forecast_date="DATE '2020-02-01'"
    )
    labelled_df = with_labels(with_features(outcomes_df))
    assert values(
        labelled_df,
        "invoice_id",
        "remaining_inv_pct",
        "month_collected",
        "collected_per_month",
    ) == [
        (1, 1, 1, 1),
        (2, 0.75, 3, 0.25),
        (3, 1, 2, 0.5),
        (4, 0.25, 2, 0),
        (5, 1, 3, 0),
        (6, 1, 1, 1),
        (7, 1, 3, pytest.approx(0.4 / 3)),
        (8, 1, 3, 1 / 3),
        (9, 1, 2, 0.5),
    ]


def test_open_features_as_of_a_given_date(cases):
    assert values(
        cases.open_features(day("02-02")), "invoice_id", "remaining_inv_pct"
    ) == [(5, 1), (7, 0.6), (9, 1)]
    assert cases.open_features(day("01-14")).count() == 0


def compute_expected_entries(payments):
    """Return each payment's sequence, number, cumulative paid share and drop reason, assuming $100 invoices."""
    entries = []
    for invoice_id in {row["invoice_id"] for row in payments}:
        invoice_payments = [row for row in payments if row["invoice_id"] == invoice_id]
        invoice_payments.sort(
            key=lambda row: (row["transaction_date"], row["payment_seq"])
        )
        running_total, cumulative_shares = 0.0, []
        for row in invoice_payments:
            running_total += row["amount"] / 100
            cumulative_shares.append(round(running_total * 10_000) / 10_000)
        last_per_day = {
            row["transaction_date"]: index
            for index, row in enumerate(invoice_payments)
            if cumulative_shares[index] <= 1
        }.values()
        first_per_share = {
            cumulative_shares[index]: index for index in reversed(last_per_day)
        }.values()
        for index, row in enumerate(invoice_payments):
            reasons = {
                "overpayment": cumulative_shares[index] > 1,
                "same_day": index not in last_per_day,
                "no_progress": index not in first_per_share,
            }
            reason = next((name for name, applies in reasons.items() if applies), None)
            entries.append(
                (row["payment_seq"], index + 1, cumulative_shares[index], reason)
            )
    return sorted(entries)


def compute_actual_entries(
    spark, payments, plan_settings=DEFAULT_SETTINGS, num_partitions=3
):
    invoices_df = table(spark, "invoices", map(invoice, range(5)))
    plan = DailyPlan(
        invoices_df,
        table(spark, "invoice_payments", payments).repartition(num_partitions),
        plan_settings,
    )
    entries_df = ledger_entries(
        plan.clean_invoices, plan.payments, plan.hot_invoices
    ).filter("payment_seq IS NOT NULL")
    return values(
        entries_df, "payment_seq", "payment_number", "amount_pmt_pct_cum", "drop_reason"
    )


AMOUNTS = st.sampled_from([0.001, 0.005, 0.015, 10.0, 33.335, 50.0, 99.995, 100.0])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), AMOUNTS, st.integers(1, 6)),
        min_size=10,
        max_size=40,
    )
)
def test_entries_match_the_reference_implementation(spark, payment_specs):
    payments = [
        make_payment(seq, invoice_id, amount, f"02-0{day_of_month}")
        for seq, (invoice_id, amount, day_of_month) in enumerate(payment_specs)
    ]
    assert compute_actual_entries(spark, payments) == compute_expected_entries(payments)


def make_skewed_payments(amounts):
    """Generate 400 payments over 40 days for invoice 0, 300 on one day for invoice 1, and a few for the rest."""
    rng = random.Random(3)
    payment_specs = (
        [(0, rng.randrange(40)) for _ in range(400)]
        + [(1, 5)] * 300
        + [(2, 1), (2, 2), (3, 9)]
    )
    rng.shuffle(payment_specs)
    return [
        make_payment(
            seq, invoice_id, rng.choice(amounts), str(day("02-01") + timedelta(offset))
        )
        for seq, (invoice_id, offset) in enumerate(payment_specs)
    ]


def test_skew_handling_does_not_change_results(spark, many_tasks):
    payments = make_skewed_payments([0.00001, 0.00002, 0.00003, 1.2500001])
    expected = compute_expected_entries(payments)
    assert {reason for *_, reason in expected} == {
        None,
        "overpayment",
        "same_day",
        "no_progress",
    }
    assert (
        compute_actual_entries(spark, payments, Settings(payments_per_task=16))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_partitioned_cumulative_sum_rounds_ties_like_a_sequential_sum(
    spark, many_tasks, partitions
):
    payments = make_skewed_payments([0.005, 0.015, 0.335])
    assert compute_actual_entries(
        spark, payments, Settings(payments_per_task=16), partitions
    ) == compute_expected_entries(payments)


@pytest.mark.parametrize(
    "name",
    ["payment_ledger", "dropped_payments", "monthly_ledger", "payment_behaviour"],
)
def test_jobs_match_reference_queries_on_skewed_data(spark, tmp_path, name):
    invalid_payments = [
        make_payment(1000 + seq, 4, 1.0, "02-02", company_id=9) for seq in range(20)
    ]
    payments = [
        *make_skewed_payments([0.00001, 0.7500001]),
        *invalid_payments,
        make_payment(2000, 3, 1.0, "04-01"),
    ]
    data_dir = write_tables(
        tmp_path, invoices=map(invoice, range(6)), invoice_payments=payments
    )
    actual_df = JOBS[name](spark, data_dir, settings=Settings(payments_per_task=16))
    assert_same_rows(actual_df.toArrow(), run_reference_query(data_dir, name))


def test_quarantine_is_independent_of_the_hot_key_threshold(spark, odd_dir):
    expected = DailyPlan.read(spark, odd_dir)
    for threshold in (2, 1000):
        actual = AuditedDailyPlan.read(
            spark, odd_dir, Settings(payments_per_task=threshold)
        )
        assert_same_rows(
            actual.invalid_payments.toArrow(), expected.invalid_payments.toArrow()
        )
        assert_same_rows(actual.ledger.toArrow(), expected.ledger.toArrow())


def test_history_is_unchanged_when_hot_keys_exceed_the_broadcast_limit(spark, odd_dir):
    plan = DailyPlan.read(spark, odd_dir)
    salted_keys = HotKeys.find(plan.payments, ["invoice_id"], 2, max_bytes=0)
    actual_df, expected_df = (
        payment_history(plan.clean_invoices, plan.payments, hot_keys)
        for hot_keys in (salted_keys, plan.hot_invoices)
    )
    assert salted_keys.count > 10
    assert collect_by_key(actual_df, "invoice_id") == collect_by_key(
        expected_df, "invoice_id"
    )


def test_invalid_rows_are_quarantined_with_their_reasons(spark, tmp_path, output_dir):
    invoices = [
        invoice(1),
        invoice(2, amount_inv=float("nan"), currency=None),
        invoice(3, due_date=None),
    ]
    payments = [
        make_payment(1, 1, 100.0, "02-01"),
        make_payment(2, 1, 101.0, "02-01", company_id=2),
        make_payment(3, 99, 5.0, "02-01"),
        make_payment(4, 1, -5.0, None),
        make_payment(5, 1, None, "02-01"),
    ]
    data_dir = write_tables(
        tmp_path / "data", invoices=invoices, invoice_payments=payments
    )
    for _ in range(2):
        assert values(
            preparation.payment_ledger(spark, data_dir, output_dir), "payment_seq"
        ) == [1]
    assert values(
        read_output(spark, output_dir, "quarantined_invoices"), "id", "reasons"
    ) == [(2, ["missing_amount", "missing_currency"])]
    assert values(
        read_output(spark, output_dir, "quarantined_payments"), "payment_seq", "reasons"
    ) == [
        (2, ["payment_exceeds_invoice", "company_mismatch"]),
        (3, ["unknown_invoice"]),
        (4, ["missing_transaction_date", "amount_not_positive"]),
    ]
    audit_df = read_output(spark, output_dir, "filter_audit")
    assert audit_df.count() == 8
    assert values(
        audit_df.filter("step_num = 1"),
        "dataset",
        "rows_applied_to",
        "share_filtered_at_step",
    ) == [
        ("invoices", 2, 0.5),
        ("payments", 2, 0.5),
    ]


def test_strict_ledger_fails_on_invalid_rows_and_preserves_previous_output(
    spark, tmp_path, odd_dir, output_dir
):
    valid_dir = write_tables(
        tmp_path / "data",
        invoices=[invoice(1)],
        invoice_payments=[make_payment(1, 1, 100.0, "02-01")],
    )
    assert (
        preparation.payment_ledger(spark, valid_dir, output_dir, strict=True).count()
        == 1
    )
    with pytest.raises(DataQualityError, match="invalid rows"):
        preparation.payment_ledger(spark, odd_dir, output_dir, strict=True)
    assert read_output(spark, output_dir, "ledger").count() == 1


def test_cleaning_thresholds_are_configurable(spark, tmp_path):
    invoices = [
        invoice(invoice_id, root_exchange_rate_value=rate)
        for invoice_id, rate in enumerate([0.69, 0.7, 1.3, 1.31])
    ]
    data_dir = write_tables(tmp_path, invoices=invoices)

    def get_clean_invoice_ids(**overrides):
        return values(
            preparation.clean_invoices(
                spark, data_dir, settings=replace(DEFAULT_SETTINGS, **overrides)
            ),
            "invoice_id",
        )

    assert get_clean_invoice_ids() == [1, 2]
    assert get_clean_invoice_ids(usd_rate_band=(0.5, 1.0)) == [0, 1]
    assert (
        get_clean_invoice_ids(max_months_allowed=0)
        == get_clean_invoice_ids(max_months_to_clear=2)
        == get_clean_invoice_ids(earliest_due_date=day("03-01"))
        == []
    )
