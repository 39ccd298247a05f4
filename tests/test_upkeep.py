"""Test that incremental and streaming tables match batch results regardless of ordering, batching and failures."""

import random
from datetime import datetime

import pytest

from duecast.jobs import upkeep
from duecast.jobs.catalogue import JOBS
from duecast.operators.joins import filter_by_keys_null_safe
from duecast.sources.inputs import stream_table
from duecast.storage.scratch import materialize
from duecast.streaming.payments import MonthlyCash
from duecast.streaming.stores import InvoiceStore, LedgerStore
from tests.odd_books import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    day,
    run_reference_query,
    invoice,
    make_payment,
    table,
    update,
    values,
    version,
    write_tables,
)


def test_stale_update_does_not_overwrite_newer_record(spark, location, stop_at_commit):
    store = InvoiceStore(location / "invoices")
    store.start_from(table(spark, "invoices", [invoice(1), invoice(2)]))
    newer_df = table(
        spark,
        "invoice_updates",
        [update(1, 9, amount_inv=None), update(3, 5, amount_inv=3.0)] * 2,
    )
    older_df = table(
        spark,
        "invoice_updates",
        [update(1, 2, amount_inv=7.0), update(3, 6, amount_inv=4.0)],
    )
    with stop_at_commit("invoices"):
        store.merge(newer_df)
    assert values(store.read(), "id", "amount_inv") == [(1, 100), (2, 100)]
    for updates_df in (newer_df, older_df, newer_df):
        store.merge(updates_df)
    assert values(store.read(), "id", "amount_inv") == [(1, None), (2, 100), (3, 4)]


def test_batches_insert_update_and_delete_ledger_rows(spark, location, stop_at_commit):
    def read_cumulative_paid_pcts():
        return values(
            store.read(), "invoice_id", "transaction_date", "amount_pmt_pct_cum"
        )

    store = LedgerStore(location)
    initial_payments = [
        make_payment(1, 1, 50.0, "03-01"),
        make_payment(2, 2, 10.0, "04-01"),
        make_payment(3, 4, 20.0, "02-02"),
    ]
    store.start_from(
        table(spark, "invoices", map(invoice, (1, 2, 3))),
        table(spark, "invoice_payments", initial_payments),
    )
    initial_rows = [
        (1, day("03-01"), 0.5),
        (2, day("04-01"), 0.1),
        (3, day("04-01"), 0),
    ]
    assert read_cumulative_paid_pcts() == initial_rows

    late_payments_df = table(
        spark, "invoice_payments", [make_payment(4, 1, 25.0, "02-01")]
    )
    updates_df = table(
        spark, "invoice_updates", [update(2, 1, due_date=None), update(4, 1)]
    )
    with stop_at_commit("history"):
        store.apply("june", late_payments_df, updates_df)
    assert (read_cumulative_paid_pcts(), store.deliveries) == (initial_rows, [])
    for batch_name in ("june", "june", "june, sent again"):
        store.apply(batch_name, late_payments_df, updates_df)
    assert store.deliveries == ["june", "june, sent again"]
    assert read_cumulative_paid_pcts() == [
        (1, day("02-01"), 0.25),
        (1, day("03-01"), 0.75),
        (3, day("03-01"), 0),
        (4, day("02-02"), 0.2),
    ]


def test_incremental_ledger_is_independent_of_batch_boundaries(
    spark, odd_dir, output_dir
):
    batch_start_dates = [day("03-01"), day("09-15"), day("2021-02-01")]
    for _ in range(2):
        actual_df = upkeep.incremental_ledger(
            spark, odd_dir, output_dir, delivery_starts=batch_start_dates
        )
        assert_same_rows(
            actual_df.toArrow(), run_reference_query(odd_dir, "incremental_ledger")
        )


def test_new_files_are_ingested_regardless_of_received_at(
    spark, tmp_path, output_dir, location, stop_at_commit
):
    def make_received_payment(seq, month):
        return make_payment(
            seq,
            seq % 3,
            1.0,
            f"03-{seq:02d}",
            received_at=month and datetime(2021, month, 9),
        )

    def run_and_verify(expected_payment_count):
        actual_df = upkeep.incremental_ledger(spark, data_dir, output_dir)
        assert_same_rows(
            actual_df.toArrow(), run_reference_query(data_dir, "payment_ledger")
        )
        stored_df = LedgerStore(location / "current_ledger").payments.read()
        assert values(stored_df, "payment_seq") == list(
            range(1, expected_payment_count + 1)
        )

    initial_payments = [
        make_received_payment(1, 3),
        make_received_payment(2, 4),
        make_received_payment(3, 6),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        invoices=map(invoice, range(3)),
        invoice_payments=initial_payments,
    )
    run_and_verify(3)
    add_file(
        data_dir,
        "invoice_payments",
        [
            make_received_payment(4, None),
            make_received_payment(5, 3),
            make_received_payment(6, 4),
            make_received_payment(7, 6),
        ],
    )
    run_and_verify(7)
    add_file(data_dir, "invoice_payments", [make_received_payment(8, None)])
    with stop_at_commit("history"):
        upkeep.incremental_ledger(spark, data_dir, output_dir)
    add_file(data_dir, "invoice_payments", [make_received_payment(9, 4)])
    run_and_verify(9)
    dirs_before_rerun = (location / "current_ledger" / "payments").child_names()
    run_and_verify(9)
    assert (location / "current_ledger" / "payments").child_names() == dirs_before_rerun


@pytest.mark.parametrize("stopped_table", ["history", "predictions"])
def test_open_forecast_recovers_from_commit_failure(
    spark, tmp_path, output_dir, stop_at_commit, stopped_table
):
    tables = generate_edge_case_tables()
    source_tables = ("invoice_payments", "invoice_updates")
    shuffled_tables = {
        name: random.Random(7).sample(tables[name], len(tables[name]))
        for name in source_tables
    }
    data_dir = write_tables(
        tmp_path / "data",
        **tables | {name: rows[0::2] for name, rows in shuffled_tables.items()},
    )
    with stop_at_commit(stopped_table, after=stopped_table == "history"):
        upkeep.stream_open_forecast(spark, data_dir, output_dir)
    for name, rows in shuffled_tables.items():
        add_file(data_dir, name, rows[1::2])
    actual = upkeep.stream_open_forecast(spark, data_dir, output_dir).toArrow()
    assert len(actual) > 0
    assert_same_rows(actual, run_reference_query(data_dir, "stream_open_forecast"))


def test_open_forecast_adds_removes_and_ages_invoices(spark, tmp_path, output_dir):
    def run_forecast():
        forecast_df = upkeep.stream_open_forecast(spark, data_dir, output_dir)
        return values(
            forecast_df,
            "invoice_id",
            "forecast_date",
            "months_open",
            "remaining_usd",
            "predicted_month",
        )

    tables = {
        "invoices": [invoice(1, None), invoice(2, None)],
        "model_versions": [version(1, 0.1, intercept=0.5)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    assert run_forecast() == []
    add_file(
        data_dir,
        "invoice_payments",
        [make_payment(1, 3, 25.0, "02-01"), make_payment(2, None, None, "03-10")],
    )
    assert run_forecast() == [
        (1, day("03-10"), 3, 100, 2),
        (2, day("03-10"), 3, 100, 2),
    ]
    add_file(data_dir, "invoice_updates", [update(2, 1), update(3, 2, None)])
    assert run_forecast() == [
        (1, day("2021-06-02"), 13, 100, 2),
        (3, day("2021-06-02"), 13, 75, 2),
    ]


# Maps each streaming job to its source table and the last table it commits.
STREAMS = {
    "stream_payment_screening": ("invoice_payments", "quarantine"),
    "stream_invoice_balances": ("invoice_payments", "balances"),
    "stream_monthly_cash": ("invoice_payments", "months"),
    "stream_open_receivables": ("invoice_updates", "invoices"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_batches_and_commit_failure(
    spark, tmp_path, output_dir, stop_at_commit, name
):
    source_table, last_table = STREAMS[name]
    tables = generate_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(5).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables, **{source_table: rows[0::3]})
    add_file(data_dir, source_table, rows[1::3])
    with stop_at_commit(last_table, after=1):
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
    add_file(data_dir, source_table, rows[2::3])
    for _ in range(2):
        actual_df = JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
        assert_same_rows(actual_df.toArrow(), run_reference_query(data_dir, name))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_source_files_returns_no_rows(spark, tmp_path, name):
    add_file(tmp_path, "invoices", [invoice(1)])
    (tmp_path / f"{STREAMS[name][0]}.parquet").mkdir()
    assert JOBS[name](spark, str(tmp_path)).count() == 0


def test_running_stream_processes_late_arriving_payments(spark, tmp_path, location):
    data_dir = write_tables(
        tmp_path / "data", invoice_payments=[make_payment(1, 1, 10.0, "2021-03-01")]
    )
    stream = MonthlyCash(location)
    query = stream.start(
        stream_table(spark, data_dir, "invoice_payments"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_file(
            data_dir,
            "invoice_payments",
            [
                make_payment(2, 1, 5.0, "2021-03-09"),
                make_payment(3, 1, 1.0, "2012-01-09"),
            ],
        )
        while stream.months.notes["batch_id"] == 0:
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        stream.months.read(),
        "transaction_month",
        "payments",
        "invoices_paid",
        "paid_usd",
    ) == [
        (day("2012-01-01"), 1, 1, 1),
        (day("2021-03-01"), 2, 1, 15),
    ]


def test_backdated_payment_reverts_collected_status(spark, tmp_path, output_dir):
    def compute_balances():
        balances_df = upkeep.stream_invoice_balances(spark, data_dir, output_dir)
        return values(
            balances_df,
            "payments",
            "amount_pmt_pct_cum",
            "collected_date",
            "remaining_usd",
        )

    data_dir = write_tables(
        tmp_path / "data",
        invoices=[invoice(1)],
        invoice_payments=[make_payment(1, 1, 100.0, "03-01")],
    )
    assert compute_balances() == [(1, 1, day("03-01"), 0)]
    add_file(data_dir, "invoice_payments", [make_payment(2, 1, 25.0, "02-01")])
    assert compute_balances() == [(2, 0.25, None, 75)]


def test_company_without_open_invoices_is_removed_from_totals(
    spark, tmp_path, output_dir
):
    def compute_totals():
        return values(
            upkeep.stream_open_receivables(spark, data_dir, output_dir),
            "company_id",
            "open_invoices",
        )

    data_dir = write_tables(
        tmp_path / "data", invoices=[invoice(i, None, company_id=i) for i in (1, 2, 3)]
    )
    assert compute_totals() == [(1, 1), (2, 1), (3, 1)]
    add_file(
        data_dir,
        "invoice_updates",
        [update(1, 5, None, company_id=2), update(3, 5, company_id=3)],
    )
    assert compute_totals() == [(2, 2)]
    add_file(data_dir, "invoice_updates", [update(3, 4, None, company_id=3)])
    assert compute_totals() == [(2, 2)]


@pytest.mark.parametrize(
    ("how", "expected"), [("left_semi", [0, 1, None]), ("left_anti", [-1])]
)
def test_many_changed_keys_in_small_files_are_not_broadcast(
    spark, capsys, how, expected
):
    changed_keys_df = materialize(
        spark.range(2_000_000).selectExpr("nullif(id DIV 1000, 7) AS id")
    )
    filtered_df = filter_by_keys_null_safe(
        spark.range(-1, 3).selectExpr("nullif(id, 2) AS id"),
        changed_keys_df,
        ["id"],
        how,
    )
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert values(filtered_df, "id") == expected


def test_ledger_writes_no_changes_for_invoices_never_in_scope(spark, location):
    store = LedgerStore(location, scope="status = 'OPEN'")
    invoices = [invoice(0, None), invoice(1, None), *map(invoice, range(2, 30))]
    store.start_from(
        table(spark, "invoices", invoices), table(spark, "invoice_payments", [])
    )
    payments_df = table(
        spark,
        "invoice_payments",
        [make_payment(i, i, 10.0, "02-01") for i in range(40)],
    )
    store.merge(
        payments_df,
        table(spark, "invoice_updates", [update(1, 1), update(2, 1, None)]),
        {},
    )
    assert values(store.read_history(), "invoice_id", "final_level") == [
        (0, 0.1),
        (2, 0.1),
    ]
    written_df = spark.read.schema("invoice_id long").parquet(
        *store.history.read().inputFiles()
    )
    assert set(values(written_df, "invoice_id")) == {0, 1, 2}
