"""Test jobs against hand-calculated results on small datasets that cover the rules' boundary cases."""

import hashlib
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count, islice
from statistics import stdev

import pytest

from duecast.jobs.catalogue import JOBS
from duecast.storage.output import read_output
from tests.support import (
    collect_by_key,
    day,
    invoice,
    make_payment,
    values,
    version,
    write_tables,
)


def find_ids_with_draw_remainder(remainder, num_ids):
    """Return IDs whose sampling hash modulo 60 is `remainder`. For up to six months, 0 selects the first and 59 the last."""
    id_hashes = (
        (invoice_id, int(hashlib.md5(f"42:{invoice_id}".encode()).hexdigest()[:15], 16))
        for invoice_id in count(1)
    )
    return islice(
        (
            invoice_id
            for invoice_id, hash_value in id_hashes
            if hash_value % 60 == remainder
        ),
        num_ids,
    )


PROMPT, PART_PAID, RECENT, SAME_MONTH = find_ids_with_draw_remainder(0, 4)
LATE, WRITTEN_OFF = find_ids_with_draw_remainder(59, 2)
JAN, FEB, MAR, APR, MAY, JUN, JUL = (day(f"{month:02d}-01") for month in range(1, 8))


def make_dated_invoice(invoice_id, issued, due, cleared, **overrides):
    dates = {
        "invoice_date": day(issued),
        "due_date": day(due),
        "cleared_date": day(cleared),
    }
    return invoice(invoice_id, cleared, **dates, **overrides)


SECOND_COMPANY_OVERRIDES = {"company_id": 2, "customer_id": 3}
EUR_OVERRIDES = {"currency": "EUR", "root_exchange_rate_value": 2.0}

# June is the incomplete month. The model predicts month 2 for invoices due immediately, and null for the rest.
SIX_INVOICES_INPUT = {
    "invoices": [
        make_dated_invoice(PROMPT, "01-15", "02-14", "02-10"),
        make_dated_invoice(LATE, "01-15", "02-14", "04-05", amount_inv=200.0),
        make_dated_invoice(PART_PAID, "02-01", "03-01", None, customer_id=2),
        make_dated_invoice(
            WRITTEN_OFF,
            "03-10",
            "03-31",
            "04-15",
            amount_inv=50.0,
            **EUR_OVERRIDES,
            **SECOND_COMPANY_OVERRIDES,
        ),
        make_dated_invoice(
            RECENT, "05-20", "07-01", None, amount_inv=275.0, **SECOND_COMPANY_OVERRIDES
        ),
        make_dated_invoice(
            SAME_MONTH,
            "05-01",
            "05-31",
            "05-02",
            root_exchange_rate_value=1.25,
            **SECOND_COMPANY_OVERRIDES,
        ),
    ],
    "invoice_payments": [
        make_payment(1, LATE, 50.0, "01-31"),
        make_payment(2, PROMPT, 100.0, "02-10"),
        make_payment(3, PART_PAID, 40.0, "03-01"),
        make_payment(4, LATE, 150.0, "04-01"),
        make_payment(
            5, SAME_MONTH, 100.0, "05-02", company_id=2, converted_amount=130.0
        ),
        make_payment(6, RECENT, 55.0, "06-03", company_id=2),
    ],
    "model_versions": [version(1, 0.1, intercept=-0.5, due_per_month=1.0)],
}

ISSUED = [(JAN, 2), (FEB, 1), (MAR, 1), (MAY, 2)]
DUE = [(FEB, 2), (MAR, 2), (MAY, 1), (JUL, 1)]

# Maps each job to the columns to compare (all columns if empty) and the expected rows.
SIX_INVOICES_EXPECTED = {
    "clean_invoices_monthly": (
        "invoice_id cleared_month final_month_open months_allowed months_to_clear converted_amount_inv",
        [
            (PROMPT, FEB, FEB, 1, 1, 100),
            (LATE, APR, APR, 1, 3, 200),
            (PART_PAID, None, MAY, 1, None, 100),
            (WRITTEN_OFF, APR, APR, 0, 1, 100),
            (RECENT, None, MAY, 2, None, 275),
            (SAME_MONTH, MAY, MAY, 0, 0, 125),
        ],
    ),
    "monthly_ledger": (
        "invoice_id transaction_month amount_pmt_pct_cum collected_month",
        [
            (PROMPT, FEB, 1, FEB),
            (LATE, JAN, 0.25, None),
            (LATE, APR, 1, APR),
            (PART_PAID, MAR, 0.4, None),
            (WRITTEN_OFF, None, 0, None),
            (RECENT, None, 0, None),
            (SAME_MONTH, MAY, 1, MAY),
        ],
    ),
    "monthly_model_inputs": (
        "invoice_id forecast_month inv_pct_of_company_total prior_remaining_inv_pct months_open month_due "
        "due_per_month final_remaining_inv_pct months_to_final_state collected_per_month",
        [
            (PROMPT, JAN, 0.25, 1, 1, 2, 0.5, 0, 2, 0.5),
            (LATE, APR, 0.5, 0.75, 4, -1, 1, 0, 1, 0.75),
            (PART_PAID, FEB, 0.25, 1, 1, 2, 0.5, 0.6, 4, 0.1),
            (WRITTEN_OFF, APR, 0.2, 1, 2, 0, 1, 1, 1, 0),
            (RECENT, MAY, 0.55, 1, 1, 3, 1 / 3, 1, 1, 0),
            (SAME_MONTH, MAY, 0.25, 1, 1, 1, 1, 0, 1, 1),
        ],
    ),
    "monthly_open_balance": (
        "",
        [
            (1, JAN, 2, 300, 0),
            (1, FEB, 3, 350, 0),
            (1, MAR, 2, 250, 150),
            (1, APR, 2, 210, 210),
            (1, MAY, 1, 60, 60),
            (1, JUN, 1, 60, 60),
            (2, MAR, 1, 100, 0),
            (2, APR, 1, 100, 100),
            (2, MAY, 2, 400, 0),
            (2, JUN, 1, 275, 0),
        ],
    ),
    "rolling_cash_backtest": (
        "",
        [
            (JAN, 1, 0, 50, None),
            (FEB, 1, 250, 100, 0.6),
            (MAR, 2, 350, 40, 310 / 350),
            (APR, 2, 310, 150, 160 / 310),
            (MAY, 2, 185, 125, 60 / 185),
        ],
    ),
    "cash_due_vs_paid": ("", [(FEB, 300, 100, 200, 2 / 3), (MAR, 200, 40, 160, 0.8)]),
    "cash_gap_summary": ("", [(2, 11 / 15, 11 / 15, 180, 180)]),
    "open_cash_by_due_month": ("", [(1, 1, 1, 60), (2, 2, 1, 275)]),
    "company_cash_forecast": ("", [(1, 2, 1, 60, 60), (2, None, 1, 275, None)]),
    "forecast_distribution": ("", [(2, 1)]),
    "company_forecast_error": ("", [(2, 1, 0, 0, 0, 2)]),
    "due_date_buckets": ("", [(1, 0.25, 0.25), (3, 0.55, None)]),
    "payment_behaviour": ("", [(7, 1 / 7, 0, 0, 0.6, 0.68, 0.25, 0)]),
    "cleared_vs_collected": ("", [(False, 3, 1 / 3, 1, 1), (True, 3, 1, 4 / 3, 2 / 3)]),
    "collection_rates": ("", [(6, 0.5, 4, 0.75, 0.75)]),
    "collection_speed": (
        "",
        [(-1, 1, 0.75), (0, 1, 0), (1, 1, 1), (2, 2, 0.3), (3, 1, 0)],
    ),
    "collection_trend": (
        "",
        [
            (FEB, 2, 0.625, 0.75, 0),
            (MAR, 2, 0.05, 0.75, 1),
            (MAY, 1, 1, 1, 0),
            (JUL, 1, 0, 1 / 3, 1),
        ],
    ),
    "currency_stats": (
        "",
        [
            ("EUR", 1, 0, None, 1, 1),
            ("USD", 5, 0.47, stdev([0.5, 0.75, 0.1, 0, 1]), 0.4, 2),
        ],
    ),
    "customer_averages": (
        "",
        [
            (1, 2, 1, 150, 0.375, 0.875, 0, 2.5, 0.5, 0.75, 1.5, 0.625, 0),
            (2, 1, 1, 100, 0.25, 1, 0.6, 1, 2, 0.5, 4, 0.1, 1),
            (
                3,
                3,
                2 / 3,
                425 / 3,
                1 / 3,
                1,
                2 / 3,
                4 / 3,
                4 / 3,
                7 / 9,
                1,
                1 / 3,
                2 / 3,
            ),
        ],
    ),
    "date_coverage": ("", [(JAN, MAY, 6, 1 / 6, 0)]),
    "fx_spread": (
        "",
        [
            *(("invoice_month", month, 1, 1, 1, 1) for month in (JAN, FEB)),
            ("invoice_month", MAY, 1, 1.25, 1.25, 3),
            *(("cleared_month", month, 1, 1, 1, 1) for month in (FEB, APR)),
            ("cleared_month", MAY, 1.25, 1.25, 1, 1),
        ],
    ),
    "monthly_invoice_volume": (
        "",
        [
            *(
                (basis, *volume)
                for basis in ("raw_invoice_month", "invoice_month")
                for volume in ISSUED
            ),
            *(
                (basis, *volume)
                for basis in ("raw_due_month", "due_month")
                for volume in DUE
            ),
            *(
                ("forecast_month", *volume)
                for volume in [(JAN, 1), (FEB, 1), (APR, 2), (MAY, 2)]
            ),
        ],
    ),
    "stage_totals": (
        "",
        [
            *(
                (stage, 6, 6, None, None)
                for stage in ("invoices", "clean_invoices", "clean_invoices_monthly")
            ),
            *(
                (stage, 6, 5, None, None)
                for stage in ("invoice_payments", "clean_payments")
            ),
            *(
                (stage, 7, 6, None, None)
                for stage in ("payment_ledger", "monthly_ledger")
            ),
            ("invoice_outcomes", 2, 2, None, None),
            ("training_set", 2, 2, 1, 2),
            ("monthly_model_inputs", 6, 6, 2, None),
        ],
    ),
}

# Invoices 1 and 2 define the collection date range. Each other invoice tests one side of a rule's boundary.
INCONSISTENT_INPUT = {
    "invoices": [
        make_dated_invoice(1, "01-10", "02-10", "01-10"),
        make_dated_invoice(2, "05-20", "06-20", "05-20"),
        make_dated_invoice(3, "01-09", "02-09", "02-01"),
        make_dated_invoice(4, "05-21", "06-21", "06-01"),
        make_dated_invoice(5, "02-02", "03-02", "03-01"),
        make_dated_invoice(6, "02-01", "03-01", "03-01"),
        make_dated_invoice(7, "02-01", "03-01", "03-30"),
        make_dated_invoice(8, "02-01", "03-01", "03-31"),
        make_dated_invoice(9, "02-01", "03-01", None),
        make_dated_invoice(10, "02-01", "03-01", "03-01", currency="NZD"),
        make_dated_invoice(11, "02-01", "03-01", "03-01", currency="nzd"),
        make_dated_invoice(12, "02-01", "03-01", "03-01", status="cleared"),
    ],
    "invoice_payments": [
        make_payment(1, 1, 100.0, "01-10"),
        make_payment(2, 2, 100.0, "05-20"),
        make_payment(3, 4, 1.0, "06-01"),
        make_payment(4, 5, 100.0, "02-01"),
        make_payment(5, 6, 100.0, "01-31"),
        make_payment(6, 7, 100.0, "03-31"),
        make_payment(7, 8, 30.0, "02-05"),
        make_payment(8, 8, 70.0, "04-01"),
        make_payment(9, 9, 100.0, "03-01"),
        make_payment(10, 12, 100.0, "03-01"),
    ],
}

INCONSISTENT_EXPECTED = {
    "invoice_outcomes": (
        "invoice_id final_remaining_inv_pct",
        [(1, 0), (2, 0), (11, 1)],
    ),
    "monthly_ledger": (
        "invoice_id amount_pmt_pct_cum",
        [
            (1, 1),
            (2, 1),
            (3, 0),
            (4, 0),
            (5, 1),
            (7, 1),
            (8, 0.3),
            (10, 0),
            (11, 0),
            (12, 1),
        ],
    ),
    "payment_behaviour": ("share_collected_early", [(1 / 13,)]),
}

# Input for jobs that read raw data without cleaning it first.
RAW_INPUT = {
    "invoices": [
        invoice(1),
        invoice(2, None, currency="usd", invoice_date=day("02-01")),
        invoice(3, None, company_id=2, due_date=None),
        invoice(
            4,
            status=None,
            cleared_date=None,
            company_id=None,
            customer_id=2,
            account_id=None,
        ),
    ],
    "invoice_payments": [
        make_payment(1, 1, 10.0, "02-01", root_exchange_rate_value=2.0),
        make_payment(2, 1, -10.0, "02-29", converted_amount=0.0),
        make_payment(3, 2, None, "03-01"),
        make_payment(4, 9, 5.0, "03-05"),
        make_payment(5, 9, 5.0, None),
        make_payment(6, None, 5.0, "03-09", converted_amount=float("inf")),
    ],
}

RAW_EXPECTED = {
    "orphan_payments": ("", [(9, 2, day("03-05"), day("03-05"))]),
    "fx_reconciliation": ("", [(4, 10, 1)]),
    "sentinel_date_audit": (
        "",
        [
            ("OPEN", day("2022-01-01"), 2, day("01-15"), day("02-01")),
            (None, None, 1, day("01-15"), day("01-15")),
        ],
    ),
    "key_multiplicity": (
        "",
        [
            ("invoices_per_id", 1, 4, 1),
            ("payments_per_invoice", 1, 2, 0.5),
            ("payments_per_invoice", 2, 2, 0.5),
        ],
    ),
    "entity_cardinality": ("", [(1, 2, 1, 1, 1, 2, 1), (2, 1, 1, 0, 1, 1, 1)]),
    "relationship_cardinality": (
        "",
        [
            ("companies_per_customer", 2, 1),
            ("companies_per_customer", 0, 1),
            ("currencies_per_customer", 2, 1),
            ("currencies_per_customer", 1, 1),
            ("companies_per_account", 2, 1),
        ],
    ),
    "unpaid_invoice_share": ("", [(4, 2, 0.5)]),
    "value_distribution": (
        "measure position value_text invoice_share",
        [
            *(
                ("status", *ranked_row)
                for ranked_row in [
                    (1, "OPEN", 0.5),
                    (2, "CLEARED", 0.25),
                    (3, None, 0.25),
                ]
            ),
            *(
                ("months_allowed", *ranked_row)
                for ranked_row in [(1, "1", 0.5), (2, "0", 0.25), (3, None, 0.25)]
            ),
            *(
                ("months_to_clear", rank, text, 0.25)
                for rank, text in enumerate(["23", "24", "3", None], start=1)
            ),
        ],
    ),
    "monthly_payment_volume": ("", [(FEB, 1, 2), (MAR, 2, 3)]),
}

# The earliest and latest months contain only orphan payments, which narrows the range of complete months.
BOUNDARY_ORPHANS_INPUT = {
    "invoices": [invoice(1)],
    "invoice_payments": [
        make_payment(
            i,
            1 if 2 <= i <= 18 and i != 17 else 9,
            1.0,
            f"{2020 + i // 12}-{i % 12 + 1:02d}-05",
        )
        for i in range(24)
    ],
}

BOUNDARY_ORPHANS_EXPECTED = {
    "date_coverage": ("first_month last_month", [(MAR, day("2021-05-01"))])
}

SCENARIOS = {
    "six invoices": (SIX_INVOICES_INPUT, SIX_INVOICES_EXPECTED),
    "contradictions": (INCONSISTENT_INPUT, INCONSISTENT_EXPECTED),
    "raw": (RAW_INPUT, RAW_EXPECTED),
    "orphans at the edges": (BOUNDARY_ORPHANS_INPUT, BOUNDARY_ORPHANS_EXPECTED),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        scenario: write_tables(tmp_path_factory.mktemp("book"), **tables)
        for scenario, (tables, _) in SCENARIOS.items()
    }


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run the jobs concurrently, since they spend most of their time waiting."""

    def run_job(scenario, job_name, columns):
        df = JOBS[job_name](spark, folders[scenario])
        return [
            tuple(row) for row in df.select(columns.split() or df.columns).collect()
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {
            (scenario, job_name): pool.submit(run_job, scenario, job_name, columns)
            for scenario, (_, jobs) in SCENARIOS.items()
            for job_name, (columns, _) in jobs.items()
        }


@pytest.mark.parametrize(
    ("book", "name"),
    [(scenario, name) for scenario, (_, jobs) in SCENARIOS.items() for name in jobs],
)
def test_job_output_matches_hand_calculated_rows(results, book, name):
    def normalize_rows(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert normalize_rows(results[book, name].result()) == normalize_rows(
        SCENARIOS[book][1][name][1]
    )


def test_filter_audit_records_row_count_per_outcome_rule(spark, folders, output_dir):
    JOBS["invoice_outcomes"](spark, folders["contradictions"], output_dir)
    audit_rows = values(
        read_output(spark, output_dir, "filter_audit"), "step_num", "rows_applied_to"
    )
    assert audit_rows == [(1, 12), (2, 10), (3, 8), (4, 6), (5, 4)]


def test_model_input_profile_reports_summary_statistics(spark, folders):
    profile = collect_by_key(
        JOBS["profile_model_inputs"](spark, folders["six invoices"]), "column_name"
    )
    assert {6, -1, 3} <= set(profile["month_due"].values()) and pytest.approx(
        7 / 6
    ) in profile["month_due"].values()


def test_backfill_rerun_overwrites_only_requested_months(
    spark, folders, tmp_path, output_dir, stop_at_commit
):
    def backfill(data_dir, **month_range):
        return values(
            JOBS["backfill_forecasts"](spark, data_dir, output_dir, **month_range),
            "forecast_date",
        )

    def read_history(invoice_id):
        history_df = read_output(spark, output_dir, "forecast_history").where(
            f"invoice_id = {invoice_id}"
        )
        return values(
            history_df,
            "forecast_date",
            "remaining_usd",
            "predicted_month",
            "actual_month",
        )

    assert (
        backfill(folders["six invoices"], last_month=day("02-20"))
        == [JAN] * 2 + [FEB] * 3
    )
    backfill(folders["six invoices"], first_month=day("03-15"))
    initial_rows = [
        (JAN, 200, None, 4),
        (FEB, 150, 2, 3),
        (MAR, 150, 2, 2),
        (APR, 150, 2, 1),
    ]
    assert read_history(LATE) == initial_rows

    overrides = {
        "model_versions": [version(2, 0.1, intercept=0.2)],
        "invoices": SIX_INVOICES_INPUT["invoices"][:3],
    }
    changed_dir = write_tables(tmp_path / "changed", **SIX_INVOICES_INPUT | overrides)
    with stop_at_commit("forecast_history"):
        backfill(changed_dir, first_month=FEB, last_month=MAR)
    assert read_history(LATE) == initial_rows
    backfill(changed_dir, first_month=FEB, last_month=MAR)
    assert read_history(LATE) == [
        initial_rows[0],
        (FEB, 150, 5, 3),
        (MAR, 150, 5, 2),
        initial_rows[3],
    ]
    assert read_history(WRITTEN_OFF) == [(APR, 100, 2, None)]
    assert (
        backfill(changed_dir, first_month=JUN) == [] and len(read_history(RECENT)) == 1
    )


def test_customer_histograms_match_exact_means_including_bin_edges(spark, medium_dir):
    inputs_pdf = JOBS["monthly_model_inputs"](spark, medium_dir).toPandas()
    actual = collect_by_key(
        JOBS["customer_histograms"](spark, medium_dir), "column_name", "bin"
    )
    edge_value_count = 0
    for column_name in (
        "months_open",
        "month_due",
        "due_per_month",
        "collected_per_month",
        "prior_remaining_inv_pct",
    ):
        means = inputs_pdf.groupby("customer_id")[column_name].agg(
            lambda series: math.fsum(series) / len(series)
        )
        bin_positions = (means - means.min()) / (means.max() - means.min()) * 50
        expected = Counter(min(math.floor(pos), 49) for pos in bin_positions)
        assert [actual[f"mean_{column_name}", i]["row_count"] for i in range(50)] == [
            expected[i] for i in range(50)
        ]
        edge_value_count += sum(
            0 < round(pos) < 50 and abs(pos - round(pos)) < 1e-9
            for pos in bin_positions
        )
    assert edge_value_count > 30
