"""The cumulative payment ledger.

A payment's *level* (``amount_pmt_pct_cum``) is the cumulative paid fraction of its invoice, computed
in the invoice currency and rounded to four decimals. An invoice is *collected* at level 1. The ledger
retains only payments that increase the level, called *steps*: overpayments are dropped rather than
capped, each period is deduplicated to its last payment, and payments that leave the level unchanged
are dropped.

Levels are strictly increasing between 0 and 1, so an invoice has at most 10,001 steps regardless of
its payment count. The *history* table relies on this bound to store the steps as an array in one row
per invoice. Outcomes and point-in-time lookups then need no join, window or additional shuffle.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import (
    with_columns,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.functions.months import month_start
from duecast.functions.numeric import round_half_even
from duecast.operators.joins import HotKeys
from duecast.operators.ordering import with_row_number
from duecast.operators.rules import any_match, exclude
from duecast.operators.running_sum import with_seeded_chunks
from duecast.receivables.payments import (
    INVOICE_MATCH_CHECKS,
    clean_payments,
    invoice_terms,
    filter_valid_payments,
)
from duecast.storage.scratch import materialize

LEVEL_DECIMALS = 4

# The last date on which an invoice is observed as open. Requires a history row with a horizon column.
FINAL_DATE_OPEN = "least(cleared_date, horizon)"

_PERIODS = {"day": "transaction_date", "month": month_start("transaction_date")}
_FRACTION = "amount / invoice_amount"
_PAYMENT_ORDER = ("transaction_date", "payment_seq")
_PAYMENT_COLUMNS = (*_PAYMENT_ORDER, "amount", "converted_amount")
_ENTRY_COLUMNS = (
    *_PAYMENT_COLUMNS,
    "payment_number",
    "amount_pmt_pct_cum",
    "drop_reason",
)


def ledger_entries(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys, grain: str = "day"
) -> DataFrame:
    """Join cleaned ``invoices`` to the raw ``payments`` that pass validation.

    Each row includes ``payment_number``, the level and ``drop_reason``, which is null for payments
    retained in the ledger. An invoice without payments has one row, at level 0.
    """
    return union_by_name(_build_entries_by_skew(invoices, payments, hot_keys, grain))


def payment_history(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys, grain: str = "day"
) -> DataFrame:
    """Return one row per invoice, with its ``steps`` and :func:`final state <with_final_state>`.

    ``steps`` is a sorted array of the retained :func:`ledger_entries` as (day, level, payment_seq, amount).
    An invoice without payments has a single undated step at level 0. ``payment_count`` and
    ``last_payment_date`` also include dropped payments.
    """
    step_struct = named_struct(
        day="transaction_date",
        level="amount_pmt_pct_cum",
        payment_seq="payment_seq",
        amount="amount",
    )
    histories = (
        aggregate_by(
            entries,
            invoices.columns,
            steps=f"sort_array(collect_list(if(drop_reason IS NULL, {step_struct}, NULL)))",
            payment_count="count(amount)",
            last_payment_date="max(transaction_date)",
        )
        for entries in _build_entries_by_skew(invoices, payments, hot_keys, grain)
    )
    return with_final_state(union_by_name(histories))


def with_final_state(history: DataFrame) -> DataFrame:
    """Set ``final_level``, ``level_date`` and ``collected_date`` from the last step.

    Most consumers of a materialized history need only these columns and can skip decoding the array.
    """
    last_level = "element_at(steps, -1).level"
    last_date = "element_at(steps, -1).day"
    return with_columns(
        history,
        final_level=last_level,
        level_date=last_date,
        collected_date=f"if({last_level} = 1, {last_date}, NULL)",
    )


def payment_horizon(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return a single row with the latest clean payment date across the cleaned ``invoices``."""
    matched_payments = clean_payments(
        payments, invoice_terms(invoices, "invoice_id"), hot_keys
    )
    return aggregate_by(matched_payments, horizon="max(transaction_date)")


def ledger_rows(history: DataFrame) -> DataFrame:
    """Explode the history to one row per step. Requires ``horizon``, used as the date for unpaid invoices."""
    return history.selectExpr("*", "inline(steps)").selectExpr(
        "invoice_id",
        "coalesce(day, horizon) AS transaction_date",
        "payment_seq",
        "company_id",
        "customer_id",
        "status",
        "currency",
        "invoice_date",
        "due_date",
        "cleared_date",
        "months_allowed",
        "amount_inv",
        "converted_amount_inv",
        "amount AS amount_pmt",
        "amount / amount_inv AS amount_pmt_pct",
        "level AS amount_pmt_pct_cum",
        f"{FINAL_DATE_OPEN} AS final_date_open",
    )


def _build_entries_by_skew(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys, grain: str
) -> list[DataFrame]:
    """Build entries for unskewed invoices and for any hot keys (invoices with too many payments for one task).

    The DataFrames are returned separately so the unskewed one preserves its partitioning by invoice.
    """
    unskewed_entries = _build_unskewed_entries(
        hot_keys.without(invoices), hot_keys.without(payments), grain
    )
    if not hot_keys:
        return [unskewed_entries]
    return [
        _build_hot_key_entries(
            materialize(hot_keys.only(invoices)),
            hot_keys.only(payments),
            hot_keys,
            grain,
        ),
        unskewed_entries,
    ]


def _build_unskewed_entries(
    invoices: DataFrame, payments: DataFrame, grain: str
) -> DataFrame:
    """Build entries with one shuffle, reused by the join, both windows and any later grouping by invoice.

    The hint requests a sort-merge join because a broadcast join would only defer that shuffle.
    """
    terms = with_columns(invoices, invoice_amount="amount_inv").withColumnRenamed(
        "company_id", "invoice_company_id"
    )
    valid_payments = filter_valid_payments(payments).selectExpr(
        "invoice_id AS paid_invoice_id", "company_id", *_PAYMENT_COLUMNS
    )
    join_condition = F.expr(
        f"invoice_id = paid_invoice_id AND NOT {any_match(INVOICE_MATCH_CHECKS.values())}"
    )
    cumulative_df = with_columns(
        terms.join(valid_payments.hint("merge"), join_condition, "left"),
        company_id="invoice_company_id",
        payment_number=f"bigint(row_number() OVER ({_payment_window_spec('invoice_id')}))",
        **_running_sums(grain, "invoice_id"),
    )
    return _mark_no_progress(_with_levels(cumulative_df, grain)).selectExpr(
        *invoices.columns, *_ENTRY_COLUMNS
    )


def _build_hot_key_entries(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys, grain: str
) -> DataFrame:
    """Build entries for hot-key invoices by splitting their payments into task-sized chunks.

    Superseded payments are first marked as dropped within each chunk. This leaves each invoice with
    at most one payment per period plus one per chunk, few enough to compare in a single task.
    """
    # The square root keeps both the chunk size and the number of chunks per invoice small.
    chunk_size = math.isqrt(hot_keys.heaviest)
    matched_payments = exclude(
        hot_keys.spread_join(
            filter_valid_payments(payments), invoice_terms(invoices, "invoice_id")
        ),
        INVOICE_MATCH_CHECKS,
    )
    projected_df = matched_payments.selectExpr(
        "invoice_id", "invoice_amount", *_PAYMENT_COLUMNS
    )
    numbered_df = with_row_number(
        projected_df, ["invoice_id"], _PAYMENT_ORDER, "payment_number"
    )
    chunked_df = with_seeded_chunks(
        numbered_df, "invoice_id", "payment_number", _FRACTION, chunk_size
    )
    cumulative_df = materialize(
        with_columns(
            chunked_df, **_running_sums(grain, "invoice_id, run", "addend")
        ).drop("addend")
    )
    entries = _with_levels(cumulative_df, grain).selectExpr(
        "invoice_id", *_ENTRY_COLUMNS
    )
    dropped_entries = hot_keys.spread_join(
        entries.filter("drop_reason IS NOT NULL"), invoices
    )
    remaining_entries = with_columns(
        invoices.join(entries.filter("drop_reason IS NULL"), "invoice_id", "left"),
        amount_pmt_pct_cum="coalesce(amount_pmt_pct_cum, 0)",
        drop_reason=f"if({_next_in_same_period(grain, 'invoice_id')}, 'same_{grain}', NULL)",
    )
    return union_by_name([_mark_no_progress(remaining_entries), dropped_entries])


def _running_sums(
    grain: str, partition_by: str, value_expr: str = _FRACTION
) -> dict[str, str]:
    """Return expressions for the cumulative paid fraction and next-payment lookahead, sharing one window."""
    return {
        "paid": f"coalesce(sum({value_expr}) OVER ({_payment_window_spec(partition_by)} ROWS UNBOUNDED PRECEDING), 0)",
        "next_fraction": f"lead({_FRACTION}) OVER ({_payment_window_spec(partition_by)})",
        "same_period_follows": _next_in_same_period(grain, partition_by),
    }


def _with_levels(cumulative_df: DataFrame, grain: str) -> DataFrame:
    """Add the level and the drop reasons that depend only on the current and next payment."""
    next_level = round_half_even("paid + next_fraction", LEVEL_DECIMALS)
    return with_columns(
        cumulative_df,
        amount_pmt_pct_cum=round_half_even("paid", LEVEL_DECIMALS),
        drop_reason=f"""CASE
            WHEN amount_pmt_pct_cum > 1 THEN 'overpayment'
            WHEN same_period_follows AND {next_level} <= 1 THEN 'same_{grain}'
        END""",
    )


def _mark_no_progress(entries: DataFrame) -> DataFrame:
    preceding_window = f"{_payment_window_spec('invoice_id')} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    level_unchanged = f"amount_pmt_pct_cum = max(if(drop_reason IS NULL, amount_pmt_pct_cum, NULL)) OVER ({preceding_window})"
    return with_columns(
        entries,
        drop_reason=f"coalesce(drop_reason, if({level_unchanged}, 'no_progress', NULL))",
    )


def _next_in_same_period(grain: str, partition_by: str) -> str:
    return f"lead({_PERIODS[grain]}) OVER ({_payment_window_spec(partition_by)}) = {_PERIODS[grain]}"


def _payment_window_spec(partition_by: str) -> str:
    return f"PARTITION BY {partition_by} ORDER BY {', '.join(_PAYMENT_ORDER)}"
