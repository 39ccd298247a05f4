"""Reconstruct monthly open balances and collected cash from the payment history."""

from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal, aggregate_by
from duecast.functions.months import month_start
from duecast.functions.numeric import zero_if_below
from duecast.receivables.ledger import FINAL_DATE_OPEN

# The last month in which the invoice of a history row was open.
_END_MONTH = month_start(f"least({FINAL_DATE_OPEN}, collected_date)")


def invoice_balances(history: DataFrame) -> DataFrame:
    """Return the cumulative paid fraction and remaining USD balance of each invoice that has a payment."""
    return history.filter("payment_count > 0").selectExpr(
        "invoice_id",
        "payment_count AS payments",
        "final_level AS amount_pmt_pct_cum",
        "level_date",
        "collected_date",
        "converted_amount_inv * (1 - final_level) AS remaining_usd",
    )


def explode_open_months(
    history: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Explode the history to one row per invoice and open month, with the month start as ``forecast_date``.

    Output is limited to the months of ``start_date`` through ``end_date``, inclusive.
    """
    start = f"greatest(invoice_month, {month_start(literal(start_date))})"
    end = f"least({_END_MONTH}, {literal(end_date)})"
    in_range_df = history.filter(f"{_END_MONTH} IS NOT NULL AND {start} <= {end}")
    return with_columns(
        in_range_df,
        forecast_date=f"explode(sequence({start}, {end}, INTERVAL 1 MONTH))",
    )


def aggregate_company_months(history: DataFrame) -> DataFrame:
    """Aggregate opening balances and collected cash for each company and month with open invoices.

    Constant-balance spans are pre-aggregated before being exploded into months. This avoids a row
    per invoice and open month, so long-open invoices cost no more to process than others.
    """
    spans = aggregate_by(
        _balance_spans(history),
        ["company_id", "first_month", "last_month", "due_month"],
        invoices="count(*)",
        balance="sum(balance)",
        collected="sum(collected)",
    )
    exploded_df = spans.selectExpr(
        "*",
        "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month_start",
    )
    return aggregate_by(
        exploded_df,
        ["company_id", "month_start"],
        open_invoices="sum(invoices)",
        open_usd="sum(balance)",
        overdue_usd="sum(if(due_month < month_start, balance, 0))",
        expected_usd="sum(if(due_month <= month_start, balance, 0))",
        collected_usd="sum(if(month_start = last_month, collected, 0))",
    )


def backtest_due_dates(company_months: DataFrame) -> DataFrame:
    """Compute the monthly error between cash collected and cash due, from :func:`aggregate_company_months`.

    Errors are absolute per company, so one company's shortfall never offsets another's surplus.
    """
    error_expr = "try_divide(sum(abs(collected_usd - expected_usd)), sum(expected_usd))"
    return aggregate_by(
        company_months,
        ["month_start"],
        companies="count(*)",
        expected_usd="sum(expected_usd)",
        collected_usd="sum(collected_usd)",
        cash_error=zero_if_below(error_expr),
    )


def _balance_spans(history: DataFrame) -> DataFrame:
    """Split each invoice's open months into spans with a constant opening balance.

    A month with payments ends a span, and its cash is attributed to that span.
    """
    same_month = (
        f"{month_start('step.day')} <=> {month_start('get(steps, at + 1).day')}"
    )
    invoices = history.selectExpr(
        "company_id",
        "converted_amount_inv",
        "invoice_month",
        f"{month_start('due_date')} AS due_month",
        f"{_END_MONTH} AS end_month",
        f"filter(steps, (step, at) -> NOT {same_month}) AS month_ends",
    )
    spans = invoices.filter("end_month IS NOT NULL").selectExpr(
        "*",
        "inline(arrays_zip(array_prepend(month_ends, NULL), month_ends)) AS (opening, closing)",
    )
    span_balances = with_columns(
        spans,
        first_month=f"greatest(invoice_month, add_months({month_start('opening.day')}, 1))",
        last_month=f"least(end_month, {month_start('closing.day')})",
        level="coalesce(opening.level, 0)",
        balance="converted_amount_inv * (1 - level)",
        collected=f"if({month_start('closing.day')} = last_month, converted_amount_inv * (closing.level - level), 0)",
    )
    return span_balances.filter("first_month <= last_month")
