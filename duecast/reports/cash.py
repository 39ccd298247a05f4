"""Reports on cash due, paid and forecast."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import date_literal, with_columns, aggregate_by
from duecast.receivables.features import REMAINING_USD
from duecast.receivables.monthly import PaymentCoverage

_OPEN_DOLLARS = f"sum({REMAINING_USD})"


def cash_due_vs_paid(
    cash: DataFrame, history: DataFrame, coverage: PaymentCoverage
) -> DataFrame:
    """Compare monthly USD due, counting each invoice once, with USD paid, through the last complete month."""
    due = aggregate_by(
        history,
        ["due_month AS month_start"],
        amount_due_usd="sum(converted_amount_inv)",
    )
    paid = cash.filter(f"transaction_month < {date_literal(coverage.last_month)}")
    return with_columns(
        due.join(
            paid.withColumnRenamed("transaction_month", "month_start"), "month_start"
        ),
        unpaid="if(abs(amount_due_usd - amount_paid_usd) < 1e-6, 0, amount_due_usd - amount_paid_usd)",
        pct_unpaid="if(unpaid = 0, 0, 1 - try_divide(amount_paid_usd, amount_due_usd))",
    )


def cash_gap_summary(gaps: DataFrame) -> DataFrame:
    """Return one row with the mean signed and absolute differences from :func:`cash_due_vs_paid`."""
    return aggregate_by(
        gaps,
        month_count="count(*)",
        mean_pct_unpaid="avg(pct_unpaid)",
        mean_abs_pct_unpaid="avg(abs(pct_unpaid))",
        mean_unpaid="avg(unpaid)",
        mean_abs_unpaid="avg(abs(unpaid))",
    )


def open_cash_by_due_month(open_features: DataFrame) -> DataFrame:
    """Sum each company's open USD balance by month due. Month 1 includes overdue invoices."""
    return aggregate_by(
        open_features,
        ["company_id", "month_due"],
        invoices="count(*)",
        open_usd=_OPEN_DOLLARS,
    )


def company_cash_forecast(scored: DataFrame) -> DataFrame:
    """Sum each company's open USD balance by predicted month, with a running total over non-null months."""
    monthly_totals = aggregate_by(
        scored,
        ["company_id", "predicted_month"],
        invoices="count(*)",
        expected_usd=_OPEN_DOLLARS,
    )
    window_spec = "PARTITION BY company_id ORDER BY predicted_month NULLS LAST"
    return with_columns(
        monthly_totals,
        cumulative_usd=f"if(predicted_month IS NULL, NULL, sum(expected_usd) OVER ({window_spec}))",
    )
