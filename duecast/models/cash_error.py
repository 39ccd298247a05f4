"""Business metrics that compare forecast and actual cash collections by month.

Errors are computed on company-normalized totals per month number, so invoice-level errors may
cancel out. Month 1 is the month in which the forecast is made.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    literal,
    inline_structs,
    named_struct,
    aggregate_by,
)
from duecast.functions.numeric import round_half_even, zero_if_below
from duecast.models.task import MONTH_TARGET, RATE_TARGET

SHARE = "inv_pct_of_company_total"

# For month-grain inputs: the month predicted by the due date, and the month implied by the actual rate.
DUE_MONTH = "greatest(month_due, 1)"
IMPLIED_MONTH = f"bigint({round_half_even(f'try_divide(1, {RATE_TARGET})')})"


def predicted_month(prediction: str, target: str) -> str:
    """Build a SQL expression that rounds a prediction to a month number, inverting it first for a rate target.

    Months start at 1. Non-positive rates and months that would overflow a bigint yield null.
    """
    month_expr = (
        prediction
        if target == MONTH_TARGET
        else f"if({prediction} > 0, 1 / {prediction}, NULL)"
    )
    return f"if({month_expr} < {literal(2.0**63)}, bigint(greatest({round_half_even(month_expr)}, 1)), NULL)"


def unpivot_forecasts(df: DataFrame, forecasts: Mapping[str, str]) -> DataFrame:
    """Unpivot the named forecasts into ``method`` and ``forecast`` columns, one row per input row and forecast."""
    structs = (
        named_struct(method=literal(name), forecast=f"bigint({month})")
        for name, month in forecasts.items()
    )
    return df.selectExpr("*", inline_structs(structs))


def month_buckets(
    df: DataFrame, keys: Sequence[str], predicted: str, actual: str = MONTH_TARGET
) -> DataFrame:
    """Sum ``predicted_share`` and ``actual_share`` by group and ``month_number``; a share with no rows is null.

    Each row is exploded into a predicted and an actual entry, so one aggregation computes both without a join.
    """
    entries_expr = inline_structs(
        [
            named_struct(
                month_number=f"bigint({predicted})",
                predicted_share=SHARE,
                actual_share="double(NULL)",
            ),
            named_struct(
                month_number=f"bigint({actual})",
                predicted_share="double(NULL)",
                actual_share=SHARE,
            ),
        ]
    )
    return aggregate_by(
        df.selectExpr(*keys, entries_expr).filter("month_number IS NOT NULL"),
        [*keys, "month_number"],
        predicted_share="sum(predicted_share)",
        actual_share="sum(actual_share)",
    )


def bucket_errors(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's total absolute monthly error divided by its predicted cash, in three variants.

    ``left_error`` sums errors over months with both a predicted and an actual share, ``inner_error``
    also restricts the denominator to those months, and ``full_error`` treats a missing share as 0.
    """
    matched_abs_error = "coalesce(sum(abs(actual_share - predicted_share)), 0)"
    total_abs_error = (
        "sum(abs(coalesce(actual_share, 0) - coalesce(predicted_share, 0)))"
    )
    matched_cash = "sum(predicted_share) FILTER (WHERE actual_share IS NOT NULL)"
    return aggregate_by(
        buckets_df,
        keys,
        left_error=zero_if_below(
            f"try_divide({matched_abs_error}, sum(predicted_share))"
        ),
        inner_error=zero_if_below(f"try_divide({matched_abs_error}, {matched_cash})"),
        full_error=zero_if_below(
            f"try_divide({total_abs_error}, sum(predicted_share))"
        ),
    )


def cash_errors(
    df: DataFrame, keys: Sequence[str], predicted: str, actual: str = MONTH_TARGET
) -> DataFrame:
    """Compute :func:`bucket_errors` directly from invoice rows."""
    return bucket_errors(month_buckets(df, keys, predicted, actual), keys)


def company_errors(df: DataFrame, forecasts: Mapping[str, str]) -> DataFrame:
    """Return the invoice count (``invoices``) and each forecast's left and full error, per company."""
    errors_df = cash_errors(
        unpivot_forecasts(df, forecasts), ["company_id", "method"], "forecast"
    )
    pivot_exprs = {
        f"{method}_{suffix}": f"max({error_col}) FILTER (WHERE method = {literal(method)})"
        for suffix, error_col in {
            "error": "left_error",
            "full_error": "full_error",
        }.items()
        for method in forecasts
    }
    invoice_counts_df = aggregate_by(df, ["company_id"], invoices="count(*)")
    return invoice_counts_df.join(
        aggregate_by(errors_df, ["company_id"], **pivot_exprs), "company_id"
    )


def due_date_buckets(monthly_inputs_df: DataFrame) -> DataFrame:
    """Aggregate month-grain inputs into monthly buckets, using due dates as the forecast."""
    return month_buckets(monthly_inputs_df, [], DUE_MONTH, IMPLIED_MONTH)


def due_date_benchmark(monthly_inputs_df: DataFrame) -> DataFrame:
    """Summarize the due-date baseline in one row, over months with both a predicted and an actual share."""
    totals_df = aggregate_by(
        due_date_buckets(monthly_inputs_df).filter(
            "predicted_share IS NOT NULL AND actual_share IS NOT NULL"
        ),
        month_count="count(*)",
        predicted_share="sum(predicted_share)",
        actual_share="sum(actual_share)",
        benchmark_error="try_divide(sum(abs(actual_share - predicted_share)), sum(predicted_share))",
    )
    invoice_count = aggregate_by(monthly_inputs_df, invoices="count(*)").scalar()
    return totals_df.withColumn("invoices", invoice_count).selectExpr(
        "invoices", *totals_df.columns
    )
