"""Derive invoice outcomes, sample historical forecast dates and compute training labels."""

from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.expressions import date_literal, with_columns, is_in
from duecast.functions.months import month_number
from duecast.functions.sampling import sample_period, period_start, sampling_hash
from duecast.operators.rules import Rules
from duecast.receivables.ledger import FINAL_DATE_OPEN
from duecast.settings import DEFAULT_SETTINGS, Settings


def with_outcomes(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each invoice's end state and a forecast date sampled from the interval in which it was open.

    The interval ends at collection, or otherwise at the cleared date or the end of the data.
    ``was_open`` indicates whether a forecast date exists, without the cost of sampling it.
    """
    min_forecast_date = settings.earliest_forecast_date
    start_expr = (
        f"greatest(invoice_date, {date_literal(min_forecast_date)})"
        if min_forecast_date
        else "invoice_date"
    )

    def sample_forecast_date(end_col: str) -> str:
        return sample_period(
            sampling_hash("invoice_id", settings.sample_seed),
            "first_period",
            end_col,
            settings.forecast_period,
        )

    return with_columns(
        history,
        final_date_open=FINAL_DATE_OPEN,
        final_remaining_inv_pct="1 - final_level",
        first_period=period_start(start_expr, settings.forecast_period),
        last_open="if(collected_date >= first_period, collected_date, final_date_open)",
        was_open="greatest(collected_date, final_date_open) >= first_period",
        forecast_date_collected=sample_forecast_date("collected_date"),
        forecast_date_uncollected=sample_forecast_date("final_date_open"),
        forecast_date=sample_forecast_date("last_open"),
    ).drop("first_period", "last_open")


def exclusion_rules(
    first_collection: date | None,
    last_collection: date | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Rules:
    """Return the rules that exclude unreliable outcomes from training.

    An invoice issued outside the range of collection dates may have payments missing from the data.
    """
    date_range = f"{date_literal(first_collection)} AND {date_literal(last_collection)}"
    return {
        "collected before issue": "collected_date < invoice_date",
        "collected but not marked as cleared": "collected_date IS NOT NULL AND status <> 'CLEARED'",
        "cleared before collection": "cleared_date < collected_date",
        "issued outside the span of collections": f"invoice_date NOT BETWEEN {date_range}",
        "currency too rare to learn from": is_in(
            "currency", settings.excluded_currencies
        ),
    }


def with_labels(df: DataFrame) -> DataFrame:
    """Add both label columns to outcomes that already have features.

    ``month_collected`` counts from the forecast month; for an uncollected invoice it is the month
    in which observation ends. ``collected_per_month`` is the fraction paid per month until then.
    """
    return with_columns(
        df,
        month_collected=month_number(
            "forecast_date", "coalesce(collected_date, final_date_open)"
        ),
        collected_per_month="(remaining_inv_pct - final_remaining_inv_pct) / month_collected",
    )
