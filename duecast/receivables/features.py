"""Point-in-time invoice features as of the forecast date, shared by training and scoring."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns
from duecast.functions.months import month_number
from duecast.functions.numeric import clip
from duecast.settings import DEFAULT_SETTINGS, Settings

FEATURE_COLUMNS = (
    "prior_transaction_date",
    "prior_pct_cum",
    "remaining_inv_pct",
    "months_allowed",
    "months_open",
    "month_due",
    "due_per_month",
)

# Outstanding balance in USD. Requires the feature columns.
REMAINING_USD = "converted_amount_inv * remaining_inv_pct"


def latest_step_before(date_expr: str) -> str:
    """Return a SQL expression for a history row's latest step strictly before ``date_expr``, if any.

    A step at level 0 leaks no payment information, so it qualifies regardless of its date.
    """
    return f"try_element_at(filter(steps, step -> step.day < {date_expr} OR step.level = 0), -1)"


def with_features(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add features as of ``forecast_date``. Requires the ``forecast_date`` and ``horizon`` columns."""
    return with_columns(
        history,
        prior=latest_step_before("forecast_date"),
        prior_transaction_date="if(prior IS NULL, NULL, coalesce(prior.day, horizon))",
        prior_pct_cum="prior.level",
        remaining_inv_pct="1 - coalesce(prior.level, 0)",
        age=month_number("invoice_date", "forecast_date"),
        due_in=month_number("forecast_date", "due_date"),
        months_open=clip("age", 1, settings.max_month_number),
        month_due=clip("due_in", 1, settings.max_month_number),
        due_per_month="1 / month_due",
    ).drop("prior", "age", "due_in")
