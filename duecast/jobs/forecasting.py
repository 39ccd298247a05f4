"""Jobs that forecast cash from open receivables, and backtest or backfill historical forecasts.

Models are loaded from ``registry_dir`` if given, otherwise from the data directory's
``model_versions``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import date_literal, aggregate_by
from duecast.functions.months import month_number, month_start
from duecast.models.registry import read_versions
from duecast.models.scoring import (
    DEFAULT_SORT_COLUMN,
    select_best_versions,
    score_with_best,
)
from duecast.operators.rules import require_unique
from duecast.plans.daily import DailyPlan
from duecast.receivables import balances
from duecast.receivables.features import REMAINING_USD, with_features
from duecast.reports import cash
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.months import MonthlyTable
from duecast.storage.output import Output
from duecast.storage.scratch import scratch_scope


def best_model_version(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Select the saved model version with the lowest recorded cash error for each split."""
    best_versions = select_best_versions(read_versions(spark, data_dir, registry_dir))
    return best_versions.selectExpr(
        "sort_column", "version_id", "sort_value", "test_r2", "response_column"
    )


@scratch_scope()
def score_open_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    sort_column: str = DEFAULT_SORT_COLUMN,
    forecast_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the collection month of each open invoice using the best saved model.

    Month 1 is the month of the forecast date. Writes ``predictions`` and the quarantined invoices
    and payments. The result is empty if there is no usable model.
    """
    plan = DailyPlan.read(spark, data_dir, settings)

    def build_predictions() -> DataFrame:
        versions = read_versions(spark, data_dir, registry_dir)
        scored = score_with_best(
            plan.open_features(forecast_date), versions, sort_column
        )
        return scored.filter("version_id IS NOT NULL").selectExpr(
            "invoice_id",
            "company_id",
            "forecast_date",
            "version_id",
            "prediction",
            "predicted_month",
        )

    checks = {"predictions": require_unique("invoice_id")}
    return Output(spark, output_dir).publish(
        checks, predictions=build_predictions, **plan.quarantine
    )["predictions"]


def forecast_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the open invoices by predicted collection month."""
    scored = _forecast_open_invoices(spark, data_dir, registry_dir, settings)
    return aggregate_by(
        scored.filter("predicted_month IS NOT NULL"),
        ["predicted_month"],
        invoices="count(*)",
    )


def company_cash_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast USD collections on open invoices by company and month, using the best saved model."""
    return cash.company_cash_forecast(
        _forecast_open_invoices(spark, data_dir, registry_dir, settings)
    )


def open_cash_by_due_month(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum the open USD balance by company and upcoming due month."""
    return cash.open_cash_by_due_month(
        DailyPlan.read(spark, data_dir, settings).open_features(forecast_date)
    )


def monthly_open_balance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct each company's open and overdue receivables as of the start of every past month."""
    company_months = balances.aggregate_company_months(
        DailyPlan.read(spark, data_dir, settings).history
    )
    return company_months.selectExpr(
        "company_id", "month_start", "open_invoices", "open_usd", "overdue_usd"
    )


def rolling_cash_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the due-date forecast against actual cash collected for every complete past month."""
    plan = DailyPlan.read(spark, data_dir, settings)
    incomplete_month = month_start(date_literal(plan.landmarks["horizon"]))
    return balances.backtest_due_dates(
        balances.aggregate_company_months(plan.history).filter(
            f"month_start < {incomplete_month}"
        )
    )


@scratch_scope()
def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every invoice as of the start of each month it was open, and include its actual collection month.

    Overwrites the given months of the ``forecast_history`` :class:`MonthlyTable` and returns the stored rows.
    """
    start_month = first_month.replace(day=1)
    history = DailyPlan.read(spark, data_dir, settings).history
    features = with_features(
        balances.explode_open_months(history, start_month, last_month), settings
    ).drop("steps")
    scored = score_with_best(features, read_versions(spark, data_dir, registry_dir))
    forecasts = scored.filter("version_id IS NOT NULL").selectExpr(
        "invoice_id",
        "forecast_date",
        "company_id",
        "months_allowed",
        "months_open",
        "month_due",
        "due_per_month",
        "remaining_inv_pct",
        f"{REMAINING_USD} AS remaining_usd",
        "version_id",
        "prediction",
        "predicted_month",
        f"{month_number('forecast_date', 'collected_date')} AS actual_month",
    )
    table = MonthlyTable(
        Output(spark, output_dir).location / "forecast_history", "forecast_date"
    )
    table.replace_months(forecasts, start_month, last_month)
    return table.read().filter(
        f"forecast_date BETWEEN {date_literal(start_month)} AND {date_literal(last_month)}"
    )


def _forecast_open_invoices(
    spark: SparkSession, data_dir: str, registry_dir: str | None, settings: Settings
) -> DataFrame:
    features = DailyPlan.read(spark, data_dir, settings).open_features()
    return score_with_best(
        features, read_versions(spark, data_dir, registry_dir)
    ).filter("version_id IS NOT NULL")
