"""Jobs that evaluate saved models and the due-date baseline on the current training set.

Models are loaded from ``registry_dir`` if given, otherwise from the data directory's ``model_versions``.
Jobs that share a ``splits_dir`` build the training set once and reuse it from there.
"""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns
from duecast.models import cash_error, metrics
from duecast.models.registry import read_versions
from duecast.models.scoring import rescore_versions, score_with_best
from duecast.models.task import MONTH_TARGET, RATE_TARGET, Task
from duecast.plans.splits import load_training_set
from duecast.settings import DEFAULT_SETTINGS, Settings

_FORECASTS = {"due_date": "month_due", "model": "predicted_month"}


def forecast_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare forecast and actual cash by split and month number, for the due-date baseline and the best model."""
    scored = _scored_training_set(spark, data_dir, registry_dir, splits_dir, settings)
    return cash_error.month_buckets(
        cash_error.unpivot_forecasts(scored, _FORECASTS),
        ["method", "split"],
        "forecast",
    )


def forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the monthly cash error on each split, for the due-date baseline and the best model."""
    buckets = forecast_buckets(
        spark,
        data_dir,
        registry_dir=registry_dir,
        splits_dir=splits_dir,
        settings=settings,
    )
    return cash_error.bucket_errors(buckets, ["method", "split"])


def company_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the cash error per company on the validation split, to identify companies with poor forecasts."""
    scored = _scored_training_set(spark, data_dir, registry_dir, splits_dir, settings)
    return cash_error.company_errors(scored.filter("split = 'validation'"), _FORECASTS)


def regression_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the best model's weighted regression metrics on each split, against its training target."""
    scored = _scored_training_set(
        spark, data_dir, registry_dir, splits_dir, settings
    ).filter("version_id IS NOT NULL")
    labelled = with_columns(
        scored, label=f"if(target = '{MONTH_TARGET}', {MONTH_TARGET}, {RATE_TARGET})"
    )
    return metrics.regression_metrics(
        labelled, ["split", "version_id"], Task(target="label")
    )


def rescore_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Re-evaluate every saved model on the current test split, to check whether the recorded ranking holds."""
    test_df = load_training_set(spark, data_dir, splits_dir, settings).filter(
        "split = 'test'"
    )
    return rescore_versions(test_df, read_versions(spark, data_dir, registry_dir))


def _scored_training_set(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None,
    splits_dir: str | None,
    settings: Settings,
) -> DataFrame:
    training_set = load_training_set(spark, data_dir, splits_dir, settings)
    return score_with_best(training_set, read_versions(spark, data_dir, registry_dir))
