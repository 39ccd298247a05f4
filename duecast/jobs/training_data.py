"""Jobs that build features, outcomes and training splits from the ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns
from duecast.models.encoding import Encoding
from duecast.models.task import WIDE_TASK
from duecast.operators.rules import require_invariants, require_unique
from duecast.plans.daily import AuditedDailyPlan, DailyPlan
from duecast.plans.splits import SplitStore, split_profiles
from duecast.plans.training import (
    AuditedTrainingPlan,
    TrainingPlan,
    require_sound_training_set,
)
from duecast.receivables.features import FEATURE_COLUMNS, with_features
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.output import Output
from duecast.storage.scratch import scratch_scope


@scratch_scope()
def issue_day_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute features for every clean invoice as of its issue date.

    Writes ``features``, after checking for missing or duplicate invoices, and ``filter_audit``.
    """
    plan = AuditedDailyPlan.read(spark, data_dir, settings)

    def build_features() -> DataFrame:
        features = with_features(
            with_columns(plan.history, forecast_date="invoice_date"), settings
        )
        return features.selectExpr(
            "invoice_id", "company_id", "forecast_date", *FEATURE_COLUMNS
        )

    checks = {"features": require_unique("invoice_id", like=plan.clean_invoices)}
    return Output(spark, output_dir).publish(
        checks, features=build_features, filter_audit=lambda: plan.audit
    )["features"]


def open_invoice_features(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_date: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute scoring features for every open invoice, by default as of the latest payment date."""
    features = DailyPlan.read(spark, data_dir, settings).open_features(forecast_date)
    return features.selectExpr(
        "invoice_id",
        "company_id",
        "customer_id",
        "forecast_date",
        "converted_amount_inv",
        *FEATURE_COLUMNS,
    )


def forecast_month_sample(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deterministically sample one forecast month per invoice from the months in which it was open.

    The seed and the payment cutoff come from ``settings``.
    """
    return TrainingPlan.read(spark, data_dir, settings).sample.selectExpr(
        "invoice_id",
        "invoice_date",
        "collected_date",
        "final_date_open",
        "forecast_date_collected",
        "forecast_date_uncollected",
        "forecast_date",
    )


@scratch_scope()
def invoice_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate the ledger to one outcome per invoice, excluding outcomes that are unreliable for training.

    Writes ``outcomes`` and the ``filter_audit`` of the outcome rules. Checks that each invoice
    has exactly one row, and therefore a single collected date and forecast date.
    """
    plan = TrainingPlan.read(spark, data_dir, settings)

    def build_outcomes() -> DataFrame:
        return plan.outcomes.selectExpr(
            "invoice_id",
            "company_id",
            "customer_id",
            "status",
            "currency",
            "invoice_date",
            "due_date",
            "cleared_date",
            "collected_date",
            "final_date_open",
            "forecast_date",
            "amount_inv",
            "converted_amount_inv",
            "final_remaining_inv_pct",
        )

    checks = {"outcomes": require_unique("invoice_id")}
    tables = Output(spark, output_dir).publish(
        checks, outcomes=build_outcomes, filter_audit=lambda: plan.outcome_audit
    )
    return tables["outcomes"]


@scratch_scope()
def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each training invoice's features as of its sampled forecast date, without leaking later payments.

    Writes ``features`` after checking that no invoice is missing, duplicated or forecast before its issue month.
    """
    plan = TrainingPlan.read(spark, data_dir, settings)
    sampled_df = plan.outcomes.filter("forecast_date IS NOT NULL")
    require_invariants(
        sampled_df,
        "forecast dates",
        not_before_invoice_month="count_if(forecast_date < invoice_month) = 0",
    )
    features = plan.features.selectExpr(
        "invoice_id", "company_id", "forecast_date", *FEATURE_COLUMNS
    )
    return (
        Output(spark, output_dir)
        .table("features")
        .replace(features, check=require_unique("invoice_id", like=sampled_df))
    )


@scratch_scope()
def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the labelled, company-weighted training set, split by time.

    Writes ``training_set`` if it passes validation, ``filter_audit`` and the quarantined invoices and payments.
    """
    plan = AuditedTrainingPlan.read(spark, data_dir, settings)
    tables = Output(spark, output_dir).publish(
        {"training_set": require_sound_training_set},
        training_set=lambda: plan.training_set,
        filter_audit=lambda: plan.audit,
        **plan.daily.quarantine,
    )
    return tables["training_set"]


@scratch_scope()
def publish_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    splits: Sequence[str] = ("train", "test"),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the training set by split, and reload the requested ``splits`` as model input.

    Writes ``splits``, ``split_profiles``, ``filter_audit`` and ``input_files``.
    """
    plan = AuditedTrainingPlan.read(spark, data_dir, settings)
    output = Output(spark, output_dir)
    split_store = SplitStore(output, data_dir, settings)

    def write_splits_and_profiles() -> None:
        output.table("split_profiles").replace(
            split_profiles(split_store.store(plan.training_set))
        )

    def write_audit_tables() -> None:
        output.publish(
            filter_audit=lambda: plan.audit, input_files=lambda: split_store.input_files
        )

    run_concurrently(spark, [write_splits_and_profiles, write_audit_tables])
    return split_store.load(splits)


def profile_splits(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the train, test and validation splits side by side to detect drift."""
    return split_profiles(TrainingPlan.read(spark, data_dir, settings).training_set)


def encode_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Encode training rows as feature arrays, one-hot encoding the currencies seen in the train split.

    Writes ``encoding`` so that scoring jobs can apply the same encoding via :meth:`Encoding.load`.
    """
    plan = TrainingPlan.read(spark, data_dir, settings)
    encoding = Encoding.learn(
        plan.training_set.filter("split = 'train'"), WIDE_TASK.under(settings)
    )
    encoding.save(Output(spark, output_dir).table("encoding"))
    encoded_df = encoding.with_array(plan.training_set)
    return encoded_df.selectExpr(
        "invoice_id", "split", "features", WIDE_TASK.target, WIDE_TASK.weight
    )
