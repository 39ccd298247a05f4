"""Jobs that build month-grain collection reports, individually or as a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal, union_by_name, aggregate_by
from duecast.models import cash_error
from duecast.operators.profile import build_summary_profile
from duecast.plans.monthly import INPUT_COLUMNS, MonthlyPlan, SharedMonthlyPlan
from duecast.receivables.monthly import LABEL_COLUMNS
from duecast.reports import cash, collections, exchange_rates, inputs
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.schemas import ID_COLUMNS
from duecast.storage.output import Output
from duecast.storage.scratch import scratch_scope


def fx_spread(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the within-month spread of USD exchange rates, by issue month and clearing month."""
    return exchange_rates.fx_spread(
        MonthlyPlan.read(spark, data_dir, settings).clean_invoices
    )


def monthly_invoice_volume(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count invoices by issue month, due month and forecast month, before and after preparation."""
    plan = MonthlyPlan.read(spark, data_dir, settings)
    return collections.monthly_invoice_volume(plan.invoices, plan.labelled)


def date_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the months with complete payment data, and the modelled invoices due outside that range."""
    plan = MonthlyPlan.read(spark, data_dir, settings)
    return collections.date_coverage(plan.labelled, plan.coverage, settings)


def payment_behaviour(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how often payments are partial, negligible, too large or too early."""
    return collections.payment_behaviour(
        MonthlyPlan.read(spark, data_dir, settings).entries
    )


def cleared_vs_collected(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the clearing rate and time to clear of collected and uncollected invoices."""
    return collections.cleared_vs_collected(
        MonthlyPlan.read(spark, data_dir, settings).end_states
    )


def collection_rates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the collection rate for all invoices and for cleared invoices."""
    return collections.collection_rates(
        MonthlyPlan.read(spark, data_dir, settings).end_states
    )


def collection_speed(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the collection rate by time until due or time overdue."""
    return collections.collection_speed(
        MonthlyPlan.read(spark, data_dir, settings).labelled
    )


def collection_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report collection performance against due dates, by due month."""
    return collections.collection_trend(
        MonthlyPlan.read(spark, data_dir, settings).labelled
    )


def feature_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = 14,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute histograms of the due month, due rate and collection rate."""
    return collections.feature_histograms(
        MonthlyPlan.read(spark, data_dir, settings).stored_labelled, bins
    )


def currency_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank currencies by their share of uncollected invoices, and report their collection rates."""
    return collections.currency_stats(
        MonthlyPlan.read(spark, data_dir, settings).labelled
    )


def customer_averages(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average every numeric feature and outcome per customer."""
    return collections.customer_averages(
        MonthlyPlan.read(spark, data_dir, settings).model_inputs
    )


def customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    min_invoices: int = collections.ESTABLISHED_CUSTOMER_INVOICES,
    major_currencies: Sequence[str] = collections.MAJOR_CURRENCIES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank established customers by their uncollected share, for all currencies and for major currencies."""
    labelled = MonthlyPlan.read(spark, data_dir, settings).labelled
    return collections.customer_risk(labelled, min_invoices, major_currencies)


def customer_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute histograms of per-customer averages and of established customers' risk."""
    return collections.customer_histograms(
        MonthlyPlan.read(spark, data_dir, settings).model_inputs, bins
    )


def cash_due_vs_paid(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the USD amounts due and paid in each month."""
    return _cash_gaps(MonthlyPlan.read(spark, data_dir, settings))


def cash_gap_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average monthly gap between cash collected and cash due."""
    return cash.cash_gap_summary(cash_due_vs_paid(spark, data_dir, settings=settings))


def due_date_benchmark(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cash error of the due-date baseline on the validation split (the latest months)."""
    return cash_error.due_date_benchmark(
        _validation_inputs(MonthlyPlan.read(spark, data_dir, settings))
    )


def due_date_buckets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the due-date baseline into cash due and cash collected per month number."""
    return cash_error.due_date_buckets(
        _validation_inputs(MonthlyPlan.read(spark, data_dir, settings))
    )


def profile_model_inputs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every column of the month-grain model inputs, with dates as days since 1970-01-01."""
    model_inputs = MonthlyPlan.read(spark, data_dir, settings).model_inputs
    return build_summary_profile(
        model_inputs.selectExpr(*INPUT_COLUMNS, *LABEL_COLUMNS), ID_COLUMNS
    )


@scratch_scope()
def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each exploratory report to its own table, and return the report names and row counts.

    The month-grain history is built once and shared across reports.
    """
    plan = SharedMonthlyPlan.read(spark, data_dir, settings)
    invoices, payments = plan.invoices, plan.payments
    reports = Output(spark, output_dir).publish(
        due_date_benchmark=lambda: cash_error.due_date_benchmark(
            _validation_inputs(plan)
        ),
        profile_inputs=lambda: inputs.profile_inputs(invoices, payments),
        key_multiplicity=lambda: inputs.key_multiplicity(invoices, payments),
        unpaid_invoice_share=lambda: inputs.unpaid_invoice_share(invoices, payments),
        entity_cardinality=lambda: inputs.entity_cardinality(invoices),
        relationship_cardinality=lambda: inputs.relationship_cardinality(invoices),
        monthly_payment_volume=lambda: inputs.monthly_payment_volume(payments),
        payment_histograms=lambda: inputs.payment_histograms(payments),
        value_distribution=lambda: inputs.value_distribution(invoices),
        sentinel_date_audit=lambda: inputs.sentinel_date_audit(invoices),
        fx_reconciliation=lambda: exchange_rates.fx_reconciliation(payments),
        fx_outliers=lambda: exchange_rates.fx_outliers(invoices, settings),
        fx_spread=lambda: exchange_rates.fx_spread(plan.clean_invoices),
        payment_behaviour=lambda: collections.payment_behaviour(plan.entries),
        currency_stats=lambda: collections.currency_stats(plan.stored_labelled),
        customer_risk=lambda: collections.customer_risk(plan.stored_labelled),
        cleared_vs_collected=lambda: collections.cleared_vs_collected(plan.end_states),
        collection_rates=lambda: collections.collection_rates(plan.end_states),
        date_coverage=lambda: collections.date_coverage(
            plan.stored_labelled, plan.coverage, settings
        ),
        collection_speed=lambda: collections.collection_speed(plan.stored_labelled),
        feature_histograms=lambda: collections.feature_histograms(plan.stored_labelled),
        monthly_invoice_volume=lambda: collections.monthly_invoice_volume(
            invoices, plan.stored_labelled
        ),
        collection_trend=lambda: collections.collection_trend(plan.stored_labelled),
        customer_averages=lambda: collections.customer_averages(plan.model_inputs),
        cash_due_vs_paid=lambda: _cash_gaps(plan),
        cash_gap_summary=lambda: cash.cash_gap_summary(_cash_gaps(plan)),
    )
    return union_by_name(
        aggregate_by(df, report=literal(name), row_count="count(*)")
        for name, df in reports.items()
    )


def _cash_gaps(plan: MonthlyPlan) -> DataFrame:
    """Compare monthly cash due and paid. ``plan.cash`` is accessed first so coverage can be derived from it."""
    return cash.cash_due_vs_paid(plan.cash, plan.history, plan.coverage)


def _validation_inputs(plan: MonthlyPlan) -> DataFrame:
    return plan.folded_inputs.filter("split = 'validation'")
