"""Jobs that validate the inputs and audit the rows dropped during preparation.

With ``strict``, a validation job raises an error listing the failed checks.
"""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import (
    with_columns,
    is_in,
    literal,
    union_by_name,
    aggregate_by,
)
from duecast.operators.rules import count_violations, raise_on_failure
from duecast.plans.daily import DailyPlan
from duecast.plans.monthly import SharedMonthlyPlan
from duecast.plans.training import (
    ADVISORY_INVARIANTS,
    AuditedTrainingPlan,
    TrainingPlan,
)
from duecast.receivables.invoices import INVOICE_CHECKS
from duecast.receivables.ledger import ledger_entries
from duecast.receivables.payments import (
    INVOICE_MATCH_CHECKS,
    PAYMENT_CHECKS,
    join_with_invoices,
)
from duecast.reports import exchange_rates, inputs
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import read_table
from duecast.storage.scratch import materialize


def validate_invoices(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the raw invoices that fail each input check."""
    report = count_violations(read_table(spark, data_dir, "invoices"), INVOICE_CHECKS)
    return _enforce_checks(report, "violations > 0", "invoices") if strict else report


def validate_payments(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the raw payments that fail each input check."""
    report = count_violations(
        read_table(spark, data_dir, "invoice_payments"), PAYMENT_CHECKS
    )
    return _enforce_checks(report, "violations > 0", "payments") if strict else report


def validate_joined(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the payments that exceed the invoice amount or don't match the invoice's company."""
    plan = DailyPlan.read(spark, data_dir)
    joined_df = join_with_invoices(plan.payments, plan.invoice_terms, plan.hot_invoices)
    report = with_columns(
        count_violations(joined_df, INVOICE_MATCH_CHECKS),
        violation_share="try_divide(violations, rows_checked)",
    )
    return (
        _enforce_checks(report, "violations > 0", "payments and their invoices")
        if strict
        else report
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoice ids referenced by payments but missing from the invoice table."""
    plan = DailyPlan.read(spark, data_dir)
    return inputs.orphan_payments(plan.invoices, plan.payments)


def fx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest difference between a payment's stored USD amount and its amount times its exchange rate."""
    return exchange_rates.fx_reconciliation(
        read_table(spark, data_dir, "invoice_payments")
    )


def sentinel_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sentinel and missing cleared dates by reporting where they conflict with the invoice status."""
    return inputs.sentinel_date_audit(read_table(spark, data_dir, "invoices"))


def filter_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much data each exclusion rule removes between the raw tables and the training set."""
    return AuditedTrainingPlan.read(spark, data_dir, settings).audit


def check_training_invariants(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Verify the grain, labels, weights and sampled dates of the training data before fitting.

    The two range checks on the sampled dates are advisory and never fail the job.
    """
    report = TrainingPlan.read(spark, data_dir, settings).invariants
    failure_condition = f"NOT passed AND NOT {is_in('check_name', ADVISORY_INVARIANTS)}"
    return (
        _enforce_checks(report, failure_condition, "training data")
        if strict
        else report
    )


def dropped_payments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the clean payments excluded from the ledger, each with its drop reason."""
    plan = DailyPlan.read(spark, data_dir, settings)
    entries = ledger_entries(plan.clean_invoices, plan.payments, plan.hot_invoices)
    return entries.filter("drop_reason IS NOT NULL").selectExpr(
        "payment_seq",
        "invoice_id",
        "transaction_date",
        "amount",
        "int(payment_number) AS payment_number",
        "amount_pmt_pct_cum",
        "drop_reason AS reason",
    )


def stage_totals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile row counts, invoice counts, shares and weights across the preparation stages."""
    daily = DailyPlan.read(spark, data_dir, settings)
    training = TrainingPlan.over(daily)
    monthly = SharedMonthlyPlan.over(daily)
    stages = {
        "training_set": lambda: training.training_set,
        "monthly_model_inputs": lambda: monthly.model_inputs.drop("inv_company_weight"),
        "payment_ledger": lambda: daily.ledger,
        "invoice_outcomes": lambda: training.outcomes,
        "monthly_ledger": lambda: monthly.ledger,
        "clean_invoices_monthly": lambda: monthly.clean_invoices,
        "clean_invoices": lambda: daily.clean_invoices,
        "clean_payments": lambda: daily.clean_payments,
        "invoices": lambda: daily.invoices.withColumnRenamed("id", "invoice_id"),
        "invoice_payments": lambda: daily.payments,
    }
    return union_by_name(
        map(_aggregate_stage_totals, stages, run_concurrently(spark, stages.values()))
    )


def _aggregate_stage_totals(name: str, rows: DataFrame) -> DataFrame:
    def sum_or_null(column: str) -> str:
        return f"sum({column})" if column in rows.columns else "double(NULL)"

    return aggregate_by(
        rows,
        stage=literal(name),
        row_count="count(*)",
        invoices="count(DISTINCT invoice_id)",
        share_sum=sum_or_null("inv_pct_of_company_total"),
        weight_sum=sum_or_null("inv_company_weight"),
    )


def _enforce_checks(
    report: DataFrame, failure_condition: str, dataset_name: str
) -> DataFrame:
    report = materialize(report)
    raise_on_failure(report, failure_condition, dataset_name)
    return report
