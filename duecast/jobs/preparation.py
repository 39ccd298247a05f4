"""Jobs that clean the inputs and build the ledger at daily and monthly grain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecast.errors import DataQualityError
from duecast.functions.expressions import aggregate_by
from duecast.operators.rules import get_excluded_rows, require_invariants
from duecast.plans.base import Plan
from duecast.plans.daily import AuditedDailyPlan
from duecast.plans.monthly import INPUT_COLUMNS, MonthlyPlan
from duecast.receivables import invoices, payments
from duecast.receivables.monthly import LABEL_COLUMNS
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import read_table
from duecast.storage.output import Output
from duecast.storage.scratch import materialize, scratch_scope


def clean_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate and normalise invoices, and filter out those ineligible for modelling.

    Writes ``quarantined_invoices``. The cutoff, month limits and exchange rate bounds come from ``settings``.
    """
    raw_df = read_table(spark, data_dir, "invoices")
    Output(spark, output_dir).table("quarantined_invoices").replace(
        get_excluded_rows(raw_df, invoices.INVOICE_CHECKS)
    )
    return invoices.clean_invoices(raw_df, settings)


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate payments, including consistency with their invoices, and drop those without an amount.

    Writes ``quarantined_payments``.
    """
    plan = Plan.read(spark, data_dir)
    validated_df = materialize(
        payments.validate_payments(plan.payments, plan.invoice_terms, plan.hot_invoices)
    )
    Output(spark, output_dir).table("quarantined_payments").replace(
        validated_df.filter(payments.IS_INVALID)
    )
    return validated_df.filter(payments.IS_ACCEPTED).selectExpr(
        "payment_seq",
        "invoice_id",
        "company_id",
        "transaction_date",
        "amount",
        "root_exchange_rate_value",
        "converted_amount",
    )


@scratch_scope()
def payment_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the cumulative payment ledger: one row per invoice and cumulative share paid.

    Writes ``ledger``, ``filter_audit`` and the quarantined invoices and payments. With ``strict``,
    any invalid row fails the job after the quarantine tables are written, leaving the ledger unchanged.
    """
    plan = AuditedDailyPlan.read(spark, data_dir, settings)
    output = Output(spark, output_dir)
    table_builders = {"ledger": lambda: plan.ledger, "filter_audit": lambda: plan.audit}
    if not strict:
        return output.publish(**table_builders, **plan.quarantine)["ledger"]
    invalid_counts = {
        name: df.count() for name, df in output.publish(**plan.quarantine).items()
    }
    if any(invalid_counts.values()):
        raise DataQualityError(
            "invalid rows found: "
            + ", ".join(f"{count} in {name}" for name, count in invalid_counts.items())
        )
    return output.publish(**table_builders)["ledger"]


def clean_invoices_monthly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean invoices at monthly grain for analysis, starting from the first month with payments."""
    return MonthlyPlan.read(spark, data_dir, settings).clean_invoices


@scratch_scope()
def monthly_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the ledger at monthly grain, marking the month in which each invoice was collected.

    Writes ``monthly_ledger`` after checking that no invoice is collected or cleared in multiple months.
    """
    ledger = MonthlyPlan.read(spark, data_dir, settings).ledger
    return (
        Output(spark, output_dir)
        .table("monthly_ledger")
        .replace(ledger, check=_validate_single_closing_month)
    )


def monthly_model_inputs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the base table for reports: features, labels and company shares at one sampled month per invoice."""
    plan = MonthlyPlan.read(spark, data_dir, settings)
    require_invariants(
        plan.stored_labelled,
        "monthly model inputs",
        one_row_per_invoice="count(DISTINCT invoice_id) = count(*)",
        labelled="count(collected_per_month) = count(*)",
        open_uncollected="count_if(status = 'OPEN' AND collected_month IS NOT NULL) = 0",
    )
    return plan.model_inputs.selectExpr(*INPUT_COLUMNS, *LABEL_COLUMNS)


def monthly_open_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_month: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute monthly features for open invoices, by default as of the last complete month."""
    return (
        MonthlyPlan.read(spark, data_dir, settings)
        .open_inputs(forecast_month)
        .selectExpr(*INPUT_COLUMNS)
    )


def _validate_single_closing_month(ledger: DataFrame) -> None:
    closing_stats = aggregate_by(
        ledger,
        ["invoice_id"],
        collections="count(collected_month)",
        spread="max(cleared_month) > min(cleared_month)",
    )
    require_invariants(
        closing_stats,
        "monthly ledger",
        one_collected_month="count_if(collections > 1) = 0",
        one_cleared_month="count_if(spread) = 0",
    )
