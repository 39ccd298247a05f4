"""Monthly receivables tables for analysis, limited to months with complete payment data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.expressions import date_literal, with_columns, aggregate_by
from duecast.functions.months import month_number, month_start, months_apart
from duecast.functions.sampling import sample_period, sampling_hash
from duecast.operators.rules import Rules, any_match, exclude
from duecast.receivables.features import latest_step_before
from duecast.receivables.invoices import usd_rate_out_of_band, valid_invoices
from duecast.receivables.ledger import with_final_state
from duecast.settings import DEFAULT_SETTINGS, Settings

INVOICE_COLUMNS = (
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "invoice_month",
    "due_month",
    "forecast_month",
    "months_allowed",
    "amount_inv",
)
FEATURE_COLUMNS = (
    "prior_remaining_inv_pct",
    "months_open",
    "month_due",
    "due_per_month",
)
LABEL_COLUMNS = (
    "collected_month",
    "final_remaining_inv_pct",
    "months_to_final_state",
    "collected_per_month",
)

_IMPLAUSIBLE_COLLECTIONS: Rules = {
    "collected before the month of issue": "collected_date < invoice_month",
    "cleared before the month of collection": f"cleared_month < {month_start('collected_date')}",
    "collected but never cleared": "final_level = 1 AND cleared_month IS NULL",
}


@dataclass(frozen=True)
class PaymentCoverage:
    """The first and last complete months with payments, and the incomplete month after them."""

    first_month: date | None
    last_month: date | None
    unfinished_month: date | None

    @classmethod
    def of(cls, months: Sequence[date]) -> "PaymentCoverage":
        """Build coverage from the sorted months with clean payments. Only the first and last two are used."""
        return (
            cls(months[0], *months[-2:])
            if len(months) > 1
            else cls(None, None, max(months, default=None))
        )

    def is_complete(self, date_expr: str) -> str:
        """Return a SQL predicate that is true when ``date_expr`` is before the incomplete month."""
        return f"{date_expr} < {date_literal(self.unfinished_month)}"


def monthly_cash(clean_payments: DataFrame) -> DataFrame:
    """Sum USD payment amounts by ``transaction_month``."""
    month_expr = f"{month_start('transaction_date')} AS transaction_month"
    return aggregate_by(
        clean_payments, [month_expr], amount_paid_usd="sum(converted_amount)"
    )


def clean_invoices(
    raw_invoices: DataFrame,
    coverage: PaymentCoverage,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return valid invoices issued since the first payment month, with plausible terms, clearing times and rates.

    Clearing time uses the raw cleared date, so the placeholder on open invoices is also checked.
    """
    rules = {
        "issued before payments begin": f"(invoice_month >= {date_literal(coverage.first_month)}) IS NOT TRUE",
        "term missing or out of range": f"(months_allowed BETWEEN 0 AND {settings.max_months_allowed}) IS NOT TRUE",
        "clearing out of range": f"months_to_clear NOT BETWEEN 0 AND {settings.max_months_to_clear}",
        "implausible rate on a dollar invoice": usd_rate_out_of_band(settings),
    }
    invoices = with_columns(
        valid_invoices(raw_invoices),
        months_to_clear=months_apart("invoice_date", "cleared_date"),
    )
    cleared_month = month_start("cleared_date")
    return exclude(invoices, rules).selectExpr(
        "invoice_id",
        "company_id",
        "customer_id",
        "status",
        "currency",
        "invoice_month",
        f"{month_start('due_date')} AS due_month",
        f"if(status = 'OPEN', NULL, {cleared_month}) AS cleared_month",
        f"least({cleared_month}, {date_literal(coverage.last_month)}) AS final_month_open",
        "months_allowed",
        "months_to_clear",
        "amount_inv",
        "root_exchange_rate_value",
        "converted_amount_inv",
    )


def drop_implausible_collections(history: DataFrame) -> DataFrame:
    """Drop collection steps that conflict with the issue or cleared month, and invoices left with no steps."""
    is_implausible = any_match(_IMPLAUSIBLE_COLLECTIONS.values())
    filtered_df = history.filter(f"size(steps) > 1 OR NOT {is_implausible}")
    return with_final_state(
        with_columns(
            filtered_df,
            steps=f"if({is_implausible}, slice(steps, 1, size(steps) - 1), steps)",
        )
    )


def ledger_rows(history: DataFrame) -> DataFrame:
    """Explode a monthly history to one row per step, flagging the step that fully pays the invoice."""
    return history.selectExpr("*", "inline(steps)").selectExpr(
        "invoice_id",
        f"{month_start('day')} AS transaction_month",
        "company_id",
        "status",
        "invoice_month",
        "due_month",
        "cleared_month",
        "level AS amount_pmt_pct_cum",
        "level = 1 AS collected",
        "if(collected, transaction_month, NULL) AS collected_month",
    )


def with_end_state(history: DataFrame) -> DataFrame:
    """Add the ``collected`` flag and ``collected_month`` to each invoice."""
    return with_columns(
        history,
        collected="final_level = 1",
        collected_month=month_start("collected_date"),
    )


def with_features(history: DataFrame) -> DataFrame:
    """Add features as of ``forecast_month``. Month numbers are not clipped, to show how overdue an invoice is."""
    return with_columns(
        history,
        prior_remaining_inv_pct=f"1 - coalesce({latest_step_before('forecast_month')}.level, 0)",
        months_open=month_number("invoice_month", "forecast_month"),
        month_due=month_number("forecast_month", "due_month"),
        due_per_month="1 / greatest(month_due, 1)",
    )


def labelled_sample(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample one open month per invoice and compute its features and labels for that month."""
    end_states = with_columns(
        with_end_state(history), end_month="coalesce(collected_month, final_month_open)"
    )
    sampled_df = with_columns(
        end_states.filter("end_month >= invoice_month"),
        forecast_month=sample_period(
            sampling_hash("invoice_id", settings.sample_seed),
            "invoice_month",
            "end_month",
        ),
    )
    labelled_df = with_columns(
        with_features(sampled_df),
        final_remaining_inv_pct="1 - final_level",
        months_to_final_state=month_number("forecast_month", "end_month"),
        collected_per_month="(prior_remaining_inv_pct - final_remaining_inv_pct) / months_to_final_state",
    )
    return labelled_df.selectExpr(
        *INVOICE_COLUMNS,
        *FEATURE_COLUMNS,
        *LABEL_COLUMNS,
        "status",
        "converted_amount_inv",
    )
