"""Invoice validation and cleaning.

An invoice is *valid* when it has all the fields required for downstream calculations. It is *clean*
when it also has no implausible dates or exchange rates that would mislead a model.
"""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal
from duecast.functions.months import month_start, months_apart
from duecast.operators.rules import Rules, exclude
from duecast.settings import DEFAULT_SETTINGS, Settings

INVOICE_CHECKS: Rules = {
    "missing_id": "id IS NULL",
    "missing_invoice_date": "invoice_date IS NULL",
    "missing_status": "status IS NULL",
    "missing_amount": "amount_inv IS NULL",
    "missing_rate": "root_exchange_rate_value IS NULL",
    "missing_currency": "currency IS NULL",
    "missing_company": "company_id IS NULL",
    "missing_customer": "customer_id IS NULL",
    "amount_not_positive": "amount_inv <= 0",
    "rate_not_positive": "root_exchange_rate_value <= 0",
}


def valid_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Return the invoices that pass every check, with their payment term and USD amount."""
    return with_columns(
        exclude(raw_invoices, INVOICE_CHECKS).withColumnRenamed("id", "invoice_id"),
        invoice_month=month_start("invoice_date"),
        months_allowed=months_apart("invoice_date", "due_date"),
        converted_amount_inv="amount_inv * root_exchange_rate_value",
    )


def normalised_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Return valid invoices, replacing the placeholder ``cleared_date`` of open invoices with null."""
    return valid_invoices(raw_invoices).selectExpr(
        "invoice_id",
        "company_id",
        "customer_id",
        "status",
        "currency",
        "invoice_date",
        "invoice_month",
        "due_date",
        "if(status = 'OPEN', NULL, cleared_date) AS cleared_date",
        "months_allowed",
        "amount_inv",
        "root_exchange_rate_value",
        "converted_amount_inv",
    )


def usd_rate_out_of_band(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate for USD invoices whose exchange rate is outside the tolerance around 1."""
    min_rate, max_rate = map(literal, settings.usd_rate_band)
    return f"(currency = 'USD' AND root_exchange_rate_value NOT BETWEEN {min_rate} AND {max_rate})"


def exclusion_rules(settings: Settings = DEFAULT_SETTINGS) -> Rules:
    """Return the rules that exclude normalised invoices from the ledger and the models."""
    max_term = settings.max_months_allowed
    max_delay = settings.max_months_to_clear
    min_due_date = settings.earliest_due_date
    return {
        "no due date": "due_date IS NULL",
        "due before issue": "due_date < invoice_date",
        f"term above {max_term} months": f"months_allowed > {max_term}",
        f"due earlier than {min_due_date}": f"due_date < {literal(min_due_date)}",
        "implausible rate on a dollar invoice": usd_rate_out_of_band(settings),
        "cleared before issue": "cleared_date < invoice_date",
        f"took more than {max_delay} months to clear": f"{months_apart('invoice_date', 'cleared_date')} > {max_delay}",
    }


def clean_invoices(
    raw_invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the normalised invoices that match no exclusion rule."""
    return exclude(normalised_invoices(raw_invoices), exclusion_rules(settings))
