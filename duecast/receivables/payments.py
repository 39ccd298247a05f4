"""Payment validation: row-level checks and consistency checks against invoices."""

import math

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, union_by_name
from duecast.operators.joins import HotKeys
from duecast.operators.rules import Rules, all_matches, any_match, exclude, first_match
from duecast.settings import DEFAULT_SETTINGS, Settings

ACCEPTED = "accepted"
MISSING_AMOUNT = "missing_amount"

# Target number of rows (invoices plus payments) per task in the sort-merge join.
PAIRED_ROWS_PER_TASK = 500_000

# SQL predicates for the output of validate_payments.
IS_ACCEPTED = f"(verdict = '{ACCEPTED}')"
IS_INVALID = f"(verdict NOT IN ('{ACCEPTED}', '{MISSING_AMOUNT}'))"

PAYMENT_CHECKS: Rules = {
    "missing_invoice_id": "invoice_id IS NULL",
    "missing_transaction_date": "transaction_date IS NULL",
    "missing_rate": "root_exchange_rate_value IS NULL",
    "rate_not_positive": "root_exchange_rate_value <= 0",
    "amount_not_positive": "amount <= 0",
    "converted_mismatch": "(amount IS NULL) <> (converted_amount IS NULL)",
}

INVOICE_MATCH_CHECKS: Rules = {
    "payment_exceeds_invoice": "amount > invoice_amount",
    "company_mismatch": "company_id <> invoice_company_id",
}

# A payment without an amount is well-formed, but can't affect a balance.
AMOUNT_RULE: Rules = {MISSING_AMOUNT: "amount IS NULL"}

_ORPHAN_CHECK: Rules = {
    "unknown_invoice": "invoice_id IS NOT NULL AND invoice_found IS NULL"
}

_VERDICT_RULES: Rules = {
    "invalid": any_match(PAYMENT_CHECKS.values()),
    "orphan": any_match(_ORPHAN_CHECK.values()),
    "conflict": any_match(INVOICE_MATCH_CHECKS.values()),
    **AMOUNT_RULE,
}


def hot_invoices(payments: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> HotKeys:
    """Find invoices with too many payments for one task. All payment-to-invoice joins use these hot keys."""
    return HotKeys.find(payments, ["invoice_id"], settings.payments_per_task)


def invoice_terms(invoices: DataFrame, id_col: str = "id") -> DataFrame:
    """Select the invoice columns needed to validate payments, without filtering out invalid invoices."""
    return invoices.selectExpr(
        f"{id_col} AS invoice_id",
        "amount_inv AS invoice_amount",
        "company_id AS invoice_company_id",
        "true AS invoice_found",
    )


def join_with_invoices(
    payments: DataFrame, terms: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join invoices to payments, returning one row per matched payment and one per unpaid invoice.

    Partitions are sized by row count: these narrow rows compress so well that sizing by shuffle bytes
    would leave each task sorting millions. For hot keys, the left join is rewritten as an inner join
    plus an anti join, because its right side can't be split.
    """
    required_partitions = math.ceil(
        (payments.count() + terms.count()) / PAIRED_ROWS_PER_TASK
    )
    num_partitions = max(
        required_partitions, payments.sparkSession.sparkContext.defaultParallelism
    )
    keyed_payments = payments.filter("invoice_id IS NOT NULL")
    invoice_side, payment_side = (
        hot_keys.without(df).repartition(num_partitions, "invoice_id")
        for df in (terms, keyed_payments)
    )
    unskewed_df = invoice_side.join(payment_side.hint("merge"), "invoice_id", "left")
    if not hot_keys:
        return unskewed_df
    invoice_side = hot_keys.only(terms)
    payment_side = hot_keys.only(keyed_payments)
    unpaid_invoices = invoice_side.join(
        payment_side.select("invoice_id").distinct(), "invoice_id", "left_anti"
    )
    return union_by_name(
        [
            unskewed_df,
            hot_keys.spread_join(payment_side, invoice_side),
            unpaid_invoices,
        ],
        fill=True,
    )


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments that have an amount and pass all checks that don't require invoice data."""
    return exclude(payments, {**PAYMENT_CHECKS, **AMOUNT_RULE})


def clean_payments(
    payments: DataFrame, terms: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join valid payments to their invoice terms, dropping unmatched or conflicting payments."""
    return exclude(
        hot_keys.join(filter_valid_payments(payments), terms), INVOICE_MATCH_CHECKS
    )


def validate_payments(
    payments: DataFrame, terms: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``verdict`` to every payment, with all failed checks in ``reasons`` (null if ``accepted``)."""
    reasons_expr = all_matches(
        {**PAYMENT_CHECKS, **_ORPHAN_CHECK, **INVOICE_MATCH_CHECKS, **AMOUNT_RULE}
    )
    validated_df = with_columns(
        hot_keys.join(payments, terms, "left"),
        verdict=first_match(_VERDICT_RULES, otherwise=ACCEPTED),
        reasons=f"if(verdict = '{ACCEPTED}', NULL, {reasons_expr})",
    )
    return validated_df.selectExpr(*payments.columns, "verdict", "reasons")
