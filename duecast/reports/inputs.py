"""Data profiling and cardinality reports for raw invoices and payments."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    fraction_where,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.functions.months import month_start, months_apart
from duecast.operators import profile
from duecast.operators.histogram import compute_histograms
from duecast.operators.ordering import with_row_number
from duecast.session import run_concurrently
from duecast.sources.schemas import ID_COLUMNS, LOAD_COLUMNS

# Maps each relation to (grouping column, column whose distinct values are counted).
_RELATIONSHIPS = {
    "companies_per_customer": ("customer_id", "company_id"),
    "currencies_per_customer": ("customer_id", "currency"),
    "companies_per_account": ("account_id", "company_id"),
}


def key_multiplicity(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the distribution of row counts per key: invoices per id and payments per invoice."""
    relations = {
        "invoices_per_id": (invoices, "id"),
        "payments_per_invoice": (payments, "invoice_id"),
    }
    group_sizes = union_by_name(
        aggregate_by(df, [key], rows_per_key="count(*)").selectExpr(
            f"{literal(name)} AS relation", "rows_per_key"
        )
        for name, (df, key) in relations.items()
    )
    # The window is small: n rows can't form more than sqrt(2n) distinct group sizes.
    counts = aggregate_by(
        group_sizes, ["relation", "rows_per_key"], key_count="count(*)"
    )
    return with_columns(
        counts, key_share="key_count / sum(key_count) OVER (PARTITION BY relation)"
    )


def unpaid_invoice_share(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row with the count and share of invoices that have no matching payment."""
    paid_ids = payments.selectExpr("invoice_id AS id", "true AS paid").distinct()
    return aggregate_by(
        invoices.join(paid_ids, "id", "left"),
        invoices="count(*)",
        unpaid_invoices="count_if(paid IS NULL)",
        unpaid_share=fraction_where("paid IS NULL"),
    )


def orphan_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per invoice id that is referenced in ``payments`` but missing from ``invoices``."""
    payments_by_invoice = aggregate_by(
        payments.filter("invoice_id IS NOT NULL"),
        ["invoice_id"],
        payments="count(*)",
        first_transaction_date="min(transaction_date)",
        last_transaction_date="max(transaction_date)",
    )
    return payments_by_invoice.join(
        invoices.selectExpr("id AS invoice_id"), "invoice_id", "left_anti"
    )


def entity_cardinality(invoices: DataFrame) -> DataFrame:
    """Count each company's invoices by status and its distinct customers, currencies and accounts."""
    combinations = aggregate_by(
        invoices.filter("company_id IS NOT NULL"),
        ["company_id", "customer_id", "currency", "account_id"],
        size="count(*)",
        still_open="count_if(status = 'OPEN')",
        cleared="count_if(status = 'CLEARED')",
    )
    return aggregate_by(
        combinations,
        ["company_id"],
        invoices="sum(size)",
        open_invoices="sum(still_open)",
        cleared_invoices="sum(cleared)",
        customers="count(DISTINCT customer_id)",
        currencies="count(DISTINCT currency)",
        accounts="count(DISTINCT account_id)",
    )


def relationship_cardinality(invoices: DataFrame) -> DataFrame:
    """Count customers or accounts by their number of distinct companies or currencies."""
    unpivot_expr = inline_structs(
        named_struct(
            relation=literal(name),
            entity=f"string({entity_col})",
            value=f"string({value_col})",
        )
        for name, (entity_col, value_col) in _RELATIONSHIPS.items()
    )
    combinations = invoices.selectExpr(
        "customer_id", "account_id", "company_id", "currency"
    ).distinct()
    entities = combinations.selectExpr(unpivot_expr).filter("entity IS NOT NULL")
    counts = aggregate_by(
        entities, ["relation", "entity"], distinct_values="count(DISTINCT value)"
    )
    return aggregate_by(counts, ["relation", "distinct_values"], entities="count(*)")


def value_distribution(invoices: DataFrame, top_delays: int = 20) -> DataFrame:
    """Compute frequencies of all statuses and payment terms, and the ``top_delays`` most common clearing delays."""
    measures = {
        "status": "status",
        "months_allowed": months_apart("invoice_date", "due_date"),
        "months_to_clear": months_apart("invoice_date", "cleared_date"),
    }
    unpivot_expr = inline_structs(
        named_struct(measure=literal(name), value_text=f"string({expr})")
        for name, expr in measures.items()
    )
    counts = aggregate_by(
        invoices.selectExpr(unpivot_expr),
        ["measure", "value_text"],
        invoices="count(*)",
    )
    ranked = with_row_number(
        counts,
        ["measure"],
        ["-invoices", "value_text IS NULL", "value_text"],
        "position",
    )
    top_values = ranked.filter(
        f"measure <> 'months_to_clear' OR position <= {top_delays}"
    )
    return top_values.withColumn(
        "total", aggregate_by(invoices, total="count(*)").scalar()
    ).selectExpr(
        "measure",
        "int(position) AS position",
        "value_text",
        "invoices",
        "invoices / total AS invoice_share",
    )


def sentinel_date_audit(invoices: DataFrame) -> DataFrame:
    """Count open invoices with a cleared date and other invoices without one, by status and cleared date."""
    return aggregate_by(
        invoices.filter("(status <=> 'OPEN') = (cleared_date IS NOT NULL)"),
        ["status", "cleared_date"],
        invoices="count(*)",
        first_invoice_date="min(invoice_date)",
        last_invoice_date="max(invoice_date)",
    )


def monthly_payment_volume(payments: DataFrame) -> DataFrame:
    """Count payments and distinct paid invoices per month."""
    return aggregate_by(
        payments.filter("transaction_date IS NOT NULL"),
        [f"{month_start('transaction_date')} AS transaction_month"],
        invoices_paid="count(DISTINCT invoice_id)",
        payments="count(*)",
    )


def monthly_payment_sketches(payments: DataFrame) -> DataFrame:
    """Compute each month's payment count and a HyperLogLog sketch (a few kilobytes) of its paid invoice ids."""
    return aggregate_by(
        payments.filter("transaction_date IS NOT NULL AND invoice_id IS NOT NULL"),
        [f"{month_start('transaction_date')} AS transaction_month"],
        payments="count(*)",
        invoices_sketch=profile.distinct_sketch("invoice_id"),
    )


def paid_invoice_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_payment_sketches` into monthly, yearly and overall estimates."""
    periods = "array(date_format(transaction_month, 'yyyy-MM'), date_format(transaction_month, 'yyyy'), 'all')"
    return aggregate_by(
        sketches.selectExpr("*", f"explode({periods}) AS period"),
        ["period"],
        payments="sum(payments)",
        invoices_estimate="hll_sketch_estimate(hll_union_agg(invoices_sketch))",
    )


def payment_histograms(payments: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of payment amounts and exchange rates."""
    return compute_histograms(
        payments, ["amount", "root_exchange_rate_value", "converted_amount"], bins
    ).drop("density")


def profile_inputs(
    invoices: DataFrame, payments: DataFrame, exact: bool = True
) -> DataFrame:
    """Return one row of exact or approximate statistics per source column, excluding load metadata."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats = (profile.exact_profile if exact else profile.approximate_profile)(
            df, ID_COLUMNS
        )
        return stats.selectExpr(f"{literal(table_name)} AS table_name", "*")

    actions = [
        lambda: profile_table("invoices", invoices),
        lambda: profile_table("invoice_payments", payments.drop(*LOAD_COLUMNS)),
    ]
    return union_by_name(run_concurrently(invoices.sparkSession, actions))
