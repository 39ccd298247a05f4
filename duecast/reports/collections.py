"""Invoice collection reports by month, currency and customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    date_literal,
    with_columns,
    is_in,
    literal,
    inline_structs,
    fraction_where,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.functions.months import month_start
from duecast.functions.numeric import stable_mean, zero_if_below
from duecast.operators.histogram import compute_histograms
from duecast.operators.ordering import rank_descending
from duecast.receivables.monthly import PaymentCoverage
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.scratch import materialize

MAJOR_CURRENCIES = ("USD", "EUR", "GBP")
ESTABLISHED_CUSTOMER_INVOICES = 30

_SHARE_UNCOLLECTED = fraction_where("collected_month IS NULL")

_CUSTOMER_MEASURES = (
    "months_allowed",
    "amount_inv",
    "inv_pct_of_company_total",
    "prior_remaining_inv_pct",
    "final_remaining_inv_pct",
    "months_open",
    "month_due",
    "due_per_month",
    "months_to_final_state",
    "collected_per_month",
)
_FRACTIONS = tuple(
    name for name in _CUSTOMER_MEASURES if "_pct" in name or name.endswith("_per_month")
)


def payment_behaviour(entries: DataFrame) -> DataFrame:
    """Return one row with the shares of monthly ledger entries that are partial, negligible, overpaid or early."""
    collected_early = "drop_reason IS NULL AND amount_pmt_pct_cum = 1 AND transaction_date < invoice_month"
    return aggregate_by(
        with_columns(entries, fraction="amount / amount_inv"),
        pairs="count(*)",
        share_above_in_usd=fraction_where("converted_amount > converted_amount_inv"),
        share_negligible=fraction_where("fraction <= 1e-4"),
        share_overpaid=fraction_where("amount_pmt_pct_cum > 1"),
        share_partial="try_divide(count_if(fraction < 1), count(fraction))",
        mean_fraction="avg(fraction)",
        min_fraction="min(fraction)",
        share_collected_early=f"try_divide(count_if({collected_early}), count_if(drop_reason IS NULL))",
    )


def cleared_vs_collected(end_states: DataFrame) -> DataFrame:
    """Compare the share cleared and mean time to clear of collected and uncollected invoices."""
    return aggregate_by(
        end_states,
        ["collected"],
        invoices="count(*)",
        share_cleared=fraction_where("status = 'CLEARED'"),
        mean_months_to_clear="avg(months_to_clear)",
        mean_periods_to_clear="avg(months_to_clear / (months_allowed + 1))",
    )


def collection_rates(end_states: DataFrame) -> DataFrame:
    """Return one row with the share of invoices collected, overall and among cleared invoices."""
    return aggregate_by(
        end_states,
        invoices="count(*)",
        share_collected=fraction_where("collected"),
        cleared_invoices="count_if(status = 'CLEARED')",
        cleared_share_collected="avg(int(collected)) FILTER (WHERE status = 'CLEARED')",
        cleared_mean_paid="avg(final_level) FILTER (WHERE status = 'CLEARED')",
    )


def date_coverage(
    labelled: DataFrame,
    coverage: PaymentCoverage,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row with the payment coverage period and statistics on out-of-range due dates."""
    return aggregate_by(
        labelled,
        first_month=date_literal(coverage.first_month),
        last_month=date_literal(coverage.last_month),
        invoices="count(*)",
        share_due_after_last=fraction_where(
            f"due_month > {date_literal(coverage.last_month)}"
        ),
        due_before_cutoff=f"count_if(due_month < {literal(settings.earliest_due_date)})",
    )


def collection_speed(labelled: DataFrame) -> DataFrame:
    """Compute the mean monthly collection rate by relative due month (``month_due``)."""
    return aggregate_by(
        labelled,
        ["month_due"],
        invoices="count(*)",
        mean_collected_per_month="avg(collected_per_month)",
    )


def collection_trend(labelled: DataFrame) -> DataFrame:
    """Compute the mean collected and due rates and the uncollected share for each due month."""
    return aggregate_by(
        labelled,
        ["due_month"],
        invoices="count(*)",
        mean_collected_per_month="avg(collected_per_month)",
        mean_due_per_month="avg(due_per_month)",
        share_uncollected=_SHARE_UNCOLLECTED,
    )


def feature_histograms(labelled: DataFrame, bins: int = 14) -> DataFrame:
    """Compute histograms of ``month_due``, ``due_per_month`` and ``collected_per_month``."""
    return compute_histograms(
        labelled, ["month_due", "due_per_month", "collected_per_month"], bins
    )


def monthly_invoice_volume(invoices: DataFrame, labelled: DataFrame) -> DataFrame:
    """Count raw and modelled invoices by issue and due month, and modelled invoices also by forecast month."""

    def unpivot_months(df: DataFrame, **date_cols: str) -> DataFrame:
        month_structs = (
            named_struct(basis=literal(name), month_start=month_start(column))
            for name, column in date_cols.items()
        )
        return df.selectExpr(inline_structs(month_structs)).filter(
            "month_start IS NOT NULL"
        )

    raw = unpivot_months(
        invoices, raw_invoice_month="invoice_date", raw_due_month="due_date"
    )
    modelled = unpivot_months(
        labelled,
        invoice_month="invoice_month",
        due_month="due_month",
        forecast_month="forecast_month",
    )
    return aggregate_by(
        union_by_name([raw, modelled]), ["basis", "month_start"], invoices="count(*)"
    )


def currency_stats(labelled: DataFrame) -> DataFrame:
    """Compute collection rates per currency, ranked by the share of uncollected invoices."""
    currencies = aggregate_by(
        labelled,
        ["currency"],
        invoices="count(*)",
        mean_collected_per_month="avg(collected_per_month)",
        std_collected_per_month=zero_if_below("stddev_samp(collected_per_month)"),
        share_uncollected=_SHARE_UNCOLLECTED,
    )
    ranked = rank_descending(currencies, [], "share_uncollected", "risk_rank")
    return ranked.selectExpr(*currencies.columns, "int(risk_rank) AS risk_rank")


def customer_averages(model_inputs: DataFrame) -> DataFrame:
    """Compute the mean of every numeric feature and outcome per customer.

    Means of fractions often fall on a histogram bin edge, so they must be bit-for-bit reproducible.
    """
    means = {
        f"mean_{name}": stable_mean(name) if name in _FRACTIONS else f"avg({name})"
        for name in _CUSTOMER_MEASURES
    }
    return aggregate_by(
        model_inputs,
        ["customer_id"],
        invoices="count(*)",
        **means,
        share_uncollected=_SHARE_UNCOLLECTED,
    )


def customer_risk(
    labelled: DataFrame,
    min_invoices: int = ESTABLISHED_CUSTOMER_INVOICES,
    major_currencies: Sequence[str] = MAJOR_CURRENCIES,
) -> DataFrame:
    """Rank established customers by uncollected share, separately for all currencies and major currencies."""
    customers = _established_customers(labelled, min_invoices, major_currencies)
    ranked = rank_descending(customers, ["scope"], "share_uncollected", "risk_rank")
    return ranked.selectExpr(*customers.columns, "risk_rank")


def customer_histograms(model_inputs: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of each customer average and of established customers' uncollected share."""
    averages = materialize(
        customer_averages(model_inputs).drop("customer_id", "invoices")
    )
    established = _established_customers(
        model_inputs, ESTABLISHED_CUSTOMER_INVOICES, MAJOR_CURRENCIES
    )
    risks = materialize(
        established.selectExpr(
            "if(scope = 'all', share_uncollected, NULL) AS established_share_uncollected",
            "if(scope = 'major', share_uncollected, NULL) AS established_major_share_uncollected",
        )
    )
    return union_by_name(
        compute_histograms(df, df.columns, bins) for df in (averages, risks)
    )


def _established_customers(
    labelled: DataFrame, min_invoices: int, major_currencies: Sequence[str]
) -> DataFrame:
    scopes = f"if({is_in('currency', major_currencies)}, array('all', 'major'), array('all'))"
    exploded = labelled.selectExpr(
        "customer_id", "collected_month", f"explode({scopes}) AS scope"
    )
    customers = aggregate_by(
        exploded,
        ["scope", "customer_id"],
        invoices="count(*)",
        share_uncollected=_SHARE_UNCOLLECTED,
    )
    return customers.filter(f"invoices >= {min_invoices}")
