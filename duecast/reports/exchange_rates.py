"""Data quality reports for exchange rates and converted amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    named_struct,
    aggregate_by,
)
from duecast.operators.ordering import exact_quantiles
from duecast.settings import DEFAULT_SETTINGS, Settings

TAIL_QUANTILES = {"low_quantile": 0.0001, "median_rate": 0.5, "high_quantile": 0.9999}
SCREENING_BASIS_POINTS = (1, 2500, 5000, 7500, 9999)


def fx_reconciliation(payments: DataFrame) -> DataFrame:
    """Return one row with the largest absolute difference between a stored USD amount and amount times rate."""
    differences = with_columns(
        payments, gap="abs(amount * root_exchange_rate_value - converted_amount)"
    )
    return aggregate_by(
        differences.filter("gap IS NOT NULL"),
        payments_compared="count(*)",
        max_gap="max(gap)",
        worst_payment_seq="min(struct(-gap, payment_seq)).payment_seq",
    )


def fx_outliers(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of USD invoice rate statistics, with exact tail quantiles and out-of-range counts."""
    rates = _rates(invoices).filter("currency = 'USD'")
    lower_bound, upper_bound = map(literal, settings.usd_rate_band)
    summary = aggregate_by(
        rates,
        invoices="count(*)",
        mean_rate="avg(rate)",
        std_rate="stddev_samp(rate)",
        min_rate="min(rate)",
        max_rate="max(rate)",
        below_band=f"count_if(rate < {lower_bound})",
        above_band=f"count_if(rate > {upper_bound})",
    )
    quantiles = exact_quantiles(rates, [], "rate", TAIL_QUANTILES).selectExpr(
        "struct(*)"
    )
    return summary.withColumn("tails", quantiles.scalar()).selectExpr(
        "invoices",
        "mean_rate",
        "std_rate",
        "min_rate",
        "tails.*",
        "max_rate",
        "below_band",
        "above_band",
    )


def fx_spread(monthly_invoices: DataFrame) -> DataFrame:
    """Compute the range of USD invoice rates per invoice month and cleared month, ranked by max/min ratio."""
    unpivot_expr = inline_structs(
        named_struct(basis=literal(name), month_start=name)
        for name in ("invoice_month", "cleared_month")
    )
    rates = monthly_invoices.filter("currency = 'USD'").selectExpr(
        unpivot_expr, "root_exchange_rate_value AS rate"
    )
    spreads = aggregate_by(
        rates.filter("month_start IS NOT NULL"),
        ["basis", "month_start"],
        min_rate="min(rate)",
        max_rate="max(rate)",
        spread_ratio="max(rate) / min(rate)",
    )
    return with_columns(
        spreads, spread_rank="rank() OVER (PARTITION BY basis ORDER BY spread_ratio)"
    )


def rate_quantile_estimates(
    invoices: DataFrame,
    basis_points: Sequence[int] = SCREENING_BASIS_POINTS,
    accuracy: int = 50_000,
) -> DataFrame:
    """Estimate rate quantiles per currency, with a relative rank error of at most 1 / ``accuracy``."""
    probabilities = ", ".join(literal(bps / 10_000) for bps in basis_points)
    quantiles = aggregate_by(
        _rates(invoices).filter("currency IS NOT NULL"),
        ["currency"],
        invoices="count(*)",
        estimates=f"percentile_approx(rate, array({probabilities}), {accuracy})",
    )
    unpivot_expr = inline_structs(
        named_struct(
            basis_points=str(bps),
            invoices="invoices",
            rate_estimate=f"estimates[{index}]",
        )
        for index, bps in enumerate(basis_points)
    )
    return quantiles.selectExpr("currency", unpivot_expr)


def _rates(invoices: DataFrame) -> DataFrame:
    return invoices.selectExpr("currency", "root_exchange_rate_value AS rate").filter(
        "rate IS NOT NULL"
    )
