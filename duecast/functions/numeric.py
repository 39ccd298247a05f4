"""Null-preserving numeric helpers."""

import sys

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal


def finite(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above every number."""
    return f"if(abs({value}) <= {literal(sys.float_info.max)}, {value}, NULL)"


def null_non_finite(df: DataFrame) -> DataFrame:
    """Apply :func:`finite` to every double column, leaving null as the only missing value."""
    return with_columns(
        df,
        **{
            name: finite(f"`{name}`")
            for name, data_type in df.dtypes
            if data_type == "double"
        },
    )


def round_half_even(value: str, decimals: int = 0) -> str:
    """Round half to even in double arithmetic. ``round`` and ``bround`` use decimals and differ on ties."""
    scale = 10**decimals
    return f"(rint(({value}) * {scale}) / {scale})" if decimals else f"rint({value})"


def clip(value: str, low: int, high: int) -> str:
    """Clamp to a range. ``least`` and ``greatest`` alone would turn a null into a bound."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def zero_if_below(value: str, tolerance: float = 1e-9) -> str:
    """Replace a non-negative value below ``tolerance`` with 0 to remove floating-point summation error."""
    return f"if({value} < {literal(tolerance)}, 0D, {value})"


def weighted_mean(value: str, weight: str) -> str:
    """Build a weighted mean aggregate. ``value`` must not be null."""
    return f"try_divide(sum({weight} * ({value})), sum({weight}))"


def weighted_variance(value: str, weight: str) -> str:
    """Build a weighted variance aggregate from Spark's centred covariances rather than a sum of squares."""
    covariance = f"covar_pop({weight}, {value})"
    moment_about_unweighted_mean = f"try_divide(covar_pop({weight} * {value}, {value}) - avg({value}) * {covariance}, avg({weight}))"
    return f"({moment_about_unweighted_mean} - pow(try_divide({covariance}, avg({weight})), 2))"


def stable_mean(fraction: str) -> str:
    """Build a mean aggregate for values in [-1, 1] that keeps full precision regardless of row order.

    The first 26 fractional bits and the remainder are summed separately, so only the final addition rounds.
    """
    high_part = f"(rint({fraction} * {2**26}) / {2**26})"
    return f"try_divide(sum({high_part}) + sum({fraction} - {high_part}), count({fraction}))"
