"""Exact, approximate and grouped column profiling.

String columns and those listed in ``ids`` are *categorical* and get value counts. All others are
*numeric* (including dates, as days since 1970-01-01) and get distribution statistics.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    is_in,
    literal,
    inline_structs,
    named_struct,
    aggregate_by,
)
from duecast.operators.ordering import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

_NULL_DOUBLE = "double(NULL)"


def exact_profile(rows: DataFrame, ids: Collection[str]) -> DataFrame:
    """Return one row per column with its exact distinct count, most frequent value, moments and quartiles.

    Avoids Spark's built-in ``percentile`` and ``mode``, which would collect all of a column's
    values in one task.
    """
    categorical_cols, numeric_exprs = _kinds(rows, ids)
    date_cols = {name for name, dtype in rows.dtypes if dtype == "date"}
    basic_stats = {}
    for name in rows.columns:
        numeric_expr = numeric_exprs.get(name, _NULL_DOUBLE)
        basic_stats[name] = {
            "populated": f"count({name})",
            "populated_share": f"try_divide(count({name}), count(*))",
            "std_value": (
                f"stddev_samp({numeric_expr})"
                if name in numeric_exprs and name not in date_cols
                else _NULL_DOUBLE
            ),
            **_range_aggregates(numeric_exprs.get(name)),
        }
    quartiles_df = exact_quantiles(
        _unpivot(rows, numeric_exprs), ["column_name"], "value", QUARTILES
    )
    profile_df = (
        _aggregate_per_column(rows, basic_stats)
        .join(_value_counts(rows, categorical_cols), "column_name", "left")
        .join(quartiles_df, "column_name", "left")
    )
    return profile_df.selectExpr(
        "column_name",
        "populated",
        "populated_share",
        _distinct_values(categorical_cols),
        "top_value",
        "top_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_profile(
    rows: DataFrame, ids: Collection[str], accuracy: int = 4_000
) -> DataFrame:
    """Return one row of approximate statistics per column, in a single pass that shuffles only fixed-size sketches.

    Quartiles are actual column values with a relative rank error of at most 1 / ``accuracy``.
    """
    _, numeric_exprs = _kinds(rows, ids)
    probabilities = f"array({', '.join(map(literal, QUARTILES.values()))})"
    statistics = {}
    for name in rows.columns:
        quartiles_expr = (
            f"percentile_approx({numeric_exprs.get(name)}, {probabilities}, {accuracy})"
        )
        statistics[name] = {
            "populated": f"count({name})",
            "distinct_estimate": f"hll_sketch_estimate({distinct_sketch(name)})",
            **{
                q: (
                    f"{quartiles_expr}[{index}]"
                    if name in numeric_exprs
                    else _NULL_DOUBLE
                )
                for index, q in enumerate(QUARTILES)
            },
        }
    return _aggregate_per_column(rows, statistics)


def build_summary_profile(
    rows: DataFrame, ids: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column: the exact distinct count if categorical, or mean and range if numeric."""
    categorical_cols, numeric_exprs = _kinds(rows.drop(*by), ids)
    basic_stats = {
        name: {
            "populated": f"count({name})",
            **_range_aggregates(numeric_exprs.get(name)),
        }
        for name in [*categorical_cols, *numeric_exprs]
    }
    keys = [*by, "column_name"]
    profile_df = _aggregate_per_column(rows, basic_stats, by).join(
        _value_counts(rows, categorical_cols, by), keys, "left"
    )
    return profile_df.selectExpr(
        *keys,
        "populated",
        _distinct_values(categorical_cols),
        "mean_value",
        "min_value",
        "max_value",
    )


def distinct_sketch(value_expr: str) -> str:
    """Build a mergeable HyperLogLog sketch aggregate. Values are hashed first to support any type and empty strings."""
    return f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {SKETCH_PRECISION})"


def _kinds(rows: DataFrame, ids: Collection[str]) -> tuple[list[str], dict[str, str]]:
    """Return the categorical column names and, for each numeric column, an expression casting it to double."""
    categorical_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" or name in ids
    ]
    return categorical_cols, {
        name: f"double(unix_date({name}))" if dtype == "date" else f"double({name})"
        for name, dtype in rows.dtypes
        if name not in categorical_cols
    }


def _distinct_values(categorical_cols: Sequence[str]) -> str:
    return f"if({is_in('column_name', categorical_cols)}, coalesce(distinct_values, 0L), NULL) AS distinct_values"


def _range_aggregates(numeric_expr: str | None) -> dict[str, str]:
    agg_funcs = {"mean_value": "avg", "min_value": "min", "max_value": "max"}
    return {
        name: f"{agg_func}({numeric_expr})" if numeric_expr else _NULL_DOUBLE
        for name, agg_func in agg_funcs.items()
    }


def _aggregate_per_column(
    rows: DataFrame, statistics: dict[str, dict[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per group and column."""
    summaries = {
        f"_{name}": named_struct(column_name=literal(name), **agg_exprs)
        for name, agg_exprs in statistics.items()
    }
    return aggregate_by(rows, keys, **summaries).selectExpr(
        *keys, inline_structs(summaries)
    )


def _unpivot(
    rows: DataFrame, value_exprs: dict[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    unpivot_expr = inline_structs(
        named_struct(column_name=literal(name), value=expr)
        for name, expr in value_exprs.items()
    )
    return rows.selectExpr(*keys, unpivot_expr).filter("value IS NOT NULL")


def _value_counts(
    rows: DataFrame, categorical_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    values_df = _unpivot(
        rows, {name: f"string({name})" for name in categorical_cols}, keys
    )
    return aggregate_by(
        aggregate_by(values_df, [*keys, "column_name", "value"], copies="count(*)"),
        [*keys, "column_name"],
        distinct_values="count(*)",
        top_value="min(struct(-copies, value)).value",
        top_count="max(copies)",
    )
