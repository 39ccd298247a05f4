"""Helpers for building SQL expression strings and applying them to DataFrames.

Expressions are written as strings throughout the library, so rules read like SQL and reach the
JVM in a single call instead of the dozens needed to build a tree of ``Column`` objects.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches backslashes, single quotes, and the brace that triggers Spark's ``${variable}`` substitution.
_NEEDS_ESCAPE = re.compile(r"[\\']|(?<=\$)\{")


def literal(value: bool | int | float | str | date | None) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(value, date):
        return date_literal(value)
    if isinstance(value, str):
        return "'" + _NEEDS_ESCAPE.sub(r"\\\g<0>", value) + "'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def date_literal(day: date | None) -> str:
    """Return a SQL date literal, or a date-typed null if ``day`` is None."""
    return "CAST(NULL AS DATE)" if day is None else f"DATE '{day.isoformat()}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def fraction_where(condition: str) -> str:
    """Build an aggregate for the fraction of rows matching ``condition`` (null for empty input)."""
    return f"try_divide(count_if({condition}), count(*))"


def named_struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({struct_args})"


def inline_structs(structs: Iterable[str]) -> str:
    """Explode structs into one row each, with the struct fields as columns."""
    return f"inline(array({', '.join(structs)}))"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Expressions may reference new columns defined earlier in the same call."""
    return rows.withColumns({name: F.expr(value) for name, value in columns.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Returns exactly one row if ``keys`` is empty."""
    grouped = rows.groupBy(*map(F.expr, keys))
    return grouped.agg(
        *(F.expr(f"{value} AS `{name}`") for name, value in aggregations.items())
    )


def union_by_name(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
