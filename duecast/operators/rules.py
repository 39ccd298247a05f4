"""Named row-level rules for validation, quarantine and filtering with an audit trail.

A rule set maps rule names, in evaluation order, to SQL conditions that are true for rows that
violate the rule. A condition that evaluates to null does not match.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from duecast.errors import DataQualityError
from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    union_by_name,
    named_struct,
    aggregate_by,
)

Rules = Mapping[str, str]


def any_match(conditions: Iterable[str]) -> str:
    """Build a predicate that is true if any condition is true and never evaluates to null."""
    return f"(({' OR '.join(f'({condition})' for condition in conditions) or 'false'}) IS TRUE)"


def first_match(rules: Rules, otherwise: str) -> str:
    """Build an expression for the name of the first matching rule, defaulting to the string ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matches(rules: Rules) -> str:
    """Build an array expression with the names of all matching rules."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return f"array_compact(array({name_exprs}))"


def exclude(rows: DataFrame, rules: Rules) -> DataFrame:
    """Filter out rows that match any rule."""
    return rows.filter(f"NOT {any_match(rules.values())}")


def get_excluded_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that :func:`exclude` removes, with the matching rule names in ``reasons``."""
    return with_columns(
        rows.filter(any_match(rules.values())), reasons=all_matches(rules)
    )


def audit(rows: DataFrame, rules: Rules, weight: str = "1L") -> DataFrame:
    """Compute filter statistics in a single pass and return one row per rule.

    ``share_of_unfiltered`` is the fraction of all rows that match the rule, ``rows_applied_to``
    counts the rows remaining after earlier rules, and ``share_filtered_at_step`` is the fraction of
    those that the rule removes. ``weight`` is the number of rows each pre-aggregated row represents.
    """

    def build_count_expr(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {weight}, 0L)), 0L)"

    conditions = list(rules.values())
    count_exprs = {"left_0": build_count_expr("true")}
    step_structs = []
    for step, name in enumerate(rules, start=1):
        count_exprs[f"matched_{step}"] = build_count_expr(rules[name])
        count_exprs[f"left_{step}"] = build_count_expr(
            f"NOT {any_match(conditions[:step])}"
        )
        step_structs.append(
            named_struct(
                step_num=str(step),
                rule_name=literal(name),
                share_of_unfiltered=f"try_divide(matched_{step}, left_0)",
                rows_applied_to=f"left_{step - 1}",
                share_filtered_at_step=f"try_divide(left_{step - 1} - left_{step}, left_{step - 1})",
            )
        )
    return aggregate_by(rows, **count_exprs).selectExpr(inline_structs(step_structs))


def count_violations(rows: DataFrame, checks: Rules) -> DataFrame:
    """Return the number of ``violations`` per check. A row counts toward every check that it fails."""
    count_exprs = {
        f"failed_{index}": f"count_if({check})"
        for index, check in enumerate(checks.values())
    }
    check_structs = (
        named_struct(check_name=literal(name), violations=count_col)
        for name, count_col in zip(checks, count_exprs)
    )
    return aggregate_by(rows, rows_checked="count(*)", **count_exprs).selectExpr(
        inline_structs(check_structs), "rows_checked"
    )


def compare_totals(
    totals: Iterable[DataFrame],
    checks: Mapping[str, tuple[str, str]],
    tolerance: float = 0.01,
) -> DataFrame:
    """Reconcile the single-row ``totals``, returning one row per check of an (observed, expected) column pair."""
    unpivoted_df = union_by_name(
        total_df.selectExpr(
            inline_structs(
                named_struct(name=literal(name), value=f"double({name})")
                for name in total_df.columns
            )
        )
        for total_df in totals
    )
    column_names = sorted({name for pair in checks.values() for name in pair})
    pivoted_df = aggregate_by(
        unpivoted_df,
        **{
            name: f"max(if(name = {literal(name)}, value, NULL))"
            for name in column_names
        },
    )
    report_expr = inline_structs(
        named_struct(check_name=literal(name), observed=observed, expected=expected)
        for name, (observed, expected) in checks.items()
    )
    return with_columns(
        pivoted_df.selectExpr(report_expr),
        passed=f"(abs(observed - expected) < {literal(tolerance)}) IS TRUE",
    )


def raise_on_failure(
    report_df: DataFrame, failure_condition: str, subject: str
) -> None:
    """Raise ``DataQualityError`` listing any checks (rows of ``report_df``) that match ``failure_condition``."""
    failed_checks = sorted(
        row["check_name"] for row in report_df.filter(failure_condition).collect()
    )
    if failed_checks:
        raise DataQualityError(f"{subject} failed: {', '.join(failed_checks)}")


def require_invariants(rows: DataFrame, subject: str, /, **invariants: str) -> None:
    """Raise ``DataQualityError`` unless every named aggregate condition holds over ``rows``."""
    results = aggregate_by(rows, **invariants).first()
    failed_invariants = [name for name in invariants if not results[name]]
    if failed_invariants:
        raise DataQualityError(f"{subject} failed: {', '.join(failed_invariants)}")


def require_unique(
    key: str, like: DataFrame | None = None
) -> Callable[[DataFrame], None]:
    """Return a check that ``key`` is unique and non-null, and that the row count matches ``like`` if given."""

    def check(rows: DataFrame) -> None:
        row_count_check = (
            {} if like is None else {"none_lost": f"count(*) = {like.count()}"}
        )
        require_invariants(
            rows,
            f"one row per {key}",
            none_doubled=f"count(DISTINCT {key}) = count(*)",
            **row_count_check,
        )

    return check
