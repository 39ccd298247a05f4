"""Weighted regression metrics, computed for any number of groups and models in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from duecast.functions.expressions import aggregate_by
from duecast.functions.numeric import weighted_mean, weighted_variance
from duecast.models.task import Task

METRICS = ("mae", "mse", "rmse", "r2", "rmsle")

Scores = dict[str, Row]


def metric_expressions(prediction_col: str, task: Task) -> dict[str, str]:
    """Return a SQL aggregate expression for each metric.

    ``r2`` is null for a constant target, and ``rmsle`` is null if any prediction is -1 or less.
    """
    target, weight = task.target, task.weight
    mse = weighted_mean(f"pow({prediction_col} - {target}, 2)", weight)
    variance = weighted_variance(target, weight)
    msle = weighted_mean(f"pow(log1p({prediction_col}) - log1p({target}), 2)", weight)
    return {
        "mae": weighted_mean(f"abs({prediction_col} - {target})", weight),
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"if(min({target}) < max({target}), 1 - try_divide({mse}, {variance}), NULL)",
        "rmsle": f"if(min({prediction_col}) > -1, sqrt({msle}), NULL)",
    }


def regression_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    task: Task,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Return one row per group with ``row_count`` and all metrics. The input may be pre-aggregated."""
    row_count = "sum(row_count)" if "row_count" in df.columns else "count(*)"
    return aggregate_by(
        df, group_cols, row_count=row_count, **metric_expressions(prediction_col, task)
    )


def score_predictions(
    df: DataFrame, prediction_cols: Sequence[str], task: Task, group_col: str = "split"
) -> list[Scores]:
    """Collect metrics for each prediction column by ``group_col``, which must have low cardinality."""
    explode_expr = (
        f"posexplode(array({', '.join(prediction_cols)})) AS (position, prediction)"
    )
    scores: list[Scores] = [{} for _ in prediction_cols]
    for row in regression_metrics(
        df.selectExpr("*", explode_expr), ["position", group_col], task
    ).collect():
        scores[row["position"]][row[group_col]] = row
    return scores


def metric_as_loss(scores: Scores, split: str, metric: str) -> float:
    """Convert a metric to a loss, where lower is better. A missing value becomes infinity."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    value = get_split_metric(scores, split, metric)
    if value is None:
        return float("inf")
    return -value if metric == "r2" else value


def get_split_metric(scores: Scores, split: str, metric: str) -> float | None:
    """Return a metric for the given split, or None if the split has no rows."""
    return scores[split][metric] if split in scores else None
