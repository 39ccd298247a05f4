"""Early stopping for gradient-boosted trees, based on held-out error."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame

from duecast.functions.expressions import literal
from duecast.models.fitted import FEATURES, TreeModel
from duecast.models.learners import GBTLearner
from duecast.models.metrics import (
    Scores,
    metric_as_loss,
    get_split_metric,
    score_predictions,
)
from duecast.models.task import Task
from duecast.sources.literals import create_small_df

PATIENCE = 3
MAX_TREES = 100

_HISTORY_COLUMNS = (
    "round_number int, train_rows bigint, train_{metric} double, test_{metric} double, "
    "best_test_{metric} double, is_best boolean"
)


def find_stopping_point(errors: Sequence[float], tolerance: float) -> int | None:
    """Return the number of trees at which to stop, or None if the criterion is never met.

    Training stops once the best error's relative improvement over ``PATIENCE`` rounds is below ``tolerance``.
    """
    best_errors = list(accumulate(errors, min))
    stalled_rounds = (
        i + 1
        for i in range(PATIENCE, len(best_errors))
        if best_errors[i] > (1 - tolerance) * best_errors[i - PATIENCE]
    )
    return next(stalled_rounds, None)


def boosting_history(
    df: DataFrame,
    task: Task,
    learner: GBTLearner = GBTLearner(),
    metric: str = "mae",
    tolerance: float = 0.01,
) -> DataFrame:
    """Return train and test error per boosting round, up to the stopping point. ``r2`` falls back to ``mae``.

    MLlib can't resume training, so the model is refit with twice as many trees until a stopping
    point is found. This is much cheaper than always training ``MAX_TREES`` trees.
    """
    metric = "mae" if metric == "r2" else metric
    while True:
        history = _scores_per_tree(
            learner.fit(df.filter("split = 'train'"), task), df, task
        )
        errors = [metric_as_loss(scores, "test", metric) for scores in history]
        stop_round = find_stopping_point(errors, tolerance)
        if stop_round or learner.trees >= MAX_TREES:
            break
        learner = replace(learner, trees=min(2 * learner.trees, MAX_TREES))
    best_indices = [
        errors.index(best_error) for best_error in accumulate(errors[:stop_round], min)
    ]
    records = (
        {
            "round_number": i + 1,
            "train_rows": get_split_metric(history[i], "train", "row_count"),
            f"train_{metric}": get_split_metric(history[i], "train", metric),
            f"test_{metric}": get_split_metric(history[i], "test", metric),
            f"best_test_{metric}": get_split_metric(
                history[best_index], "test", metric
            ),
            "is_best": i == best_indices[-1],
        }
        for i, best_index in enumerate(best_indices)
    )
    return create_small_df(
        df.sparkSession, records, _HISTORY_COLUMNS.format(metric=metric)
    )


def _scores_per_tree(model: TreeModel, df: DataFrame, task: Task) -> list[Scores]:
    """Compute metrics for the cumulative prediction after each tree, in a single pass over ``df``."""
    scored_df = model.encoding.with_vector(df, FEATURES)
    cumulative_exprs = ["0D"]
    for tree, weight in zip(model.trees.trees, model.trees.treeWeights):
        cumulative_col = f"_after_{len(cumulative_exprs)}"
        scored_df = (
            tree.setFeaturesCol(FEATURES).setPredictionCol("_tree").transform(scored_df)
        )
        scored_df = scored_df.selectExpr(
            "* EXCEPT (_tree)",
            f"{cumulative_exprs[-1]} + {literal(weight)} * _tree AS {cumulative_col}",
        )
        cumulative_exprs.append(cumulative_col)
    return score_predictions(scored_df, cumulative_exprs[1:], task)
