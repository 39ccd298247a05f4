"""Out-of-sample validation of linear models. Each validation fits all its models in a single pass."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.functions.sampling import assign_fold
from duecast.models.fitted import LinearModel, predict_all
from duecast.models.least_squares import Moments
from duecast.models.metrics import metric_expressions, regression_metrics
from duecast.models.task import Task
from duecast.sources.literals import create_small_df
from duecast.storage.scratch import materialize

PENALTIES = tuple(np.geomspace(10, 1e-5, 30).tolist())
FOLD_METRICS = ("mae", "rmse", "r2", "rmsle")


def ridge_path(
    training_set: DataFrame, task: Task, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the ridge model's train and test mean squared error, with one row per penalty."""
    moments_by_split = Moments.by_group(
        training_set.filter("split IN ('train', 'test')"), task, "split"
    )
    records = []
    for step, penalty in enumerate(penalties, start=1):
        records.append({"step": step, "penalty": penalty})
        if "train" in moments_by_split:
            model = moments_by_split["train"].fit(penalty)
            records[-1] |= {
                f"{split}_mse": moments.mean_squared_error(model)
                for split, moments in moments_by_split.items()
            }
    schema = "step int, penalty double, train_mse double, test_mse double"
    return create_small_df(training_set.sparkSession, records, schema)


def out_of_fold_predictions(
    train_df: DataFrame, task: Task, folds: int, output_col: str = "prediction"
) -> DataFrame:
    """Add ``cv_fold`` and the prediction from a least-squares model fitted on all other folds.

    Fold assignment depends only on the invoice ID. ``folds=0`` disables cross-validation and returns no rows.
    """
    folds_df, oof_moments = _compute_out_of_fold_moments(train_df, task, folds)
    return _predict_by_fold(
        folds_df,
        "cv_fold",
        {fold: moments.fit() for fold, moments in oof_moments.items()},
        output_col,
    )


def cross_validation_metrics(train_df: DataFrame, task: Task, folds: int) -> DataFrame:
    """Return per-fold metrics for :func:`out_of_fold_predictions`, plus their ``mean`` and ``sd`` across folds.

    Null deviance uses the mean label of the other folds as its baseline. ``folds=0`` returns no rows.
    """
    folds_df, oof_moments = _compute_out_of_fold_moments(train_df, task, folds)
    predictions_df = _predict_by_fold(
        folds_df,
        "cv_fold",
        {fold: moments.fit() for fold, moments in oof_moments.items()},
    )
    mean_label = _build_case_expr(
        "cv_fold",
        {fold: literal(moments.mean_target()) for fold, moments in oof_moments.items()},
    )
    metric_exprs = metric_expressions("prediction", task) | {
        "residual_deviance": f"sum({task.weight} * pow(prediction - {task.target}, 2))",
        "null_deviance": f"sum({task.weight} * pow({mean_label} - {task.target}, 2))",
    }
    held_out_df = with_columns(
        predictions_df.filter("prediction IS NOT NULL"),
        scope="concat('fold_', cv_fold)",
    )
    fold_metrics_df = materialize(
        aggregate_by(held_out_df, ["scope"], row_count="count(*)", **metric_exprs)
    )
    summary_dfs = (
        aggregate_by(
            fold_metrics_df,
            [f"{literal(scope)} AS scope"],
            **{name: f"{agg_func}({name})" for name in metric_exprs},
        )
        for scope, agg_func in {"mean": "avg", "sd": "stddev_samp"}.items()
    )
    train_row_count = aggregate_by(fold_metrics_df, size="sum(row_count)").scalar()
    report_df = union_by_name([fold_metrics_df, *summary_dfs], fill=True).withColumn(
        "train_rows", train_row_count
    )
    return report_df.select("scope", "train_rows", "row_count", *metric_exprs)


def fold_metrics(
    predictions_df: DataFrame, task: Task, prediction_col: str = "prediction"
) -> DataFrame:
    """Return weighted regression metrics for each ``cv_fold`` of :func:`out_of_fold_predictions`."""
    metrics_df = regression_metrics(predictions_df, ["cv_fold"], task, prediction_col)
    return metrics_df.selectExpr("cv_fold", "row_count", *FOLD_METRICS)


def fold_summary(fold_metrics_df: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation across folds for each metric in :func:`fold_metrics`."""
    unpivoted_df = fold_metrics_df.selectExpr(
        inline_structs(
            named_struct(metric=literal(name), value=name) for name in FOLD_METRICS
        )
    )
    return aggregate_by(
        unpivoted_df,
        ["metric"],
        folds="count(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
    )


def walk_forward_validate(
    training_set: DataFrame, task: Task, first_fold: int = 2
) -> DataFrame:
    """Return metrics for each time fold from ``first_fold`` on, using a least-squares fit on all earlier folds."""
    moments_by_fold = Moments.by_group(training_set, task, "forecast_date_fold")
    train_moments = {
        fold: Moments.pooled(
            moments_by_fold[earlier_fold]
            for earlier_fold in sorted(moments_by_fold)
            if earlier_fold < fold
        )
        for fold in moments_by_fold
        if fold >= first_fold and fold > min(moments_by_fold)
    }
    predictions_df = _predict_by_fold(
        training_set,
        "forecast_date_fold",
        {fold: moments.fit() for fold, moments in train_moments.items()},
    )
    metric_exprs = metric_expressions("prediction", task)
    return aggregate_by(
        predictions_df.filter("prediction IS NOT NULL"),
        ["forecast_date_fold"],
        fit_rows=f"bigint({_build_case_expr('forecast_date_fold', {fold: moments.row_count for fold, moments in train_moments.items()})})",
        test_rows="count(*)",
        **{name: metric_exprs[name] for name in ("mae", "rmse", "r2")},
        due_date_mae=metric_expressions("due_per_month", task)["mae"],
    )


def _compute_out_of_fold_moments(
    train_df: DataFrame, task: Task, folds: int
) -> tuple[DataFrame, dict[int, Moments]]:
    """Return the rows with ``cv_fold`` added and, for each fold, the pooled moments of all other folds."""
    if folds == 0:
        return with_columns(train_df.filter("false"), cv_fold="int(NULL)"), {}
    if folds < 2:
        raise ValueError("cross-validation needs at least 2 folds, or 0 to turn it off")
    folds_df = with_columns(train_df, cv_fold=assign_fold("invoice_id", folds))
    moments_by_fold = Moments.by_group(folds_df, task, "cv_fold")
    oof_moments = {
        fold: [
            moments_by_fold[other_fold]
            for other_fold in sorted(moments_by_fold)
            if other_fold != fold
        ]
        for fold in moments_by_fold
    }
    return folds_df, {
        fold: Moments.pooled(moments)
        for fold, moments in oof_moments.items()
        if moments
    }


def _predict_by_fold(
    df: DataFrame,
    fold_col: str,
    models: Mapping[int, LinearModel],
    output_col: str = "prediction",
) -> DataFrame:
    """Score each row with its fold's model. The prediction is null if the fold has no model."""
    predictions_df, prediction_cols = predict_all(list(models.values()), df, "_fold")
    return with_columns(
        predictions_df,
        **{
            output_col: f"double({_build_case_expr(fold_col, dict(zip(models, prediction_cols)))})"
        },
    ).drop(*prediction_cols)


def _build_case_expr(key: str, cases: Mapping[int, object]) -> str:
    branches = " ".join(
        f"WHEN {value} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {key} {branches} END" if cases else "NULL"
