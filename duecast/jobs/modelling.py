"""Jobs that fit and compare models without registering them.

Jobs that persist a model save it as ``model`` in the output directory; load it with
:func:`duecast.models.fitted.load_published`. Jobs that are given the same ``splits_dir``
build the training set once and reuse it from that directory.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import union_by_name, aggregate_by
from duecast.models import challenge, deviance, metrics, selection, validation
from duecast.models.cash_error import month_buckets
from duecast.models.early_stopping import boosting_history
from duecast.models.fitted import LinearModel, Model, importance_table, publish_model
from duecast.models.learners import LinearLearner
from duecast.models.least_squares import Moments
from duecast.models.task import (
    BASELINE_TASK,
    MONTH_TASK,
    MONTHLY_FEATURES,
    RATE_TARGET,
    RATE_TASK,
    WIDE_MONTHLY_TASK,
    WIDE_TASK,
    Task,
)
from duecast.plans.monthly import MonthlyPlan
from duecast.plans.splits import load_training_set
from duecast.plans.training import AuditedTrainingPlan
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.literals import create_small_df
from duecast.storage.output import Output
from duecast.storage.scratch import materialize, scratch_scope

_IS_VALIDATION = "split = 'validation'"


@scratch_scope()
def train_baseline_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = BASELINE_TASK.predictors,
    target: str = BASELINE_TASK.target,
    loss: str = BASELINE_TASK.loss,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the single-feature baseline model of the collection rate, and score all splits.

    Writes ``model``, ``predictions``, ``metrics`` (weighted errors per split) and
    ``filter_audit``.
    """
    task = Task.of(predictors, target, loss).under(settings)
    plan = AuditedTrainingPlan.read(spark, data_dir, settings)
    output = Output(spark, output_dir)
    prediction_col = "predicted_rate" if target == RATE_TARGET else "prediction"

    def fit_and_predict() -> DataFrame:
        model = LinearLearner().fit(
            task.condense(plan.training_set.filter("split = 'train'")), task
        )
        publish_model(model, output.table("model"))
        input_df = plan.training_set.selectExpr(
            "invoice_id", "split", *predictors, target, task.weight
        )
        return model.predict(input_df, prediction_col)

    predictions = output.publish(
        predictions=fit_and_predict, filter_audit=lambda: plan.audit
    )["predictions"]
    output.table("metrics").replace(
        metrics.regression_metrics(predictions, ["split"], task, prediction_col)
    )
    return predictions


@scratch_scope()
def least_squares_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the weighted linear model of the monthly collection rate, and report its coefficients."""
    moments = Moments.of(
        _load_train_split(spark, data_dir, splits_dir, settings), RATE_TASK
    )
    return (
        _coefficient_table(spark, moments.fit(), moments.row_count)
        if moments
        else _coefficient_table(spark)
    )


@scratch_scope()
def poisson_month_model(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a weighted Poisson model of the collection month, and report its log-scale coefficients."""
    train_df = MONTH_TASK.condense(
        _load_train_split(spark, data_dir, splits_dir, settings)
    )
    n_rows = aggregate_by(train_df, size="sum(row_count)").first()["size"]
    return (
        _coefficient_table(spark, LinearLearner().fit(train_df, MONTH_TASK), n_rows)
        if n_rows
        else _coefficient_table(spark)
    )


def model_fit_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report deviance and AIC of the least-squares rate model and the Poisson month model, per split."""
    training_set = load_training_set(spark, data_dir, splits_dir, settings)

    def compute_statistics(task: Task) -> DataFrame:
        return deviance.fit_statistics(task.condense(training_set), task)

    return union_by_name(
        run_concurrently(
            spark,
            (partial(compute_statistics, task) for task in (RATE_TASK, MONTH_TASK)),
        )
    )


@scratch_scope()
def ridge_path(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report train and test error along a 30-step ridge regularization path, for selecting a penalty."""
    return validation.ridge_path(
        load_training_set(spark, data_dir, splits_dir, settings),
        WIDE_TASK.under(settings),
    )


@scratch_scope()
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = challenge.RIDGE_PENALTY,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report feature importances for the ridge model of the collection rate."""
    moments = Moments.of(
        _load_train_split(spark, data_dir, splits_dir, settings),
        WIDE_TASK.under(settings),
    )
    return importance_table(
        spark, moments.fit(penalty).importances() if moments else {}
    )


@scratch_scope()
def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute out-of-fold least-squares predictions for the train split.

    Writes ``predictions``, ``fold_metrics`` and ``metric_summary``. Returns no rows if ``folds`` is 0.
    """
    output = Output(spark, output_dir)
    train_df = _load_train_split(spark, data_dir, splits_dir, settings)
    out_of_fold_df = validation.out_of_fold_predictions(
        train_df, RATE_TASK, folds, "predicted_rate"
    )
    predictions = output.table("predictions").replace(
        out_of_fold_df.selectExpr(
            "invoice_id", "cv_fold", RATE_TARGET, RATE_TASK.weight, "predicted_rate"
        )
    )
    fold_metrics = output.table("fold_metrics").replace(
        validation.fold_metrics(predictions, RATE_TASK, "predicted_rate")
    )
    output.table("metric_summary").replace(validation.fold_summary(fold_metrics))
    return predictions


def cross_validation_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report the rate model's cross-validation metrics per fold, with their mean and standard deviation."""
    return validation.cross_validation_metrics(
        _load_train_split(spark, data_dir, splits_dir, settings), RATE_TASK, folds
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit the rate model on an expanding window and evaluate each fit on the following period."""
    return validation.walk_forward_validate(
        load_training_set(spark, data_dir, splits_dir, settings), RATE_TASK
    )


@scratch_scope()
def early_stopping_history(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "mae",
    tolerance: float = 0.01,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train boosted trees with early stopping on the test error, and report the error per iteration."""
    selection_df = selection.prepare_selection_data(
        load_training_set(spark, data_dir, splits_dir, settings), RATE_TASK
    )
    return boosting_history(selection_df, RATE_TASK, metric=metric, tolerance=tolerance)


@scratch_scope()
def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = RATE_TASK.predictors,
    target: str = RATE_TASK.target,
    loss: str = RATE_TASK.loss,
    metric: str = "mae",
    exclude: Sequence[str] = (),
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit linear, random forest and boosted models, rank them on the test split and save the best."""
    task = Task.of(predictors, target, loss).under(settings)
    search_config = selection.SearchConfig(metric, tuple(exclude))
    leaderboard = selection.run_search(
        load_training_set(spark, data_dir, splits_dir, settings), task, search_config
    )
    _publish_best_model(leaderboard, Output(spark, output_dir))
    return leaderboard.table()


@scratch_scope()
def timed_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = RATE_TASK.predictors,
    target: str = RATE_TASK.target,
    loss: str = RATE_TASK.loss,
    budget_secs: int = 60,
    metric: str = "mae",
    tolerance: float = 0.01,
    exclude: Sequence[str] = (),
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit increasingly large models until the time budget expires or the metric plateaus, and save the best.

    Returns the leaderboard of completed candidates, and writes ``candidates``, which also lists
    cancelled ones. The budget covers fitting only, not data preparation.
    """
    task = Task.of(predictors, target, loss).under(settings)
    output = Output(spark, output_dir)
    search_config = selection.SearchConfig(
        metric,
        tuple(exclude),
        budget_secs=budget_secs,
        tolerance=tolerance,
        waves=selection.THOROUGH_ROUNDS,
    )
    leaderboard = selection.run_search(
        load_training_set(spark, data_dir, splits_dir, settings), task, search_config
    )
    _publish_best_model(leaderboard, output)
    output.table("candidates").replace(leaderboard.attempt_table())
    return leaderboard.table()


@scratch_scope()
def monthly_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = WIDE_MONTHLY_TASK.inputs,
    loss: str = WIDE_MONTHLY_TASK.loss,
    budget_secs: int = 60,
    metric: str = "mae",
    tolerance: float = 0.01,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Search all model families and their blends at monthly grain, comparing each with the due-date baseline.

    Candidates are fitted on the train split and ranked and blended on the test split (``blend``).
    The later months are held out for evaluation (``valid``). Writes ``candidates``, the best
    ``model``, its ``predictions`` for all splits and its ``cash_buckets`` for the validation split.
    Returns no candidates if the train or test split is empty.
    """
    task = Task.of(predictors, RATE_TARGET, loss, MONTHLY_FEATURES).under(settings)
    search_config = selection.SearchConfig(
        metric,
        rank_blends=True,
        budget_secs=budget_secs,
        tolerance=tolerance,
        waves=challenge.STUDY_WAVES,
    )
    input_df = materialize(MonthlyPlan.read(spark, data_dir, settings).folded_inputs)
    output = Output(spark, output_dir)
    if any(
        input_df.filter(f"split = '{split}'").isEmpty() for split in ("train", "test")
    ):
        return challenge.study_table([], input_df, task)
    leaderboard = selection.run_search(input_df, task, search_config)
    predictions = output.table("predictions").replace(
        challenge.predict(_publish_best_model(leaderboard, output), input_df)
    )
    output.publish(
        candidates=leaderboard.attempt_table,
        cash_buckets=lambda: month_buckets(
            predictions.filter(_IS_VALIDATION), [], "predicted_month", "actual_month"
        ),
    )
    return challenge.study_table(
        leaderboard.entries, input_df.filter(_IS_VALIDATION), task
    )


def blend_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    splits_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stack linear, random forest and boosted models with weights learned on the test split.

    Returns the base and blended predictions for the test and validation splits, and saves the
    ensemble as a single model.
    """
    training_set = load_training_set(spark, data_dir, splits_dir, settings)
    selection_df = selection.prepare_selection_data(training_set, RATE_TASK)
    ensemble = selection.fit_blended_model(
        selection.fit_all(selection.CANDIDATES, selection_df, RATE_TASK),
        selection_df,
        RATE_TASK,
    )
    publish_model(ensemble, Output(spark, output_dir).table("model"))
    predictions = ensemble.explain(
        training_set.filter("split <> 'train'"), "blended_rate"
    )
    return predictions.selectExpr(
        "invoice_id",
        "split",
        RATE_TARGET,
        RATE_TASK.weight,
        "base_predictions",
        "blended_rate",
    )


@scratch_scope()
def model_vs_due_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare a trained model's cash forecast with the due-date baseline on the most recent months.

    Writes ``model``, ``predictions`` for all splits, and their weighted errors as ``metrics``.
    """
    input_df = MonthlyPlan.read(spark, data_dir, settings).folded_inputs
    output = Output(spark, output_dir)
    model = challenge.fit_challenger(input_df, WIDE_MONTHLY_TASK.under(settings))
    publish_model(model, output.table("model"))
    predictions = output.table("predictions").replace(
        challenge.predict(model, input_df)
    )
    output.table("metrics").replace(
        metrics.regression_metrics(predictions, ["split"], RATE_TASK, "predicted_rate")
    )
    return challenge.against_due_dates(predictions.filter(_IS_VALIDATION))


def _load_train_split(
    spark: SparkSession, data_dir: str, splits_dir: str | None, settings: Settings
) -> DataFrame:
    return load_training_set(spark, data_dir, splits_dir, settings).filter(
        "split = 'train'"
    )


def _publish_best_model(leaderboard: selection.Leaderboard, output: Output) -> Model:
    best_model = leaderboard.best_model()
    publish_model(best_model, output.table("model"))
    return best_model


def _coefficient_table(
    spark: SparkSession, model: LinearModel | None = None, train_rows: int = 0
) -> DataFrame:
    terms = model.terms if model else {}
    records = (
        {"term": term, "coefficient": value, "train_rows": train_rows}
        for term, value in terms.items()
    )
    return create_small_df(
        spark, records, "term string, coefficient double, train_rows bigint"
    )
