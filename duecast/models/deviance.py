"""Likelihood-based fit statistics for linear models. Row weights are treated as frequency weights."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal, aggregate_by
from duecast.functions.numeric import weighted_mean
from duecast.models.learners import LinearLearner
from duecast.models.task import Task


def fit_statistics(df: DataFrame, task: Task) -> DataFrame:
    """Fit a linear model on the train split of pre-aggregated ``df`` and return deviances and AIC per split.

    The null deviance uses the training mean as a constant prediction. The AIC parameter count is the
    number of non-zero model terms, plus one for the variance under squared loss.
    """
    train_df = df.filter("split = 'train'")
    model = LinearLearner().fit(train_df, task)
    train_mean = aggregate_by(
        train_df, mean=weighted_mean(task.target, task.weight)
    ).scalar()
    n_terms = sum(coefficient != 0 for coefficient in model.terms.values())
    stats_df = aggregate_by(
        model.predict(df).withColumn("train_mean", train_mean),
        ["split"],
        response_column=literal(task.target),
        row_count="sum(row_count)",
        null_deviance=_deviance("train_mean", task),
        residual_deviance=_deviance("prediction", task),
        aic=f"2 * {n_terms + (task.loss == 'gaussian')} - 2 * ({_log_likelihood('prediction', task)})",
    )
    return with_columns(
        stats_df, explained_share="1 - try_divide(residual_deviance, null_deviance)"
    )


def _deviance(expected: str, task: Task) -> str:
    observed = task.target
    unit_deviances = {
        "gaussian": f"pow({observed} - {expected}, 2)",
        "poisson": f"2 * ({observed} * ln({observed} / {expected}) - {observed} + {expected})",
    }
    return f"sum({task.weight} * {unit_deviances[task.loss]})"


def _log_likelihood(expected: str, task: Task) -> str:
    observed, weight = task.target, task.weight
    if task.loss == "gaussian":
        return f"-sum({weight}) / 2 * (ln(2 * pi() * {_deviance(expected, task)} / sum({weight})) + 1)"
    log_factorial = (
        f"aggregate(sequence(1, {observed}), 0D, (total, factor) -> total + ln(factor))"
    )
    return (
        f"sum({weight} * ({observed} * ln({expected}) - {expected} - {log_factorial}))"
    )
