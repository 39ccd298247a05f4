"""Tests for linear models and their validation against NumPy reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pytest

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns
from duecast.jobs import evaluation, modelling
from duecast.models import validation
from duecast.models.encoding import Encoding
from duecast.models.learners import LinearLearner
from duecast.models.least_squares import Moments
from duecast.models.metrics import regression_metrics
from duecast.models.task import (
    MONTH_TARGET,
    MONTH_TASK,
    RATE_TARGET,
    RATE_TASK,
    WIDE_TASK,
    Task,
)
from duecast.settings import Settings
from duecast.storage.output import read_output
from tests.numpy_models import (
    WEIGHT,
    build_design_matrix,
    compute_regression_errors,
    least_squares,
    solve_weighted_least_squares,
    split,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    records,
    values,
)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def training(data_dir):
    return run_reference_query(data_dir, "training_set").to_pandas()


def coefficients(coefficients_df, task):
    terms = collect_by_key(coefficients_df, "term")
    return np.array(
        [terms[name]["coefficient"] for name in ("intercept", *task.predictors)]
    )


def test_least_squares_coefficients(spark, data_dir, training):
    coefficients_df = modelling.least_squares_rate_model(spark, data_dir)
    train_pdf = split(training, "train")
    assert coefficients(coefficients_df, RATE_TASK) == pytest.approx(
        solve_weighted_least_squares(build_design_matrix(train_pdf), train_pdf),
        rel=1e-8,
    )
    assert values(coefficients_df, "train_rows") == [len(train_pdf)] * 5


def test_poisson_log_likelihood_gradient_is_zero_at_fitted_coefficients(
    spark, data_dir, training
):
    train_pdf = split(training, "train")
    design_matrix = build_design_matrix(train_pdf, MONTH_TASK.predictors)
    predicted_means = np.exp(
        design_matrix
        @ coefficients(modelling.poisson_month_model(spark, data_dir), MONTH_TASK)
    )
    gradient = (
        design_matrix.T
        @ (train_pdf[WEIGHT] * (train_pdf[MONTH_TARGET] - predicted_means))
        / train_pdf[WEIGHT].sum()
    )
    assert gradient == pytest.approx(np.zeros(5), abs=1e-9)


def test_deviance_and_aic(spark, data_dir, training):
    fit_stats = collect_by_key(
        modelling.model_fit_statistics(spark, data_dir), "response_column", "split"
    )
    train_pdf = split(training, "train")
    test_pdf = split(training, "test")
    weights = test_pdf[WEIGHT].to_numpy()
    total_weight = test_pdf[WEIGHT].sum()

    mse = compute_regression_errors(test_pdf, least_squares(train_pdf, test_pdf))["mse"]
    null_mse = compute_regression_errors(
        test_pdf,
        np.full(
            len(test_pdf), np.average(train_pdf[RATE_TARGET], weights=train_pdf[WEIGHT])
        ),
    )["mse"]
    rate_stats = fit_stats[RATE_TARGET, "test"]
    assert (
        rate_stats["residual_deviance"],
        rate_stats["null_deviance"],
    ) == pytest.approx((mse * total_weight, null_mse * total_weight))
    assert rate_stats["aic"] == pytest.approx(
        total_weight * (np.log(2 * np.pi * mse) + 1) + 12
    )

    poisson_coefficients = coefficients(
        modelling.poisson_month_model(spark, data_dir), MONTH_TASK
    )
    months = test_pdf[MONTH_TARGET].to_numpy()

    def log_likelihood(predicted_means):
        return weights @ (
            months * np.log(predicted_means)
            - predicted_means
            - [math.lgamma(month + 1) for month in months]
        )

    model_log_likelihood = log_likelihood(
        np.exp(
            build_design_matrix(test_pdf, MONTH_TASK.predictors) @ poisson_coefficients
        )
    )
    month_stats = fit_stats[MONTH_TARGET, "test"]
    assert month_stats["residual_deviance"] == pytest.approx(
        2 * (log_likelihood(months) - model_log_likelihood)
    )
    assert month_stats["aic"] == pytest.approx(10 - 2 * model_log_likelihood)


def fit_reference_ridge(training, penalty):
    """Fit ridge with explicit one-hot encoding; return feature names, standardised coefficients and all rows scored."""
    train_mask = (training["split"] == "train").to_numpy()
    currencies = sorted(set(training.currency[train_mask]))
    indicators = [training.currency == currency for currency in currencies]
    features = np.column_stack(
        [training[list(WIDE_TASK.predictors)], *indicators]
    ).astype(float)
    weights = (
        training[WEIGHT][train_mask].to_numpy() / training[WEIGHT][train_mask].sum()
    )
    centred = features - weights @ features[train_mask]
    scaled = centred / np.sqrt(weights @ centred[train_mask] ** 2)
    labels = training[RATE_TARGET][train_mask].to_numpy()
    gram = scaled[train_mask].T @ (
        scaled[train_mask] * weights[:, None]
    ) + penalty * np.eye(scaled.shape[1])
    solution = np.linalg.solve(gram, scaled[train_mask].T @ (weights * labels))
    feature_names = [
        *WIDE_TASK.predictors,
        *(f"currency.{currency}" for currency in currencies),
    ]
    return (
        feature_names,
        solution,
        training.assign(prediction=weights @ labels + scaled @ solution),
    )


def test_ridge_path(spark, data_dir, training):
    ridge_path = collect_by_key(modelling.ridge_path(spark, data_dir), "step")
    assert sorted(ridge_path) == list(range(1, 31))
    for step, row in ridge_path.items():
        assert row["penalty"] == pytest.approx(10 * 1e-6 ** ((step - 1) / 29))
        scored_pdf = fit_reference_ridge(training, row["penalty"])[2]
        for split_name in ("train", "test"):
            split_pdf = split(scored_pdf, split_name)
            assert row[f"{split_name}_mse"] == pytest.approx(
                compute_regression_errors(split_pdf, split_pdf.prediction)["mse"],
                rel=1e-8,
            )


def test_cross_validation_predictions_are_out_of_fold(
    spark, data_dir, training, output_dir
):
    predictions_pdf = modelling.cross_validate(spark, data_dir, output_dir).toPandas()
    train_pdf = split(training, "train").merge(
        predictions_pdf[["invoice_id", "cv_fold", "predicted_rate"]], validate="1:1"
    )
    assert len(train_pdf) == len(predictions_pdf) == len(split(training, "train"))
    fold_metrics = collect_by_key(
        read_output(spark, output_dir, "fold_metrics"), "cv_fold"
    )
    assert sorted(fold_metrics) == [1, 2, 3, 4, 5]
    for fold, holdout_pdf in train_pdf.groupby("cv_fold"):
        expected = least_squares(train_pdf[train_pdf.cv_fold != fold], holdout_pdf)
        assert holdout_pdf.predicted_rate.to_numpy() == pytest.approx(
            expected, abs=1e-9
        )
        for metric in validation.FOLD_METRICS:
            assert fold_metrics[fold][metric] == pytest.approx(
                compute_regression_errors(holdout_pdf, expected)[metric]
            )
    summary = collect_by_key(
        read_output(spark, output_dir, "metric_summary"), "metric"
    )["mae"]
    maes = [row["mae"] for row in fold_metrics.values()]
    assert (summary["mean_value"], summary["std_value"]) == pytest.approx(
        (np.mean(maes), np.std(maes, ddof=1))
    )


def test_cross_validation_metrics(spark, data_dir):
    predictions_pdf = modelling.cross_validate(spark, data_dir, folds=3).toPandas()
    expected = {}
    for fold, holdout_pdf in predictions_pdf.groupby("cv_fold"):
        train_pdf = predictions_pdf[predictions_pdf.cv_fold != fold]
        total_weight = holdout_pdf[WEIGHT].sum()
        metrics, train_mean = compute_regression_errors(
            holdout_pdf, holdout_pdf.predicted_rate
        ), np.average(train_pdf[RATE_TARGET], weights=train_pdf[WEIGHT])
        null_mse = compute_regression_errors(
            holdout_pdf, np.full(len(holdout_pdf), train_mean)
        )["mse"]
        deviances = {
            "residual_deviance": metrics["mse"] * total_weight,
            "null_deviance": null_mse * total_weight,
        }
        expected[f"fold_{fold}"] = metrics | deviances
    values_by_metric = {
        name: [metrics[name] for metrics in expected.values()]
        for name in expected["fold_1"]
    }
    expected["mean"] = {
        name: np.mean(fold_values) for name, fold_values in values_by_metric.items()
    }
    expected["sd"] = {
        name: np.std(fold_values, ddof=1)
        for name, fold_values in values_by_metric.items()
    }
    fold_sizes = {
        f"fold_{fold}": size
        for fold, size in predictions_pdf.cv_fold.value_counts().items()
    }
    actual = collect_by_key(
        modelling.cross_validation_metrics(spark, data_dir, folds=3), "scope"
    )
    assert actual.keys() == expected.keys()
    for scope, row in actual.items():
        assert (row["train_rows"], row["row_count"]) == (
            len(predictions_pdf),
            fold_sizes.get(scope),
        )
        assert {name: row[name] for name in values_by_metric} == pytest.approx(
            expected[scope]
        )


def test_jobs_share_stored_splits(spark, odd_dir, output_dir, location):
    for job in (modelling.least_squares_rate_model, evaluation.forecast_error):
        assert_same_rows(
            job(spark, odd_dir, splits_dir=output_dir).toArrow(),
            job(spark, odd_dir).toArrow(),
        )
    assert (location / "splits").child_names() == ["v000001"]


def test_walk_forward_fits_on_earlier_folds_only(spark, data_dir, training):
    fold_metrics = collect_by_key(
        modelling.walk_forward_validation(spark, data_dir), "forecast_date_fold"
    )
    assert set(fold_metrics) == {
        fold for fold in training.forecast_date_fold if fold >= 2
    }
    for fold, row in fold_metrics.items():
        train_pdf = training[training.forecast_date_fold < fold]
        test_pdf = training[training.forecast_date_fold == fold]
        expected = compute_regression_errors(
            test_pdf, least_squares(train_pdf, test_pdf)
        )
        assert (row["fit_rows"], row["test_rows"]) == (len(train_pdf), len(test_pdf))
        assert all(
            row[name] == pytest.approx(expected[name]) for name in ("mae", "rmse", "r2")
        )
        assert row["due_date_mae"] == pytest.approx(
            compute_regression_errors(test_pdf, test_pdf.due_per_month)["mae"]
        )


@pytest.fixture
def line(spark):
    """Return data where ``y`` is nearly linear in ``x``, with one constant predictor and one collinear with ``x``."""
    return with_columns(
        spark.range(1, 201).withColumnRenamed("id", "invoice_id"),
        x="invoice_id / 100",
        same="0.1D",
        twice="2 * x",
        w="1D + invoice_id % 3",
        y="3 + 2 * x + sin(invoice_id) / 100",
    )


@pytest.mark.parametrize("loss", ["gaussian", "huber", "poisson"])
def test_fit_handles_constant_and_collinear_predictors(line, loss):
    df = with_columns(line, y="exp(y - 3)") if loss == "poisson" else line
    model = LinearLearner().fit(df, Task(("x", "same", "twice"), "y", loss, weight="w"))
    assert model.terms["same"] == 0
    assert model.terms["x"] + 2 * model.terms["twice"] == pytest.approx(2, abs=0.01)
    assert all(
        row["prediction"] == pytest.approx(row["y"], rel=0.02)
        for row in records(model.predict(df))
    )


def test_huber_loss_is_robust_to_outliers(line):
    df = with_columns(line, y="if(invoice_id % 20 = 0, 500, y)")
    task = Task(("x",), "y", "huber", weight="w")
    assert LinearLearner().fit(df, task).terms == pytest.approx(
        {"intercept": 3, "x": 2}, abs=0.02
    )
    assert LinearLearner().fit(df, replace(task, loss="gaussian")).intercept > 10


def test_fit_is_numerically_stable_with_large_offsets(spark):
    df = spark.range(10).selectExpr(
        "1e9 + id AS x", "1e7 + id / 10 AS y", "1D + id % 3 AS w"
    )
    task = Task(("x",), "y", weight="w")
    moments = Moments.of(df, task)
    assert moments.fit().terms == pytest.approx({"intercept": -9e7, "x": 0.1}, rel=1e-7)
    assert moments.mean_squared_error(moments.fit()) == pytest.approx(0, abs=1e-12)
    midpoint_predictions_df = with_columns(
        df, prediction=f"(y + {moments.mean_target()!r}D) / 2"
    )
    assert regression_metrics(midpoint_predictions_df, [], task).first()[
        "r2"
    ] == pytest.approx(0.75)


def test_max_categories_setting_limits_cardinality(spark, line, odd_dir):
    df = with_columns(
        line, kind="string(nullif(invoice_id % 5, 0))", part="invoice_id % 3"
    )
    task = Task(("x",), "y", category="kind", weight="w", max_categories=4)
    assert (
        len(Moments.by_group(df, task, "part")) == 3
        and len(Encoding.learn(df, task).categories) == 4
    )
    for fit in (Moments.of, Encoding.learn):
        with pytest.raises(DataQualityError, match="max_categories = 3"):
            fit(df, replace(task, max_categories=3))
    with pytest.raises(DataQualityError, match="currency"):
        modelling.ridge_path(spark, odd_dir, settings=Settings(max_categories=1))


def test_zero_folds_disable_cross_validation(line):
    task = Task(("x",), "y", weight="w")
    assert validation.out_of_fold_predictions(line, task, 0).count() == 0
    with pytest.raises(ValueError, match="at least 2"):
        validation.out_of_fold_predictions(line, task, 1)


@pytest.mark.parametrize(
    "job",
    [
        modelling.least_squares_rate_model,
        modelling.poisson_month_model,
        modelling.feature_importance,
        modelling.cross_validate,
        modelling.cross_validation_metrics,
        modelling.monthly_model_search,
        modelling.walk_forward_validation,
    ],
)
def test_empty_training_set_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
