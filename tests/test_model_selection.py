"""Tests for model families, selection and blending, using holdout accuracy and exact save/load round trips."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml import Estimator

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns
from duecast.jobs import modelling
from duecast.models import selection
from duecast.models.early_stopping import boosting_history, find_stopping_point
from duecast.models.fitted import load_published
from duecast.models.learners import GBTLearner, RandomForestLearner, LinearLearner
from duecast.models.selection import SearchConfig
from duecast.models.task import MONTH_TARGET, RATE_TARGET, RATE_TASK, Task
from duecast.models.tuning import TRIAL_ROUNDS
from duecast.session import run_within
from duecast.storage.output import Output, read_output
from tests.numpy_models import (
    WEIGHT,
    cash_error,
    decode,
    compute_regression_errors,
    least_squares,
    solve_weighted_least_squares,
    split,
)
from tests.support import collect_by_key, run_reference_query, records, values


@pytest.fixture(scope="module")
def training(medium_dir):
    return run_reference_query(medium_dir, "training_set").to_pandas()


@pytest.fixture(scope="module")
def line_errors(training):
    """Test-split errors of the least-squares model, used as a baseline for other models."""
    test = split(training, "test")
    return compute_regression_errors(
        test, least_squares(split(training, "train"), test)
    )


def predict_with_published_model(spark, data_dir, output_dir):
    df = spark.createDataFrame(run_reference_query(data_dir, "training_set"))
    return (
        load_published(Output(spark, output_dir).table("model")).predict(df).toPandas()
    )


def test_baseline_mae_is_comparable_to_least_squares(
    spark, medium_dir, training, output_dir
):
    result = modelling.train_baseline_model(spark, medium_dir, output_dir).toPandas()
    assert sorted(result.invoice_id) == sorted(training.invoice_id)
    assert (result.groupby("due_per_month").predicted_rate.nunique() == 1).all()
    train = split(result, "train")
    linear_errors = compute_regression_errors(
        train, least_squares(train, train, ["due_per_month"])
    )
    assert (
        compute_regression_errors(train, train.predicted_rate)["mae"]
        <= 1.05 * linear_errors["mae"]
    )
    for name, row in collect_by_key(
        read_output(spark, output_dir, "metrics"), "split"
    ).items():
        assert row["mae"] == pytest.approx(
            compute_regression_errors(
                split(result, name), split(result, name).predicted_rate
            )["mae"]
        )
    assert read_output(spark, output_dir, "filter_audit").count() == 14


def test_leaderboard_ranks_families_and_publishes_best_model(
    spark, medium_dir, training, line_errors, output_dir
):
    leaderboard = (
        modelling.model_leaderboard(spark, medium_dir, output_dir)
        .toPandas()
        .sort_values("position")
    )
    assert sorted(leaderboard.family) == ["boosted", "forest", "linear"]
    assert (
        list(leaderboard.position) == [1, 2, 3]
        and leaderboard.test_mae.is_monotonic_increasing
    )
    assert set(leaderboard.train_rows) == {len(split(training, "train"))}
    assert leaderboard.test_mae[leaderboard.family == "linear"].item() == pytest.approx(
        line_errors["mae"]
    )
    test = split(predict_with_published_model(spark, medium_dir, output_dir), "test")
    assert compute_regression_errors(test, test.prediction)["mae"] == pytest.approx(
        leaderboard.test_mae.iloc[0]
    )


def test_blend_matches_least_squares_fit_on_test_split(
    spark, medium_dir, training, line_errors, output_dir
):
    result = modelling.blend_models(spark, medium_dir, output_dir).toPandas()
    assert len(result) == len(training) - len(split(training, "train"))
    design_matrix = np.column_stack(
        [np.ones(len(result)), np.stack(result.base_predictions)]
    )
    is_test = result["split"] == "test"
    assert result.blended_rate.to_numpy() == pytest.approx(
        design_matrix
        @ solve_weighted_least_squares(design_matrix[is_test], result[is_test]),
        abs=1e-8,
    )
    assert (
        compute_regression_errors(result[is_test], result.blended_rate[is_test])["mse"]
        <= line_errors["mse"]
    )
    reloaded = result.merge(
        predict_with_published_model(spark, medium_dir, output_dir)[
            ["invoice_id", "prediction"]
        ]
    )
    assert (
        len(reloaded) == len(result)
        and (reloaded.prediction == reloaded.blended_rate).all()
    )


def test_boosting_stops_early_on_plateau(spark, medium_dir, line_errors):
    history = (
        modelling.early_stopping_history(spark, medium_dir)
        .toPandas()
        .sort_values("round_number")
    )
    best_mae = list(accumulate(history.test_mae, min))
    assert list(history.round_number) == list(range(1, len(history) + 1))
    assert list(history.best_test_mae) == best_mae
    assert [
        i for i in range(3, len(best_mae)) if best_mae[i] > 0.99 * best_mae[i - 3]
    ] == [len(best_mae) - 1]
    assert list(np.flatnonzero(history.is_best)) == [history.test_mae.argmin()]
    assert best_mae[-1] <= 1.1 * line_errors["mae"]


def test_find_stopping_point():
    assert find_stopping_point([8, 4, 2, 1, 0.5], 0.01) is None
    assert find_stopping_point([1, 1, 1, 1, 0.1], 0.01) == 4
    assert find_stopping_point([2, 1, 3, 0.999, 4, 0.1], 0.01) == 5


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_trained_model_outperforms_constant_baseline_on_validation_split(
    spark, request, output_dir, data
):
    data_dir = request.getfixturevalue(data)
    result = modelling.model_vs_due_date(spark, data_dir, output_dir).toPandas()
    (benchmark,) = run_reference_query(data_dir, "due_date_benchmark").to_pylist()
    assert len(result) == benchmark["invoices"]
    assert result.benchmark_error.unique() == pytest.approx(
        [benchmark["benchmark_error"]]
    )
    predicted_months = decode(result.predicted_rate)
    assert result.model_error.unique() == pytest.approx(
        [cash_error(result, predicted_months, result.actual_month, True)]
    )
    predictions = read_output(spark, output_dir, "predictions").toPandas()
    train = split(predictions, "train")
    validation = split(predictions, "validation")
    constant_baseline = np.full(
        len(validation), np.average(train[RATE_TARGET], weights=train[WEIGHT])
    )
    assert (
        compute_regression_errors(validation, validation.predicted_rate)["mae"]
        < compute_regression_errors(validation, constant_baseline)["mae"]
    )


def test_timed_search_publishes_best_model(spark, odd_dir, output_dir):
    leaderboard = modelling.timed_model_search(
        spark, odd_dir, output_dir, exclude=["boosted"]
    ).toPandas()
    assert len(leaderboard) >= 4 and leaderboard.model_name.is_unique
    test = split(predict_with_published_model(spark, odd_dir, output_dir), "test")
    assert compute_regression_errors(test, test.prediction)["mae"] == pytest.approx(
        leaderboard.test_mae.min()
    )


def test_searches_accept_predictors_target_and_loss(spark, odd_dir, output_dir):
    options = {
        "predictors": ["month_due", "currency"],
        "target": MONTH_TARGET,
        "loss": "poisson",
    }
    for job in (modelling.model_leaderboard, modelling.timed_model_search):
        job(
            spark,
            odd_dir,
            output_dir,
            splits_dir=output_dir,
            exclude=["forest", "boosted"],
            **options,
        )
        model = load_published(Output(spark, output_dir).table("model"))
        assert (model.inputs, model.target, model.log_link) == (
            {"month_due", "currency"},
            MONTH_TARGET,
            True,
        )


def test_monthly_search_ranks_four_families_and_publishes_best_model(
    spark, small_dir, output_dir
):
    leaderboard = modelling.monthly_model_search(
        spark, small_dir, output_dir, budget_secs=1000, tolerance=1.0
    ).toPandas()
    assert (
        set(leaderboard.family) == {"linear", "forest", "boosted", "ensemble"}
        and leaderboard.model_name.is_unique
    )
    assert (
        list(leaderboard.position) == list(range(1, len(leaderboard) + 1))
        and leaderboard.blend_mae.is_monotonic_increasing
    )
    assert values(read_output(spark, output_dir, "candidates"), "model_name") == sorted(
        leaderboard.model_name
    )
    best_entry = leaderboard.iloc[0]
    predictions = read_output(spark, output_dir, "predictions").toPandas()
    for prefix, split_name in {
        "train": "train",
        "blend": "test",
        "valid": "validation",
    }.items():
        split_df = split(predictions, split_name)
        expected = compute_regression_errors(split_df, split_df.predicted_rate)
        assert (best_entry[f"{prefix}_rows"], best_entry[f"{prefix}_mae"]) == (
            len(split_df),
            pytest.approx(expected["mae"]),
        )
    assert best_entry.valid_r2 == pytest.approx(expected["r2"])
    assert best_entry.model_error == pytest.approx(
        cash_error(
            split_df, decode(split_df.predicted_rate), split_df.actual_month, True
        )
    )
    (benchmark,) = run_reference_query(small_dir, "due_date_benchmark").to_pylist()
    assert leaderboard.benchmark_error.unique() == pytest.approx(
        [benchmark["benchmark_error"]]
    )
    buckets = read_output(spark, output_dir, "cash_buckets").toPandas().dropna()
    abs_errors = (buckets.actual_share - buckets.predicted_share).abs()
    assert abs_errors.sum() / buckets.predicted_share.sum() == pytest.approx(
        best_entry.model_error
    )
    unseen_currency_df = with_columns(
        spark.createDataFrame(run_reference_query(small_dir, "monthly_model_inputs")),
        currency="'new'",
    )
    published_model = load_published(Output(spark, output_dir).table("model"))
    assert np.isfinite(
        values(published_model.predict(unseen_currency_df), "prediction")
    ).all()


def test_monthly_search_fits_ridge_model_with_zero_time_budget(spark, odd_dir):
    leaderboard = modelling.monthly_model_search(
        spark, odd_dir, budget_secs=0, loss="huber"
    )
    assert values(leaderboard, "model_name", "family", "loss") == [
        ("ridge", "linear", "gaussian")
    ]


CURVE_TASK = Task(("x",), "y", category="kind", weight="w")


@pytest.fixture(scope="module")
def curve(spark):
    """Sinusoidal data with an offset for one category, which trees can fit but a linear model cannot."""
    return with_columns(
        spark.range(900),
        x="id % 29",
        kind="if(id % 2 = 0, 'high', 'low')",
        y="sin(x / 3) + int(kind = 'high')",
        w="1D",
        split="element_at(array('train', 'test', 'validation'), int(id DIV 300) + 1)",
    )


@pytest.fixture(scope="module")
def curve_rows(curve):
    return selection.prepare_selection_data(curve, CURVE_TASK)


@pytest.mark.parametrize("learner", [RandomForestLearner(5, 6), GBTLearner(4, 4)])
def test_tree_models_fit_synthetic_signal_and_handle_unseen_category(
    curve, curve_rows, learner
):
    model = learner.fit(curve_rows.where("split = 'train'"), CURVE_TASK)
    predictions = model.predict(curve.where("split = 'validation'")).toPandas()
    assert abs(predictions.prediction - predictions.y).mean() < 0.25
    assert np.isfinite(
        values(model.predict(with_columns(curve, kind="'unseen'")), "prediction")
    ).all()


def test_validation_labels_do_not_leak_into_selection(curve, curve_rows):
    perturbed_df = selection.prepare_selection_data(
        with_columns(curve, y="if(split = 'validation', -y, y)"), CURVE_TASK
    )
    assert values(perturbed_df, *perturbed_df.columns) == values(
        curve_rows, *perturbed_df.columns
    )


def test_search_ranks_by_configured_metric_and_skips_excluded_families(curve):
    leaderboard = selection.run_search(
        curve, CURVE_TASK, SearchConfig(metric="r2", exclude=("boosted",))
    )
    assert values(leaderboard.table(), "position", "family") == [
        (1, "forest"),
        (2, "linear"),
    ]


@pytest.mark.parametrize(
    "options",
    [{"exclude": ("linear", "forest", "boosted")}, {"nfolds": 1}, {"metric": "auc"}],
)
def test_invalid_search_config_is_rejected(options):
    with pytest.raises(ValueError):
        SearchConfig(**options)


def test_cross_validated_ranking_ignores_test_labels(curve):
    def rank_models(df, nfolds):
        config = SearchConfig(
            nfolds=nfolds, waves=((LinearLearner(), LinearLearner(100)),)
        )
        return [
            entry.name for entry in selection.run_search(df, CURVE_TASK, config).entries
        ]

    flipped_labels_df = with_columns(
        curve, invoice_id="id", y="if(split = 'test', 1 - y, y)"
    )
    assert rank_models(flipped_labels_df, nfolds=3) == ["linear", "linear_penalty_100"]
    assert rank_models(flipped_labels_df, nfolds=0) == ["linear_penalty_100", "linear"]


def test_search_stops_on_timeout_or_plateau(curve):
    def count_trained_models(penalties, budget_secs):
        config = SearchConfig(
            budget_secs=budget_secs,
            waves=tuple((LinearLearner(penalty),) for penalty in penalties),
        )
        return len(selection.run_search(curve, CURVE_TASK, config).entries)

    assert count_trained_models([100, 1, 0], budget_secs=0) == 1
    assert count_trained_models([100, 1, 0], budget_secs=1000) == 3
    assert count_trained_models([1, 100, 0], budget_secs=1000) == 2


class NonTerminatingLearner(RandomForestLearner):
    """A learner that never finishes fitting."""

    def fit(self, train, task):
        train.sparkSession.range(0, 10**15, numPartitions=1).selectExpr(
            "max(xxhash64(id))"
        ).collect()


@pytest.mark.parametrize(
    ("wave", "leader"),
    [
        ((LinearLearner(), NonTerminatingLearner()), "linear"),
        ((NonTerminatingLearner(),), "least_squares"),
    ],
)
def test_slow_learner_in_first_round_is_cancelled_and_recorded(curve, wave, leader):
    leaderboard = selection.run_search(
        curve,
        CURVE_TASK,
        SearchConfig(budget_secs=1, waves=(wave, (LinearLearner(0.5),))),
    )
    assert [entry.name for entry in leaderboard.entries] == [leader]
    assert values(leaderboard.attempt_table(), "model_name", "cancelled") == [
        (NonTerminatingLearner().name, True),
        (leader, False),
    ]


def test_tuning_tries_larger_models_while_metric_improves(curve):
    config = SearchConfig(
        exclude=("boosted",), budget_secs=1000, tolerance=0.5, waves=TRIAL_ROUNDS
    )
    attempted_learners = [
        attempt.learner
        for attempt in selection.run_search(curve, CURVE_TASK, config).attempts
    ]
    assert selection.THOROUGH_ROUNDS[1][1] in attempted_learners


def test_run_within_cancels_jobs_on_timeout(spark):
    slow_action = (
        spark.range(0, 10**15, numPartitions=1).selectExpr("max(xxhash64(id))").collect
    )
    assert run_within(spark, [slow_action, lambda: "quick"], seconds=1) == ["quick"]
    assert spark.range(3).count() == 3


def test_boosting_history_does_not_depend_on_initial_tree_count(curve_rows):
    learners = GBTLearner(trees=2, depth=1), GBTLearner(trees=8, depth=1)
    small_model_history, large_model_history = (
        records(boosting_history(curve_rows, CURVE_TASK, learner, "rmse", 0.2))
        for learner in learners
    )
    assert len(small_model_history) >= 4
    assert [row["test_rmse"] for row in small_model_history] == pytest.approx(
        [row["test_rmse"] for row in large_model_history]
    )


def test_selection_rejects_empty_train_split(spark, empty_dir):
    with pytest.raises(DataQualityError, match="train split is empty"):
        selection.prepare_selection_data(
            spark.createDataFrame(run_reference_query(empty_dir, "training_set")),
            RATE_TASK,
        )


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(2, 2), GBTLearner(2, 2), LinearLearner(loss="poisson")],
    ids=lambda learner: learner.family,
)
def test_fit_receives_all_rows_in_bounded_partitions(spark, monkeypatch, learner):
    original_fit, partition_sizes = Estimator.fit, []

    def spy_fit(estimator, df):
        partition_sizes.extend(
            values(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    monkeypatch.setattr("duecast.models.learners.ROWS_PER_TASK", 100)
    train = spark.range(0, 1000, 1, 1).selectExpr(
        "double(id % 2) AS x", f"1D + id % 2 AS {RATE_TARGET}", f"1D AS {WEIGHT}"
    )
    learner.fit(train, Task(("x",)))
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 100
