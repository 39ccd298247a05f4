"""Tests for the model registry, the jobs that register versions, and scoring with registered models."""

import shutil

import numpy as np
import pytest

from duecast.errors import DataQualityError
from duecast.jobs import evaluation, forecasting, lifecycle, modelling
from duecast.models import cash_error, tuning
from duecast.models.registry import Registry, read_versions
from duecast.models.scoring import (
    select_best_versions,
    rescore_versions,
    score_with_best,
)
from duecast.models.task import MONTH_TARGET, MONTH_TASK, RATE_TARGET, RATE_TASK
from duecast.plans.daily import DailyPlan
from duecast.sources.inputs import read_table, scan_table
from duecast.sources.literals import create_small_df
from tests import numpy_models
from tests.numpy_models import decode, compute_regression_errors, least_squares, split
from tests.support import (
    add_file,
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    invoice,
    table,
    values,
    version,
)


@pytest.fixture
def registry(location):
    return Registry(location / "registry")


def compute_linear_test_mae(data_dir):
    training_pdf = run_reference_query(data_dir, "training_set").to_pandas()
    test_pdf = split(training_pdf, "test")
    return compute_regression_errors(
        test_pdf, least_squares(split(training_pdf, "train"), test_pdf)
    )["mae"]


def test_best_version_requires_a_model_and_breaks_ties_by_r2(spark):
    versions = [
        version(1, 0.2, 0.1, intercept=1.0),
        version(2, 0.2, 0.3, intercept=1.0),
        version(3, 0.4, 0.9, intercept=1.0),
        version(4, None, 1.0, intercept=1.0),
        version(5, 0.1, 1.0),
        version(6, 0.2, 0.3, intercept=1.0),
    ]
    assert values(
        select_best_versions(table(spark, "model_versions", versions)), "version_id"
    ) == [2]


def test_cash_error_metrics_treat_unmatched_months_differently(spark):
    monthly_shares = [(0.5, 0.4), (0.3, 0.4), (None, 0.2), (0.2, None)]
    rows = (
        {"predicted_share": predicted, "actual_share": actual}
        for predicted, actual in monthly_shares
    )
    errors_df = cash_error.bucket_errors(
        create_small_df(spark, rows, "predicted_share double, actual_share double"), []
    )
    assert tuple(errors_df.first()) == pytest.approx((0.2, 0.25, 0.6))


def test_batched_rescoring_matches_the_reference_query(spark, odd_dir):
    test_df = spark.createDataFrame(run_reference_query(odd_dir, "training_set")).where(
        "split = 'test'"
    )
    actual_df = rescore_versions(
        test_df, read_table(spark, odd_dir, "model_versions"), per_pass=2
    )
    assert_same_rows(
        actual_df.toArrow(), run_reference_query(odd_dir, "rescore_model_versions")
    )


def test_registered_metrics_match_the_saved_predictions(
    spark, small_dir, output_dir, registry, stop_at_commit
):
    existing_df = scan_table(spark, small_dir, "model_versions")
    with stop_at_commit("versions", after=1):
        lifecycle.evaluate_model_version(spark, small_dir, output_dir)
    assert registry.versions().count() == existing_df.count()

    metrics_by_split = collect_by_key(
        lifecycle.evaluate_model_version(spark, small_dir, output_dir), "split"
    )
    (new_version,) = (
        registry.versions().join(existing_df, "version_id", "left_anti").collect()
    )
    assert existing_df.exceptAll(
        registry.versions().select(*existing_df.columns)
    ).isEmpty()
    predictions_pdf = registry.artifact(new_version, "predictions").read().toPandas()
    assert set(metrics_by_split) == {"train", "test", "validation"}
    for split_name, row in metrics_by_split.items():
        split_pdf = split(predictions_pdf, split_name)
        assert (row["version_id"], row["row_count"]) == (
            new_version["version_id"],
            len(split_pdf),
        )
        assert row["monthly_mape"] == pytest.approx(
            numpy_models.cash_error(
                split_pdf, decode(split_pdf.prediction), split_pdf[MONTH_TARGET]
            )
        )
        expected = compute_regression_errors(split_pdf, split_pdf.prediction)
        assert all(
            row[metric] == pytest.approx(expected[metric])
            for metric in ("r2", "mae", "rmsle")
        )
    assert new_version["monthly_mape_test"] == metrics_by_split["test"]["monthly_mape"]
    assert new_version["test_metric"]["r2"] == metrics_by_split["test"]["r2"]
    assert values(registry.artifact(new_version, "importances").read(), "feature") == [
        "due_per_month"
    ]


@pytest.mark.parametrize(
    "configuration",
    [
        {
            "predictors": MONTH_TASK.predictors,
            "target": MONTH_TARGET,
            "loss": "poisson",
        },
        {
            "predictors": [*RATE_TASK.predictors, "currency"],
            "exclude": ["boosted"],
            "use_ensemble": True,
        },
    ],
)
def test_scoring_uses_a_newly_registered_version(
    spark, odd_dir, tmp_path, output_dir, registry, configuration
):
    data_dir = str(
        shutil.copytree(
            odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns("model_versions*")
        )
    )
    lifecycle.evaluate_model_version(spark, data_dir, output_dir, **configuration)
    registry_copy_dir = str(shutil.copytree(registry.location.path, tmp_path / "copy"))
    assert all(
        path.startswith(registry_copy_dir)
        for path in values(
            read_versions(spark, data_dir, registry_copy_dir), "model_path"
        )
    )
    scored_pdf = forecasting.score_open_invoices(
        spark, data_dir, registry_dir=registry_copy_dir
    ).toPandas()
    currencies_pdf = (
        run_reference_query(odd_dir, "clean_invoices")
        .select(["invoice_id", "currency"])
        .to_pandas()
    )
    features_pdf = (
        run_reference_query(odd_dir, "open_invoice_features")
        .to_pandas()
        .merge(currencies_pdf)
    )
    assert sorted(scored_pdf.invoice_id) == sorted(features_pdf.invoice_id) and set(
        scored_pdf.version_id
    ) == {1}
    saved_predictions_pdf = (
        registry.artifact(registry.versions().first(), "predictions").read().toPandas()
    )
    training_pdf = (
        run_reference_query(odd_dir, "training_set")
        .to_pandas()
        .merge(saved_predictions_pdf[["invoice_id", "prediction"]])
    )
    matched_pdf = scored_pdf.merge(features_pdf).merge(
        training_pdf, on=list(configuration["predictors"])
    )
    assert (
        len(matched_pdf) > 0
        and (matched_pdf.prediction_x == matched_pdf.prediction_y).all()
    )


def test_only_changed_inputs_cause_retraining(
    spark, small_dir, tmp_path, output_dir, registry, stop_at_commit
):
    data_dir = tmp_path / "data"
    for name in ("invoices", "invoice_payments"):
        add_file(
            data_dir, name, scan_table(spark, small_dir, name).toArrow().to_pylist()
        )
    with stop_at_commit("predictions", after=1):
        lifecycle.retrain_and_forecast(spark, str(data_dir), output_dir)
    forecast_pdf = lifecycle.retrain_and_forecast(
        spark, str(data_dir), output_dir
    ).toPandas()
    (trained_version,) = registry.versions().collect()
    assert sorted(forecast_pdf.invoice_id) == sorted(
        run_reference_query(small_dir, "open_invoice_features").to_pandas().invoice_id
    )
    assert set(forecast_pdf.test_mae) == {trained_version["test_metric"]["mae"]}
    assert forecast_pdf.test_mae[0] <= compute_linear_test_mae(small_dir) + 1e-12
    assert forecast_pdf.predicted_month.astype(float).equals(
        decode(forecast_pdf.predicted_rate)
    )

    add_file(data_dir, "invoices", [invoice(1)])
    lifecycle.retrain_and_forecast(spark, str(data_dir), output_dir)
    assert values(registry.versions(), "version_id") == [1, 2]


def test_resumed_study_preserves_completed_trials(
    spark, small_dir, output_dir, registry, location
):
    trials = collect_by_key(
        lifecycle.start_tuning_study(spark, small_dir, output_dir), "trial"
    )
    assert sorted(trials) == [1, 2] and {
        row["use_ensemble"] for row in trials.values()
    } == {False, True}
    best_trial = min(
        trials.values(),
        key=lambda row: (row["monthly_mape_test"], -row["test_r2"], row["trial"]),
    )
    assert [row for row in trials.values() if row["is_best"]] == [best_trial]
    assert all(
        row["test_mae"] <= 1.15 * compute_linear_test_mae(small_dir)
        for row in trials.values()
    )
    assert (
        collect_by_key(
            lifecycle.tune_model(spark, small_dir, output_dir, trials=0), "trial"
        )
        == trials
    )
    assert registry.versions().where("model_path IS NOT NULL").count() == 2
    assert (location / "splits").child_names() == ["v000001"]


def test_shared_registry_keeps_all_versions_available_for_scoring(
    spark, small_dir, output_dir, registry
):
    existing_ids = values(scan_table(spark, small_dir, "model_versions"), "version_id")
    lifecycle.retrain_and_forecast(spark, small_dir, output_dir)
    options = {
        "predictors": ["due_per_month", "inv_pct_of_company_total"],
        "exclude": ["linear", "boosted"],
    }
    lifecycle.evaluate_model_version(
        spark, small_dir, output_dir, loss="huber", **options
    )
    versions = collect_by_key(registry.versions(), "version_id")
    retrained_id = max(existing_ids) + 1
    forest_id = max(existing_ids) + 2
    assert sorted(versions) == [*existing_ids, retrained_id, forest_id]
    assert (
        versions[forest_id]["algo"],
        versions[forest_id]["response_distribution"],
    ) == ("forest", "gaussian")

    features_df = DailyPlan.read(spark, small_dir).open_features()
    scored_pdf = score_with_best(
        features_df, registry.versions().where(f"version_id = {forest_id}")
    ).toPandas()
    assert scored_pdf.prediction.count() == features_df.count()
    assert scored_pdf.groupby(
        "company_id"
    ).inv_pct_of_company_total.sum().to_numpy() == pytest.approx(1)
    paths = {"registry_dir": registry.location.path, "splits_dir": output_dir}
    rescored = collect_by_key(
        evaluation.rescore_model_versions(spark, small_dir, **paths), "version_id"
    )
    for version_id in (retrained_id, forest_id):
        assert rescored[version_id]["current_error"] == pytest.approx(
            versions[version_id]["monthly_mape_test"]
        )

    with pytest.raises(DataQualityError, match=f"version {forest_id} names both"):
        Registry(
            registry.location, table(spark, "model_versions", [version(forest_id, 0.1)])
        ).copy_earlier()


@pytest.mark.parametrize(
    "predictor", ["month_collected", "final_remaining_inv_pct", "inv_company_weight"]
)
def test_predictors_unavailable_for_open_invoices_are_rejected(
    spark, empty_dir, predictor
):
    with pytest.raises(ValueError, match=f"unlike {predictor}"):
        lifecycle.evaluate_model_version(
            spark, empty_dir, predictors=["due_per_month", predictor]
        )


def test_both_targets_are_tuned_in_one_study(
    spark, odd_dir, output_dir, registry, stop_at_commit
):
    with stop_at_commit("versions", after=1):
        lifecycle.tune_forecast_target(spark, odd_dir, output_dir)
    trials = collect_by_key(
        lifecycle.tune_forecast_target(spark, odd_dir, output_dir), "response_column"
    )
    losses = {target: row["response_distribution"] for target, row in trials.items()}
    assert losses == {RATE_TARGET: "gaussian", MONTH_TARGET: "poisson"}
    best_trial = min(trials.values(), key=lambda row: row["monthly_mape_test"])
    assert [row for row in trials.values() if row["is_best"]] == [best_trial]

    month_trials = collect_by_key(
        lifecycle.tune_model(spark, odd_dir, output_dir, target=MONTH_TARGET), "trial"
    )
    assert month_trials[1]["test_mae"] == trials[MONTH_TARGET]["test_mae"]
    assert {row["use_ensemble"] for row in month_trials.values()} == {False, True}
    test_pdf = split(run_reference_query(odd_dir, "training_set").to_pandas(), "test")
    terms = dict(
        values(
            modelling.poisson_month_model(spark, odd_dir, splits_dir=output_dir),
            "term",
            "coefficient",
        )
    )
    baseline_predictions = np.exp(
        terms["intercept"]
        + sum(terms[name] * test_pdf[name] for name in MONTH_TASK.predictors)
    )
    baseline_mae = np.average(
        abs(baseline_predictions - test_pdf[MONTH_TARGET]),
        weights=test_pdf.inv_company_weight,
    )
    for saved_version in (
        registry.versions().where(f"response_column = '{MONTH_TARGET}'").collect()
    ):
        assert (
            min(
                values(
                    registry.artifact(saved_version, "predictions").read(), "prediction"
                )
            )
            > 0
        )
        assert saved_version["test_metric"]["mae"] <= 1.15 * baseline_mae
        assert saved_version["response_distribution"] == "poisson"


def test_trial_suggestions_cover_every_ensemble_and_fold_combination_before_repeating():
    suggestions = []
    for _ in range(20):
        suggestions.append(tuning.suggest_trial_settings(suggestions))
    assert len(set(suggestions)) == 20
    assert (
        len({(settings.use_ensemble, settings.nfolds) for settings in suggestions[:8]})
        == 8
    )
    assert all(
        4 <= settings.nfolds <= 7 and 180 <= settings.budget_secs <= 420
        for settings in suggestions
    )
