"""Jobs that train models and register them as versions.

They share the same output directory layout: ``splits``, which is reused until the inputs change,
and ``registry``, which scoring jobs take as their ``registry_dir``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from duecast.functions.expressions import literal
from duecast.models.registry import Registry
from duecast.models.scoring import load_version_model, score
from duecast.models.selection import THOROUGH_ROUNDS, SearchConfig
from duecast.models.task import (
    BASELINE_TASK,
    MONTH_TARGET,
    MONTH_TASK,
    RATE_TARGET,
    RATE_TASK,
    Task,
)
from duecast.models.tuning import Study, compare_trials
from duecast.operators.rules import require_unique
from duecast.plans.daily import DailyPlan
from duecast.plans.splits import SplitStore
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import has_table, scan_table
from duecast.sources.literals import create_small_df
from duecast.storage.output import Output
from duecast.storage.scratch import scratch_scope

_EVALUATION_COLUMNS = (
    "split string, row_count bigint, version_id bigint, algo string, "
    "monthly_mape double, r2 double, mae double, rmsle double"
)
_TUNED_TASKS = {RATE_TARGET: RATE_TASK, MONTH_TARGET: MONTH_TASK}


@scratch_scope()
def evaluate_model_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = BASELINE_TASK.predictors,
    target: str = BASELINE_TASK.target,
    loss: str = BASELINE_TASK.loss,
    metric: str = "mae",
    exclude: Sequence[str] = ("forest", "boosted"),
    nfolds: int = 0,
    use_ensemble: bool = False,
    budget_secs: int | None = None,
    tolerance: float = 0.01,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train one configuration, register it as a new version, and return its metrics for each split.

    See :class:`SearchConfig` for the search options. Larger models are only tried when ``budget_secs``
    is set. Any ``model_versions`` in the data directory are copied into the registry first.
    """
    task = Task.of(predictors, target, loss).under(settings)
    output = Output(spark, output_dir)
    search_config = SearchConfig(
        metric, tuple(exclude), nfolds, use_ensemble, tolerance=tolerance
    )
    if budget_secs is not None:
        search_config = replace(
            search_config, budget_secs=budget_secs, waves=THOROUGH_ROUNDS
        )
    registry = _open_registry(output, data_dir)
    registry.copy_earlier()
    version = registry.train(
        SplitStore(output, data_dir, settings).current(), task, search_config
    )
    version_info = {"version_id": version.version_id, "algo": version.algo}
    return create_small_df(
        spark,
        (row.asDict() | version_info for row in version.scores.values()),
        _EVALUATION_COLUMNS,
    )


@scratch_scope()
def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: int = 1,
    target: str = RATE_TARGET,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add trials to the hyperparameter tuning study in the output directory, and return all its trials.

    The ``target`` is the collection rate with squared loss, or the collection month with Poisson
    loss. Every trial is a registered version. Changed inputs start a new study in the same registry.
    """
    trials_df = _tune(Output(spark, output_dir), data_dir, [target], trials, settings)
    return trials_df.drop("response_column", "response_distribution")


@scratch_scope()
def tune_forecast_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: int = 1,
    targets: Sequence[str] = (RATE_TARGET, MONTH_TARGET),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune rate models and Poisson month models together to compare their cash forecast accuracy.

    Adds ``trials`` for each of the ``targets`` as :func:`tune_model` does, and returns all trials to date.
    """
    return _tune(Output(spark, output_dir), data_dir, targets, trials, settings).drop(
        "trial"
    )


def start_tuning_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run :func:`tune_model` twice to compare a single model with a blended ensemble."""
    study_dir = Output(spark, output_dir).location.path
    tune_model(spark, data_dir, study_dir, settings=settings)
    return tune_model(spark, data_dir, study_dir, settings=settings)


@scratch_scope()
def retrain_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the monthly pipeline: retrain, register the best model, reload it and score open invoices.

    Writes ``splits``, ``registry`` and ``predictions``. A rerun on unchanged inputs skips training.
    """
    output = Output(spark, output_dir)
    version, features = run_concurrently(
        spark,
        [
            lambda: _get_or_train_version(output, data_dir, settings),
            DailyPlan.read(spark, data_dir, settings).open_features,
        ],
    )
    predictions = score(
        features, load_version_model(spark, version), "predicted_rate"
    ).selectExpr(
        "invoice_id",
        *RATE_TASK.predictors,
        "predicted_rate",
        "predicted_month",
        f"double({literal(version['test_metric']['mae'])}) AS test_mae",
    )
    return output.table("predictions").replace(
        predictions,
        notes={"version_id": version["version_id"]},
        check=require_unique("invoice_id"),
    )


def _open_registry(output: Output, data_dir: str) -> Registry:
    spark = output.location.spark
    prior_versions = (
        scan_table(spark, data_dir, "model_versions")
        if has_table(spark, data_dir, "model_versions")
        else None
    )
    return Registry(output.location / "registry", prior_versions)


def _tune(
    output: Output,
    data_dir: str,
    targets: Sequence[str],
    trials: int,
    settings: Settings,
) -> DataFrame:
    """Extend each target's study to the minimum trial count plus ``trials``, so interrupted studies catch up."""
    if not targets or not set(targets) <= set(_TUNED_TASKS):
        raise ValueError(f"targets must be among {', '.join(_TUNED_TASKS)}")
    registry = _open_registry(output, data_dir)
    split_store = SplitStore(output, data_dir, settings)
    training_set = split_store.current()
    studies = [
        Study(registry, f"study-{target}-{split_store.fingerprint}", training_set, task)
        for target, task in _TUNED_TASKS.items()
        if target in targets
    ]
    trial_counts = [study.size() for study in studies]
    for trial_index in range(min(trial_counts), min(trial_counts) + trials):
        for study, trial_count in zip(studies, trial_counts):
            if trial_count <= trial_index:
                study.add_trial()
    return compare_trials(studies)


def _get_or_train_version(output: Output, data_dir: str, settings: Settings) -> Row:
    """Return the registered model version for the current inputs, training one if none exists."""
    registry = _open_registry(output, data_dir)
    split_store = SplitStore(output, data_dir, settings)
    run_key = f"retrain-{split_store.fingerprint}"
    if registry.versions_of(run_key).isEmpty():
        registry.train(split_store.current(), RATE_TASK, SearchConfig(), run_key)
    return registry.versions_of(run_key).first()
