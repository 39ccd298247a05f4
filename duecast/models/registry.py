"""A persistent model registry with a versions table and an artifact directory per version."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from duecast.errors import DataQualityError
from duecast.functions.expressions import (
    with_columns,
    literal,
    union_by_name,
    aggregate_by,
)
from duecast.models.cash_error import SHARE, cash_errors
from duecast.models.fitted import LinearModel, Model, importance_table
from duecast.models.metrics import Scores, get_split_metric, regression_metrics
from duecast.models.scoring import ERROR_COLUMNS, score
from duecast.models.selection import Leaderboard, SearchConfig, run_search
from duecast.models.task import MONTH_TARGET, RATE_TARGET, Task
from duecast.session import run_concurrently
from duecast.sources import schemas
from duecast.sources.inputs import read_table
from duecast.sources.literals import create_small_df
from duecast.storage.files import Location
from duecast.storage.tables import Table

# Columns added to the model_versions schema: the artifact path, the key of the training run, and
# whether ensembling was enabled.
_EXTRA_COLUMNS = {
    "model_path": "string",
    "run_key": "string",
    "use_ensemble": "boolean",
}
_COLUMNS = schemas.to_ddl({**schemas.MODEL_VERSIONS, **_EXTRA_COLUMNS})


@dataclass(frozen=True)
class Registration:
    """A new version's id, model family, and per-split ``row_count``, ``monthly_mape`` and regression metrics."""

    version_id: int
    algo: str
    scores: Scores


class Registry:
    """An append-only model registry that writes each version's row after all its artifacts.

    An interrupted run therefore never exposes a partial version to scoring. New version ids also
    exceed those in ``earlier``, so that table can be backfilled at any time without id collisions.
    """

    def __init__(self, location: Location, earlier: DataFrame | None = None):
        self.location = location
        self.earlier = (
            create_small_df(location.spark, [], _COLUMNS)
            if earlier is None
            else earlier
        )
        self.spark = location.spark
        self._table = Table(location / "versions")

    def exists(self) -> bool:
        """Return whether the versions table exists."""
        return self._table.exists()

    def copy_earlier(self) -> None:
        """Backfill the versions from ``earlier`` that are missing from the registry."""
        registered_df = self.versions().filter("model_path IS NOT NULL")
        if conflict := registered_df.join(
            self.earlier, "version_id", "left_semi"
        ).first():
            raise DataQualityError(
                f"version {conflict['version_id']} names both a registered model and an earlier one"
            )
        missing_df = self.earlier.join(self.versions(), "version_id", "left_anti")
        if not missing_df.isEmpty():
            self._table.append(
                union_by_name(
                    [create_small_df(self.spark, [], _COLUMNS), missing_df], fill=True
                )
            )

    def versions(self) -> DataFrame:
        """Return one row per version. Model paths are stored relative to the registry so it can be moved."""
        stored_df = (
            self._table.read()
            if self.exists()
            else create_small_df(self.spark, [], _COLUMNS)
        )
        return with_columns(
            stored_df,
            model_path=f"concat({literal((self.location / '').path)}, model_path)",
        )

    def versions_of(self, run_key: str) -> DataFrame:
        """Return the versions registered under ``run_key``."""
        return self.versions().filter(f"run_key = {literal(run_key)}")

    def artifact(self, version: Row, name: str) -> Table:
        """Return a version's artifact table: ``predictions``, ``importances`` or search ``candidates``."""
        return Table(Location(self.spark, version["model_path"]) / name)

    def train(
        self,
        training_set: DataFrame,
        task: Task,
        search: SearchConfig,
        run_key: str | None = None,
    ) -> Registration:
        """Run a model search, save the best model, evaluate it on every split, and register a new version."""
        leaderboard = run_search(training_set, task, search)
        model = leaderboard.best_model()
        existing_ids_df = union_by_name(
            df.select("version_id") for df in (self.versions(), self.earlier)
        )
        max_version_id = aggregate_by(
            existing_ids_df, highest="max(version_id)"
        ).first()["highest"]
        version_id = max(max_version_id or 0, 0) + 1
        model_path = f"models/{version_id}-{uuid.uuid4().hex[:8]}"
        model_dir = self.location / model_path
        scores, _ = run_concurrently(
            self.spark,
            [
                lambda: _evaluate_model(model, task, training_set, model_dir),
                lambda: _save_model_artifacts(model, leaderboard, model_dir),
            ],
        )
        version = {
            "version_id": version_id,
            "created_at": datetime.now(UTC).replace(tzinfo=None),
            "predictors": list(task.inputs),
            "response_column": task.target,
            "response_distribution": leaderboard.best_loss,
            "max_runtime_secs": search.budget_secs,
            "ml_sort_metric": search.metric,
            "nfolds": search.nfolds,
            "use_ensemble": search.use_ensemble,
            "algo": model.family,
            "weights_column": task.weight,
            **{
                column: get_split_metric(scores, split, "monthly_mape")
                for split, column in ERROR_COLUMNS.items()
            },
            "train_metric": {
                name: get_split_metric(scores, "train", name)
                for name in schemas.RECORDED_METRICS
            },
            "test_metric": {
                name: get_split_metric(scores, "test", name)
                for name in schemas.RECORDED_METRICS
            },
            "linear_model": _get_registry_coefficients(model),
            "model_path": model_path,
            "run_key": run_key,
        }
        self._table.append(create_small_df(self.spark, [version], _COLUMNS))
        return Registration(version_id, model.family, scores)


def read_versions(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Read versions from the registry at ``registry_dir`` if given, otherwise from ``model_versions`` in ``data_dir``."""
    if registry_dir is None:
        return read_table(spark, data_dir, "model_versions")
    registry = Registry(Location(spark, registry_dir))
    if not registry.exists():
        raise FileNotFoundError(f"no model registry at {registry_dir}")
    return registry.versions()


def _save_model_artifacts(
    model: Model, leaderboard: Leaderboard, model_dir: Location
) -> None:
    model.save(model_dir)
    Table(model_dir / "candidates").replace(leaderboard.attempt_table())
    if importances := model.importances():
        Table(model_dir / "importances").replace(
            importance_table(model_dir.spark, importances)
        )


def _evaluate_model(
    model: Model, task: Task, training_set: DataFrame, model_dir: Location
) -> Scores:
    """Write predictions for all splits and compute every metric from the persisted table."""
    output_cols = dict.fromkeys(
        [
            "invoice_id",
            "split",
            SHARE,
            task.weight,
            MONTH_TARGET,
            RATE_TARGET,
            "prediction",
            "predicted_month",
        ]
    )
    predictions_df = Table(model_dir / "predictions").replace(
        score(training_set, model).selectExpr(*output_cols)
    )
    cash_errors_df = cash_errors(
        predictions_df, ["split"], "predicted_month"
    ).selectExpr("split", "left_error AS monthly_mape")
    metrics_df = regression_metrics(predictions_df, ["split"], task).join(
        cash_errors_df, "split", "left"
    )
    return {row["split"]: row for row in metrics_df.collect()}


def _get_registry_coefficients(model: Model) -> dict[str, float] | None:
    """Return the coefficients if the ``linear_model`` column can fully represent the model, otherwise None."""
    if not isinstance(model, LinearModel) or model.log_link != (
        model.target == MONTH_TARGET
    ):
        return None
    return (
        model.terms if set(model.encoding.names) <= set(schemas.LINEAR_TERMS) else None
    )
