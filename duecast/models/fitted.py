"""Fitted models that score DataFrames on the executors and can be saved and loaded."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns, literal
from duecast.models.encoding import Encoding
from duecast.sources.literals import create_small_df
from duecast.storage.files import Location
from duecast.storage.tables import Table

FEATURES = "_features"

_METADATA_FILE = "model.json"
_TREE_CLASSES = {"forest": RandomForestRegressionModel, "boosted": GBTRegressionModel}


class Model(ABC):
    """Base class for fitted regression models. Each predicts a ``target`` and belongs to a model ``family``."""

    target: str
    family: str

    @property
    @abstractmethod
    def inputs(self) -> set[str]:
        """The input columns required by :meth:`predict`."""

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add each row's prediction as ``output_col``."""

    def importances(self) -> dict[str, float]:
        """Return feature importances, or an empty dict if the model doesn't provide them."""
        return {}

    def save(self, location: Location) -> None:
        """Save the model to a new directory. The metadata file is written last and marks the save as complete."""
        metadata = {
            "family": self.family,
            "target": self.target,
            **self._save_parts(location),
        }
        (location / _METADATA_FILE).create_json(metadata)

    @abstractmethod
    def _save_parts(self, location: Location) -> dict[str, Any]:
        """Write any artifacts stored outside the metadata file and return the model-specific metadata."""


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with an intercept, one coefficient per encoded feature and an optional log link.

    ``spreads`` holds the standard deviations of the training features, when available.
    """

    target: str
    encoding: Encoding
    intercept: float
    coefficients: tuple[float, ...]
    log_link: bool = False
    spreads: tuple[float, ...] = ()
    family = "linear"

    @property
    def inputs(self) -> set[str]:
        return self.encoding.inputs

    @property
    def terms(self) -> dict[str, float]:
        """The intercept and unstandardized feature coefficients, keyed by name."""
        return {
            "intercept": self.intercept,
            **dict(zip(self.encoding.names, self.coefficients, strict=True)),
        }

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        numeric_cols = self.encoding.numeric
        slopes = zip(numeric_cols, self.coefficients)
        term_exprs = [
            literal(self.intercept),
            *(f"{literal(slope)} * {column}" for column, slope in slopes),
        ]
        if self.encoding.categories:
            df = self.encoding.with_category_value(
                df, "_effect", self.coefficients[len(numeric_cols) :]
            )
            term_exprs.append("coalesce(_effect, 0)")
        linear_expr = " + ".join(term_exprs)
        return with_columns(
            df, **{output_col: f"exp({linear_expr})" if self.log_link else linear_expr}
        ).drop("_effect")

    def importances(self) -> dict[str, float]:
        """Return the absolute standardized coefficient of each feature."""
        features = zip(self.encoding.names, self.coefficients, self.spreads)
        return {
            name: abs(coefficient) * stddev for name, coefficient, stddev in features
        }

    def _save_parts(self, location: Location) -> dict[str, Any]:
        return {
            "encoding": self.encoding.to_json(),
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "log_link": self.log_link,
            "spreads": self.spreads,
        }


@dataclass(frozen=True)
class TreeModel(Model):
    """An MLlib random forest or gradient-boosted tree model, with the feature encoding used in training."""

    target: str
    family: str
    encoding: Encoding
    trees: RandomForestRegressionModel | GBTRegressionModel

    @property
    def inputs(self) -> set[str]:
        return self.encoding.inputs

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        encoded_df = self.encoding.with_vector(df, FEATURES)
        return (
            self.trees.transform(encoded_df)
            .withColumnRenamed(self.trees.getPredictionCol(), output_col)
            .drop(FEATURES)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity reduction across tree splits."""
        return dict(
            zip(
                self.encoding.names,
                self.trees.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def _save_parts(self, location: Location) -> dict[str, Any]:
        self.trees.save((location / "trees").path)
        return {"encoding": self.encoding.to_json()}


@dataclass(frozen=True)
class BlendedModel(Model):
    """A stacked ensemble whose linear ``combiner`` takes base predictions, on its link scale, as features."""

    target: str
    bases: tuple[Model, ...]
    combiner: LinearModel
    family = "ensemble"

    @property
    def inputs(self) -> set[str]:
        return set().union(*(base.inputs for base in self.bases))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return self.explain(df, output_col).drop("base_predictions")

    def explain(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Like :meth:`predict`, but also add a ``base_predictions`` array with each base model's prediction."""
        scored_df, prediction_cols = predict_all(self.bases, df)
        with_array_df = with_columns(
            scored_df, base_predictions=f"array({', '.join(prediction_cols)})"
        )
        scaled_df = (
            to_log_scale(with_array_df, prediction_cols)
            if self.combiner.log_link
            else with_array_df
        )
        return (
            self.combiner.predict(scaled_df, "_blended")
            .drop(*prediction_cols)
            .withColumnRenamed("_blended", output_col)
        )

    def _save_parts(self, location: Location) -> dict[str, Any]:
        for index, base in enumerate(self.bases):
            base.save(location / f"base_{index}")
        self.combiner.save(location / "combiner")
        return {"bases": len(self.bases)}


def predict_all(
    models: Sequence[Model], df: DataFrame, prefix: str = "base"
) -> tuple[DataFrame, tuple[str, ...]]:
    """Score all models in one pass. Return the DataFrame with a prediction column per model, and the column names."""
    prediction_cols = tuple(f"{prefix}_{index}" for index in range(len(models)))
    for model, column in zip(models, prediction_cols):
        df = model.predict(df, column)
    return df, prediction_cols


def to_log_scale(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Log-transform the prediction columns, clipping to a minimum of 1e-9 first to handle non-positive values."""
    return with_columns(
        df, **{column: f"ln(greatest({column}, 1e-9))" for column in prediction_cols}
    )


def load_model(location: Location) -> Model:
    """Load a model written by :meth:`Model.save`."""
    metadata = (location / _METADATA_FILE).read_json()
    family = metadata["family"]
    target = metadata["target"]
    if family == BlendedModel.family:
        base_models = tuple(
            load_model(location / f"base_{index}") for index in range(metadata["bases"])
        )
        return BlendedModel(target, base_models, load_model(location / "combiner"))
    encoding = Encoding.from_json(metadata["encoding"])
    if family == LinearModel.family:
        coefficients = tuple(metadata["coefficients"])
        stddevs = tuple(metadata["spreads"])
        return LinearModel(
            target,
            encoding,
            metadata["intercept"],
            coefficients,
            metadata["log_link"],
            stddevs,
        )
    return TreeModel(
        target, family, encoding, _TREE_CLASSES[family].load((location / "trees").path)
    )


def publish_model(model: Model, table: Table) -> None:
    """Publish a model, replacing the previous one, and write its feature importances to ``table``."""
    model_dir = f"saved-{uuid.uuid4().hex}"
    model.save(table.location / model_dir)
    table.replace(
        importance_table(table.location.spark, model.importances()),
        notes={"model": model_dir},
    )


def load_published(table: Table) -> Model:
    """Load the latest model saved by :func:`publish_model`."""
    return load_model(table.location / table.notes["model"])


def importance_table(spark: SparkSession, importances: dict[str, float]) -> DataFrame:
    """Return one row per feature with its importance: raw, scaled by the maximum, and as a share of the total."""
    max_importance = max(importances.values(), default=0.0)
    total = sum(importances.values())
    records = (
        {
            "feature": name,
            "relative_importance": value,
            "scaled_importance": value / max_importance if total else None,
            "importance_share": value / total if total else None,
        }
        for name, value in importances.items()
    )
    return create_small_df(
        spark,
        records,
        "feature string, relative_importance double, scaled_importance double, importance_share double",
    )
