"""Model learners. Each pairs a model family with its hyperparameters and can be fit on any task."""

import math
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns, aggregate_by
from duecast.models.encoding import Encoding
from duecast.models.fitted import FEATURES, LinearModel, Model, TreeModel
from duecast.models.least_squares import Moments
from duecast.models.task import Task
from duecast.operators.joins import ROWS_PER_TASK

SEED = 42


class Learner(Protocol):
    """Interface for model selection candidates."""

    family: ClassVar[str]

    @property
    def name(self) -> str:
        """The name shown in reports, identifying the model family and hyperparameters."""

    def loss_on(self, task: Task) -> str:
        """Return the loss minimized during training, which may differ from the task's loss."""

    def fit(self, train_df: DataFrame, task: Task) -> Model:
        """Fit a model on all rows of ``train_df``."""


@dataclass(frozen=True)
class LinearLearner:
    """Linear learner with an optional ridge penalty. Uses the task's loss unless ``loss`` is set."""

    penalty: float = 0.0
    loss: str | None = None
    label: str | None = None
    family: ClassVar[str] = "linear"

    @property
    def name(self) -> str:
        """The name shown in reports, identifying the model family and hyperparameters."""
        return self.label or (
            f"linear_penalty_{self.penalty:g}" if self.penalty else "linear"
        )

    def loss_on(self, task: Task) -> str:
        """Return the loss minimized during training."""
        return self.loss or task.loss

    def fit(self, train_df: DataFrame, task: Task) -> LinearModel:
        """Solve squared loss in closed form. For other losses, drop redundant predictors and fit with MLlib."""
        task = replace(task, loss=self.loss_on(task))
        moments = Moments.of(train_df, task)
        if moments is None:
            raise DataQualityError("there are no rows to fit a model on")
        least_squares_model = moments.fit(self.penalty)
        if task.loss == "gaussian":
            return least_squares_model
        log_link = task.loss == "poisson"
        reduced_encoding = replace(
            least_squares_model.encoding, numeric=moments.independent_predictors()
        )
        if not reduced_encoding.names:
            intercept = (
                math.log(least_squares_model.intercept)
                if log_link
                else least_squares_model.intercept
            )
            return replace(least_squares_model, intercept=intercept, log_link=log_link)
        prepared_df = train_df if log_link else _with_rounded_weights(train_df, task)
        mllib_model = self._iterative(task).fit(
            reduced_encoding.with_vector(
                _repartition_if_oversized(prepared_df, task), FEATURES
            )
        )
        coefficients_by_name = dict(
            zip(reduced_encoding.names, mllib_model.coefficients.toArray().tolist())
        )
        coefficients = tuple(
            coefficients_by_name.get(name, 0.0)
            for name in least_squares_model.encoding.names
        )
        return replace(
            least_squares_model,
            intercept=mllib_model.intercept,
            coefficients=coefficients,
            log_link=log_link,
        )

    def _iterative(self, task: Task) -> Estimator:
        if task.loss == "huber":
            return LinearRegression(
                loss="huber", regParam=self.penalty, **_columns(task)
            )
        return GeneralizedLinearRegression(
            family="poisson",
            regParam=self.penalty,
            tol=1e-9,
            maxIter=100,
            **_columns(task),
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest learner with feature subsampling at each split. Always uses squared loss.

    Bootstrapping is disabled because one pre-aggregated row may represent a large share of the data.
    """

    trees: int = 10
    depth: int = 5
    min_leaf_share: float = 0.01
    family: ClassVar[str] = "forest"

    @property
    def name(self) -> str:
        """The name shown in reports, identifying the model family and hyperparameters."""
        return f"forest_{self.trees}_trees_depth_{self.depth}"

    def loss_on(self, task: Task) -> str:
        """Return the loss minimized during training."""
        return "gaussian"

    def fit(self, train_df: DataFrame, task: Task) -> TreeModel:
        """Train all trees in parallel, with one pass over the data per tree level."""
        estimator = RandomForestRegressor(
            numTrees=self.trees, bootstrap=False, featureSubsetStrategy="0.7"
        )
        return _fit_trees(self, estimator, train_df, task)


@dataclass(frozen=True)
class GBTLearner:
    """Gradient-boosted tree learner. Uses absolute loss instead of Huber, and squared loss instead of Poisson."""

    trees: int = 8
    depth: int = 3
    step_size: float = 0.25
    min_leaf_share: float = 0.01
    family: ClassVar[str] = "boosted"

    @property
    def name(self) -> str:
        """The name shown in reports, identifying the model family and hyperparameters."""
        return f"boosted_{self.trees}_trees_depth_{self.depth}"

    def loss_on(self, task: Task) -> str:
        """Return the loss minimized during training."""
        return "absolute" if task.loss == "huber" else "gaussian"

    def fit(self, train_df: DataFrame, task: Task) -> TreeModel:
        """Train the trees sequentially. Increasing the number of trees doesn't change the earlier ones."""
        loss = self.loss_on(task).replace("gaussian", "squared")
        return _fit_trees(
            self,
            GBTRegressor(maxIter=self.trees, stepSize=self.step_size, lossType=loss),
            train_df,
            task,
        )


def _columns(task: Task) -> dict[str, str]:
    return {
        "featuresCol": FEATURES,
        "labelCol": task.target,
        "weightCol": task.weight,
        "predictionCol": "_prediction",
    }


def _fit_trees(
    learner: RandomForestLearner | GBTLearner,
    estimator: Estimator,
    train_df: DataFrame,
    task: Task,
) -> TreeModel:
    encoding = Encoding.learn(train_df, task)
    estimator.setParams(
        maxDepth=learner.depth,
        minWeightFractionPerNode=learner.min_leaf_share,
        seed=SEED,
        **_columns(task),
    )
    prepared_df = _repartition_if_oversized(_with_rounded_weights(train_df, task), task)
    return TreeModel(
        task.target,
        learner.family,
        encoding,
        estimator.fit(encoding.with_vector(prepared_df, FEATURES)),
    )


def _repartition_if_oversized(train_df: DataFrame, task: Task) -> DataFrame:
    """Repartition ``train_df`` if any partition has more than ``ROWS_PER_TASK`` rows.

    MLlib caches each partition as objects and scans all of it on every iteration. A row that takes a few
    bytes in Parquet can take up to a kilobyte in memory, so partitions based on file size are too large.
    """
    partition_sizes_df = aggregate_by(
        with_columns(train_df, _task="spark_partition_id()"), ["_task"], size="count(*)"
    )
    total_rows, max_partition_rows = aggregate_by(
        partition_sizes_df, total="sum(size)", largest="coalesce(max(size), 0)"
    ).first()
    if max_partition_rows <= ROWS_PER_TASK:
        return train_df
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(total_rows / (parallelism * ROWS_PER_TASK))
    return train_df.repartition(n_partitions).sortWithinPartitions(
        task.weight, task.target, *task.inputs
    )


def _with_rounded_weights(train_df: DataFrame, task: Task) -> DataFrame:
    """Round summed weights to single precision to remove floating-point noise that varies between runs.

    The noise would otherwise affect tie-breaking between equal tree splits and where a Huber fit converges.
    """
    return with_columns(train_df, **{task.weight: f"double(float({task.weight}))"})
