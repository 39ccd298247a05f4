"""Weighted least squares and ridge regression from sufficient statistics.

One Spark aggregation reduces any number of rows to a few dozen cross-product sums per group. The
sums are additive across groups, so a single pass is enough to fit every cross-validation fold and
every penalty on a ridge path, and to compute their squared errors.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row

from duecast.functions.expressions import literal, aggregate_by
from duecast.models.encoding import Encoding
from duecast.models.fitted import LinearModel
from duecast.models.task import Task

# Eigenvalues of the standardised system below this threshold are treated as exact collinearity.
_RANK_TOLERANCE = 1e-11

# A variance below this fraction of the squared mean is unreliable due to catastrophic cancellation.
_CANCELLATION = 1e-5


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a linear model.

    Attributes:
        task: The regression task that the statistics were computed for.
        products: The weighted Gram matrix for each category (keyed by None if there is no category).
            Its terms are the constant 1, the predictors and the target, in that order.
        pivots: The offsets subtracted from each predictor and from the target before aggregation.
        low: The minimum of each predictor and of the target.
        high: The maximum of each predictor and of the target.
        row_count: The number of rows aggregated.
    """

    task: Task
    products: dict[str | None, np.ndarray]
    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    row_count: int

    @classmethod
    def by_group(
        cls, df: DataFrame, task: Task, group_expr: str
    ) -> dict[Any, "Moments"]:
        """Compute moments for each value of ``group_expr``, a low-cardinality expression such as the split.

        If a column's mean is large relative to its standard deviation, a second pass centres the
        columns on their means for numerical stability.
        """
        moments_by_group = cls._around(
            np.zeros(len(task.predictors) + 1), df, task, group_expr
        )
        if not moments_by_group:
            return moments_by_group
        pooled = cls.pooled(moments_by_group.values())
        gram = sum(pooled.products.values())
        means = gram[0, 1:] / gram[0, 0]
        mean_squares = np.diag(gram)[1:] / gram[0, 0]
        lost_precision = (pooled.high > pooled.low) & (
            mean_squares - means**2 < _CANCELLATION * means**2
        )
        return (
            cls._around(means, df, task, group_expr)
            if lost_precision.any()
            else moments_by_group
        )

    @classmethod
    def _around(
        cls, offsets: np.ndarray, df: DataFrame, task: Task, group_expr: str
    ) -> dict[Any, "Moments"]:
        columns = [*task.predictors, task.target]
        terms = [
            "1D",
            *(
                f"({name} - {literal(offset)})" if offset else name
                for name, offset in zip(columns, offsets)
            ),
        ]
        upper_indices = np.triu_indices(len(terms))
        sums_df = aggregate_by(
            df,
            [f"{group_expr} AS part", f"{task.category or 'string(NULL)'} AS category"],
            products=_sql_array(
                f"sum({task.weight} * {terms[i]} * {terms[j]})"
                for i, j in zip(*upper_indices)
            ),
            low=_sql_array(f"min(double({name}))" for name in columns),
            high=_sql_array(f"max(double({name}))" for name in columns),
            row_count="count(*)",
        )
        moments_by_group = defaultdict(list)
        for row in _collect_if_few_categories(sums_df, task):
            products = np.zeros((len(terms), len(terms)))
            products[upper_indices] = products.T[upper_indices] = row["products"]
            bounds = np.array(row["low"]), np.array(row["high"])
            moments_by_group[row["part"]].append(
                cls(
                    task,
                    {row["category"]: products},
                    offsets,
                    *bounds,
                    row["row_count"],
                )
            )
        return {
            group: cls.pooled(moments) for group, moments in moments_by_group.items()
        }

    @classmethod
    def of(cls, df: DataFrame, task: Task) -> "Moments | None":
        """Compute moments over all rows of ``df``, or return None if it is empty."""
        return cls.by_group(df, task, "true").get(True)

    @classmethod
    def pooled(cls, parts: Iterable["Moments"]) -> "Moments":
        """Merge partial aggregates into the moments of their combined rows."""
        parts = list(parts)
        products: dict[str | None, np.ndarray] = {}
        for part in parts:
            for category, sums in part.products.items():
                products[category] = products.get(category, 0) + sums
        low = np.min([part.low for part in parts], axis=0)
        high = np.max([part.high for part in parts], axis=0)
        return cls(
            parts[0].task,
            products,
            parts[0].pivots,
            low,
            high,
            sum(part.row_count for part in parts),
        )

    def fit(self, penalty: float = 0.0) -> LinearModel:
        """Minimise the mean squared error plus ``penalty`` times the squared standardised coefficients.

        The intercept is not penalised, constant features get a zero coefficient, and collinear features
        share their effect. One-hot indicators are mutually exclusive, so they are eliminated first and
        the size of the solved system depends only on the numeric predictors, not on the category count.
        """
        means, std_devs, scaled_products = self._standardised()
        categories = sorted(
            category for category in scaled_products if category is not None
        )
        varying_categories = categories if len(scaled_products) > 1 else []
        totals = np.array(
            [scaled_products[category][0] for category in varying_categories]
        ).reshape(len(varying_categories), len(means) + 2)
        indicator_variances = totals[:, 0] * np.maximum(1 - totals[:, 0], 0)
        regularised_means = (
            totals / (totals[:, 0] + penalty * indicator_variances)[:, None]
        )
        reduced_system = sum(scaled_products.values()) - totals.T @ regularised_means
        solution = _solve_min_norm(
            reduced_system[:-1, :-1] + np.diag([0.0] + [penalty] * len(means)),
            reduced_system[:-1, -1],
        )
        category_effects = (
            regularised_means[:, -1] - regularised_means[:, :-1] @ solution
        )
        slopes = solution[1:] * _safe_reciprocal(std_devs)
        zero_padding = [0.0] * (len(categories) - len(varying_categories))
        return LinearModel(
            self.task.target,
            Encoding(
                tuple(self.task.predictors), self.task.category, tuple(categories)
            ),
            intercept=float(
                solution[0] + self.pivots[-1] - slopes @ (means + self.pivots[:-1])
            ),
            coefficients=(*slopes.tolist(), *category_effects.tolist(), *zero_padding),
            spreads=(
                *std_devs.tolist(),
                *np.sqrt(indicator_variances).tolist(),
                *zero_padding,
            ),
        )

    def mean_target(self) -> float:
        """Return the weighted mean of the target."""
        gram = sum(self.products.values())
        return float(gram[0, -1] / gram[0, 0] + self.pivots[-1])

    def mean_squared_error(self, model: LinearModel) -> float:
        """Return the weighted mean squared error on the aggregated rows for a model from :meth:`fit`."""
        num_predictors = len(self.task.predictors)
        category_effects = dict(
            zip(model.encoding.categories, model.coefficients[num_predictors:])
        )
        slopes = np.array([*model.coefficients[:num_predictors], -1.0])
        squared_error = total_weight = 0.0
        for category, products in self.products.items():
            residual_coefs = np.array(
                [
                    model.intercept
                    + slopes @ self.pivots
                    + category_effects.get(category, 0.0),
                    *slopes,
                ]
            )
            squared_error += residual_coefs @ products @ residual_coefs
            total_weight += products[0, 0]
        return max(float(squared_error / total_weight), 0.0)

    def independent_predictors(self) -> tuple[str, ...]:
        """Return the predictors that are neither constant nor a linear combination of earlier ones."""
        correlations = sum(self._standardised()[2].values())[1:-1, 1:-1]
        selected_indices: list[int] = []
        for index in range(len(correlations)):
            candidate_indices = [*selected_indices, index]
            if (
                np.linalg.eigvalsh(
                    correlations[np.ix_(candidate_indices, candidate_indices)]
                )[0]
                > _RANK_TOLERANCE
            ):
                selected_indices = candidate_indices
        return tuple(self.task.predictors[index] for index in selected_indices)

    def _standardised(
        self,
    ) -> tuple[np.ndarray, np.ndarray, dict[str | None, np.ndarray]]:
        """Return predictor means, standard deviations, and standardised products with weights summing to 1."""
        gram = sum(self.products.values())
        total_weight = gram[0, 0]
        means = gram[0, 1:-1] / total_weight
        variances = np.maximum(np.diag(gram)[1:-1] / total_weight - means**2, 0)
        std_devs = np.where((self.high > self.low)[:-1], np.sqrt(variances), 0)
        transform = np.diag([1.0, *_safe_reciprocal(std_devs), 1.0])
        transform[1:-1, 0] = -means * _safe_reciprocal(std_devs)
        return (
            means,
            std_devs,
            {
                key: transform @ sums @ transform.T / total_weight
                for key, sums in self.products.items()
            },
        )


def _collect_if_few_categories(sums_df: DataFrame, task: Task) -> list[Row]:
    if task.category is None:
        return sums_df.collect()
    category_rows = aggregate_by(
        sums_df, ["category"], parts="collect_list(struct(*))"
    ).take(task.max_categories + 2)
    task.require_few_categories(
        sum(row["category"] is not None for row in category_rows)
    )
    return [part for row in category_rows for part in row["parts"]]


def _sql_array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def _safe_reciprocal(values: np.ndarray, threshold: float = 0.0) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values > threshold)


def _solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a symmetric, possibly singular, linear system."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors @ (
        _safe_reciprocal(eigenvalues, _RANK_TOLERANCE) * (eigenvectors.T @ rhs)
    )
