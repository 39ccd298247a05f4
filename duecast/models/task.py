"""Regression task definitions: features, target, loss and weights."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from duecast.errors import DataQualityError
from duecast.functions.expressions import aggregate_by
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.scratch import materialize

RATE_TARGET = "collected_per_month"
MONTH_TARGET = "month_collected"
LOSSES = ("gaussian", "huber", "poisson")

# Features available for an open invoice, and therefore valid as predictors, at daily and monthly grain.
_BASE_FEATURES = (
    "months_allowed",
    "months_open",
    "month_due",
    "due_per_month",
    "currency",
)
_AMOUNT_FEATURES = ("amount_inv", "converted_amount_inv", "inv_pct_of_company_total")
DAILY_FEATURES = (*_BASE_FEATURES, *_AMOUNT_FEATURES, "remaining_inv_pct")
MONTHLY_FEATURES = (*_BASE_FEATURES, *_AMOUNT_FEATURES, "prior_remaining_inv_pct")


@dataclass(frozen=True)
class Task:
    """The specification of a weighted regression.

    Attributes:
        predictors: Numeric feature columns.
        target: The label column, either the collection rate or the collection month.
        loss: ``gaussian`` for squared error, ``huber`` or ``poisson``.
        category: An optional categorical column to one-hot encode.
        weight: The sample weight column.
        max_categories: The maximum cardinality of ``category``.
    """

    predictors: tuple[str, ...] = (
        "months_allowed",
        "months_open",
        "remaining_inv_pct",
        "due_per_month",
    )
    target: str = RATE_TARGET
    loss: str = "gaussian"
    category: str | None = None
    weight: str = "inv_company_weight"
    max_categories: int = DEFAULT_SETTINGS.max_categories

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"loss must be one of {', '.join(LOSSES)}, not {self.loss!r}"
            )

    @classmethod
    def of(
        cls,
        predictors: Sequence[str],
        target: str,
        loss: str,
        allowed_features: Sequence[str] = DAILY_FEATURES,
    ) -> "Task":
        """Create a task from a subset of ``allowed_features``, of which only ``currency`` is categorical.

        Other columns are rejected because a model that uses a label as input cannot score open invoices.
        """
        if invalid_predictors := [
            name for name in predictors if name not in allowed_features
        ]:
            raise ValueError(
                f"predictors must be among {', '.join(allowed_features)}, unlike {', '.join(invalid_predictors)}"
            )
        if target not in (RATE_TARGET, MONTH_TARGET):
            raise ValueError(
                f"target must be {RATE_TARGET} or {MONTH_TARGET}, not {target!r}"
            )
        numeric_predictors = tuple(name for name in predictors if name != "currency")
        return cls(
            numeric_predictors,
            target,
            loss,
            category="currency" if "currency" in predictors else None,
        )

    def under(self, settings: Settings) -> "Task":
        """Return a copy of this task with ``max_categories`` taken from ``settings``."""
        return replace(self, max_categories=settings.max_categories)

    def require_few_categories(self, num_categories: int) -> None:
        """Raise ``DataQualityError`` if ``num_categories`` exceeds ``max_categories``."""
        if num_categories > self.max_categories:
            raise DataQualityError(
                f"{self.category} has more values than max_categories = {self.max_categories}"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        """All feature columns, including the categorical column if there is one."""
        return (
            (*self.predictors, self.category)
            if self.category
            else tuple(self.predictors)
        )

    def condense(self, df: DataFrame, keys: Sequence[str] = ("split",)) -> DataFrame:
        """Pre-aggregate rows by ``keys``, inputs and target, summing weights and adding ``row_count``.

        This preserves weighted fits and metrics. Month numbers and levels have low cardinality, so
        iterative learners scan a table whose size is nearly independent of the input size.
        """
        group_cols = [*keys, *self.inputs, self.target]
        aggregated_df = aggregate_by(
            df, group_cols, **{self.weight: f"sum({self.weight})"}, row_count="count(*)"
        )
        return materialize(aggregated_df.sortWithinPartitions(*group_cols))


RATE_TASK = Task()
BASELINE_TASK = Task(predictors=("due_per_month",), loss="huber")
MONTH_TASK = Task(
    ("months_allowed", "months_open", "remaining_inv_pct", "month_due"),
    MONTH_TARGET,
    "poisson",
)

_AMOUNT_AND_TIMING_FEATURES = (
    "months_allowed",
    "amount_inv",
    "inv_pct_of_company_total",
    "months_open",
    "due_per_month",
)
WIDE_TASK = Task(
    (*_AMOUNT_AND_TIMING_FEATURES, "remaining_inv_pct"), category="currency"
)
WIDE_MONTHLY_TASK = Task(
    (*_AMOUNT_AND_TIMING_FEATURES, "prior_remaining_inv_pct"), category="currency"
)
