"""Numeric feature encoding shared by training and scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns
from duecast.models.task import Task
from duecast.sources.literals import create_small_df
from duecast.storage.tables import Table


@dataclass(frozen=True)
class Encoding:
    """Feature layout: numeric columns followed by a one-hot encoding of the categories seen in training."""

    numeric: tuple[str, ...]
    category: str | None = None
    categories: tuple[str, ...] = ()

    @classmethod
    def learn(cls, train_df: DataFrame, task: Task) -> "Encoding":
        """Fit the encoding on ``train_df``, sorting categories in code-point order."""
        if task.category is None:
            return cls(tuple(task.predictors))
        category_rows = (
            train_df.selectExpr(task.category)
            .dropna()
            .distinct()
            .take(task.max_categories + 1)
        )
        task.require_few_categories(len(category_rows))
        return cls(
            tuple(task.predictors),
            task.category,
            tuple(sorted(row[0] for row in category_rows)),
        )

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Encoding":
        """Deserialize an encoding from the output of :meth:`to_json`."""
        return cls(tuple(data["numeric"]), data["category"], tuple(data["categories"]))

    def to_json(self) -> dict[str, Any]:
        """Return the encoding as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def load(cls, table: Table) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        return cls.from_json(table.notes)

    def save(self, table: Table) -> None:
        """Save the encoding as a table of feature positions and names."""
        features = (
            {"position": position, "feature": name}
            for position, name in enumerate(self.names)
        )
        table.replace(
            create_small_df(
                table.location.spark, features, "position int, feature string"
            ),
            notes=self.to_json(),
        )

    @property
    def inputs(self) -> set[str]:
        """The input column names."""
        return {*self.numeric, self.category} - {None}

    @property
    def names(self) -> list[str]:
        """The feature names, in feature array order."""
        return [
            *self.numeric,
            *(f"{self.category}.{value}" for value in self.categories),
        ]

    def with_array(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the features as an array column. Categories not seen in training are encoded as all zeros."""
        numeric_expr = (
            f"array({', '.join(f'double({column})' for column in self.numeric)})"
        )
        if not self.categories:
            return with_columns(df, **{output_col: numeric_expr})
        positions = range(len(self.categories))
        one_hot_expr = (
            f"transform(sequence(0, {positions[-1]}), at -> double(at <=> _position))"
        )
        indexed_df = self.with_category_value(df, "_position", positions)
        return with_columns(
            indexed_df, **{output_col: f"concat({numeric_expr}, {one_hot_expr})"}
        ).drop("_position")

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the features as a vector column, with size metadata so MLlib doesn't have to infer it."""
        metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        return (
            self.with_array(df, output_col)
            .withColumn(output_col, array_to_vector(F.col(output_col)))
            .withMetadata(output_col, metadata)
        )

    def with_category_value(
        self, df: DataFrame, output_col: str, values: Sequence[float]
    ) -> DataFrame:
        """Add a column mapping each row's category to its entry in ``values``, or null for unseen categories."""
        records = (
            {self.category: key, output_col: float(value)}
            for key, value in zip(self.categories, values, strict=True)
        )
        lookup_df = create_small_df(
            df.sparkSession, records, f"{self.category} string, {output_col} double"
        )
        return df.join(F.broadcast(lookup_df), self.category, "left")
