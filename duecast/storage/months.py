"""A month-partitioned table that supports overwriting and reading individual partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duecast.functions.expressions import literal, union_by_name
from duecast.storage.files import Location
from duecast.storage.tables import Table


class MonthlyTable(Table):
    """A Parquet table partitioned by month. Each commit maps every month to the version that contains it."""

    def __init__(self, location: Location, month_column: str):
        super().__init__(location)
        self.month_column = month_column

    def replace_months(
        self, df: DataFrame, start_month: date = date.min, end_month: date = date.max
    ) -> None:
        """Overwrite the partitions from ``start_month`` to ``end_month`` (inclusive) with ``df``, keeping the rest."""
        month_versions = {
            month: v
            for month, v in self.notes.get("months", {}).items()
            if not f"{start_month}" <= month <= f"{end_month}"
        }
        version = self._write(
            df.hint("rebalance", self.month_column), [self.month_column]
        )
        partitions = (
            name.partition("=") for name in self._folder(version).child_names()
        )
        month_versions |= {
            month: version
            for column, _, month in partitions
            if column == self.month_column
        }
        self._commit(
            sorted({*month_versions.values(), version}),
            df.schema,
            {"months": month_versions, "by": self.month_column},
        )

    def _contents(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        month_versions = self.notes["months"]

        def read_active_partitions(version: int) -> DataFrame:
            month_literals = ", ".join(
                [
                    "NULL",
                    *(
                        f"DATE {literal(month)}"
                        for month, v in month_versions.items()
                        if v == version
                    ),
                ]
            )
            return self._scan([version], schema).filter(
                f"{self.month_column} IN ({month_literals})"
            )

        return union_by_name(map(read_active_partitions, versions))
