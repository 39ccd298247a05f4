"""Publish and read the named tables in a job's output folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.session import run_concurrently
from duecast.storage.files import Location
from duecast.storage.months import MonthlyTable
from duecast.storage.scratch import create_scratch_folder
from duecast.storage.tables import Table

Builder = Callable[[], DataFrame]


class Output:
    """A job's output folder. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.location = (
            Location(spark, output_dir) if output_dir else create_scratch_folder(spark)
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.location / name)

    def publish(
        self,
        checks: dict[str, Callable[[DataFrame], object]] | None = None,
        /,
        **builders: Builder,
    ) -> dict[str, DataFrame]:
        """Build and overwrite the named tables concurrently, and return DataFrames over the written data.

        A table with an entry in ``checks`` is committed only if its written rows pass that check.
        """

        def publish_table(name: str) -> DataFrame:
            return self.table(name).replace(
                builders[name](), check=(checks or {}).get(name)
            )

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.location.spark,
                    (partial(publish_table, name) for name in builders),
                ),
            )
        )


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a job's output table."""
    table = Output(spark, output_dir).table(name)
    return (
        MonthlyTable(table.location, table.notes["by"])
        if "months" in table.notes
        else table
    ).read()
