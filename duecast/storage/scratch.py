"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecast.storage.files import Location


@dataclass
class _ScratchEntry:
    """A scratch folder tracked by a scope and, once written, the DataFrame that reads it."""

    folder: Location
    table: DataFrame | None = None


_scope_entries: ContextVar[list[_ScratchEntry] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            _delete_on_exit(Location(spark, tempfile.mkdtemp(prefix="duecast-"))).path
        )
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder that is deleted when the application exits."""
    return _delete_on_exit(get_checkpoint_folder(spark) / f"duecast-{uuid.uuid4().hex}")


def _delete_on_exit(folder: Location) -> Location:
    file_system, path = folder.resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@dataclass(frozen=True)
class ScratchScope:
    """A handle to an active :func:`scratch_scope`."""

    _made_outside: list[_ScratchEntry] | None
    _made: list[_ScratchEntry]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it outlives this scope."""
        return _store(df, self._made_outside)

    def discard(self, df: DataFrame) -> None:
        """Delete the files backing ``df`` early. Does nothing unless it was materialized in this scope."""
        for entry in self._made:
            if entry.table is df:
                _remove(entry.folder)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the tables materialized inside a block or decorated function when it exits.

    Results used after the scope exits must not depend on those tables: keep, publish or collect them first.
    """
    entries: list[_ScratchEntry] = []
    scope = ScratchScope(_scope_entries.get(), entries)
    token = _scope_entries.set(entries)
    try:
        yield scope
    finally:
        _scope_entries.reset(token)
        for entry in entries:
            _remove(entry.folder)


def _remove(folder: Location) -> None:
    file_system, path = folder.resolve()
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Uses a Parquet table rather than ``checkpoint()`` so that downstream reads get column pruning,
    filter pushdown and accurate size statistics.
    """
    return _store(df, _scope_entries.get())


def _store(df: DataFrame, entries: list[_ScratchEntry] | None) -> DataFrame:
    spark = df.sparkSession
    entry = _ScratchEntry(create_scratch_folder(spark))
    if entries is not None:
        entries.append(entry)
    path = (entry.folder / "rows").path
    df.write.parquet(path)
    entry.table = spark.read.schema(df.schema).parquet(path)
    return entry.table
