"""Versioned Parquet tables with atomic commits.

Each write goes to a new version folder under the table's path and is committed by adding a small
``_COMMIT`` file that lists the versions making up the table. Readers use the latest commit, so an
interrupted job leaves the previous snapshot intact, and a rerun replaces it without deleting
files that a reader may still be using. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.operators.joins import filter_by_keys_null_safe
from duecast.storage.files import Location

CommitMetadata = dict[str, Any]

_COMMIT_FILE = "_COMMIT"
_VERSION_NAME = re.compile(r"v(\d+)")

# Compaction rewrites the whole table once its deltas exceed this fraction of the base size.
_REWRITE_FRACTION = 0.1


class Table:
    """A table that supports overwrite and append. Compaction limits it to ``max_folders`` active folders."""

    def __init__(self, location: Location, max_folders: int = 16):
        self.location = location
        self.max_folders = max_folders
        self._last_seen_version: int | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head() is not None

    @property
    def notes(self) -> CommitMetadata:
        """The latest commit's metadata, such as the ID of the last batch applied."""
        commit = self._head()
        return commit["notes"] if commit else {}

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        commit = self._required_head()
        return self._contents(commit["versions"], StructType.fromJson(commit["schema"]))

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data.

        ``check`` validates the written data before the commit. If it raises, the table is unchanged.
        """
        version = self._write(rows, partition_by)
        written_df = self._scan([version], rows.schema)
        if check:
            check(written_df)
        self._commit([version], rows.schema, notes)
        return written_df

    def append(self, rows: DataFrame, *, notes: CommitMetadata | None = None) -> None:
        """Append ``rows`` to an unpartitioned table, creating it if it doesn't exist."""
        if self.exists():
            self._add(rows, notes)
        else:
            self.replace(rows, notes=notes)

    def obsolete_folders(self) -> list[str]:
        """Return the paths that the table no longer references, for a retention job to delete."""
        active_versions = self._required_head()["versions"]
        obsolete_versions = (
            version
            for version in self._list_versions()
            if version < active_versions[-1] and version not in active_versions
        )
        return [self._folder(version).path for version in obsolete_versions]

    def _contents(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        return self._scan(versions, schema)

    def _add(self, rows: DataFrame, notes: CommitMetadata | None) -> None:
        """Write a delta. If that exceeds ``max_folders``, compact the deltas into one delta or a new base."""
        commit = self._required_head()
        schema = StructType.fromJson(commit["schema"])
        base_version, *delta_versions = [*commit["versions"], self._write(rows)]
        if len(delta_versions) >= self.max_folders:
            if (
                sum(self._folder(version).size() for version in delta_versions)
                > _REWRITE_FRACTION * self._folder(base_version).size()
            ):
                self.replace(
                    self._contents([base_version, *delta_versions], schema), notes=notes
                )
                return
            delta_versions = [self._write(self._scan(delta_versions, rows.schema))]
        self._commit([base_version, *delta_versions], schema, notes)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        version = self._last_version() + 1
        rows.write.parquet(
            self._folder(version).path, partitionBy=list(partition_by) or None
        )
        return version

    def _commit(
        self, versions: list[int], schema: StructType, notes: CommitMetadata | None
    ) -> None:
        commit = {
            "versions": versions,
            "schema": schema.jsonValue(),
            "notes": notes or {},
        }
        (self._folder(versions[-1]) / _COMMIT_FILE).create_json(commit)

    def _scan(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        paths = (self._folder(version).path for version in versions)
        return (
            self.location.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _head(self) -> dict[str, Any] | None:
        commit_files = (
            self._folder(version) / _COMMIT_FILE
            for version in range(self._last_version(), 0, -1)
        )
        return next(
            (
                commit_file.read_json()
                for commit_file in commit_files
                if commit_file.exists()
            ),
            None,
        )

    def _required_head(self) -> dict[str, Any]:
        commit = self._head()
        if commit is None:
            raise FileNotFoundError(f"no completed table at {self.location.path}")
        return commit

    def _last_version(self) -> int:
        """Return the highest version number, committed or not. Caches it to avoid repeated folder listings."""
        if (
            self._last_seen_version is None
            or not self._folder(self._last_seen_version).exists()
        ):
            self._last_seen_version = max(self._list_versions(), default=0)
        while self._folder(self._last_seen_version + 1).exists():
            self._last_seen_version += 1
        return self._last_seen_version

    def _list_versions(self) -> list[int]:
        matches = map(_VERSION_NAME.fullmatch, self.location.child_names())
        return sorted(int(match[1]) for match in matches if match)

    def _folder(self, version: int) -> Location:
        return self.location / f"v{version:06d}"


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows, which are applied to the base rows at read time.
    """

    def __init__(self, location: Location, key: Sequence[str], max_folders: int = 16):
        super().__init__(location, max_folders)
        self.key = list(key)

    def append(self, rows: DataFrame, *, notes: CommitMetadata | None = None) -> None:
        """Upsert ``rows``, replacing any existing row with the same key."""
        self.merge(rows, notes=notes)

    def merge(
        self,
        rows: DataFrame,
        *,
        replacing: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``rows`` and delete any keys in ``replacing`` that are missing from ``rows``."""
        if not self.exists():
            self.replace(rows, notes=notes)
            return
        change_dfs = [with_columns(rows, _live="true")]
        if replacing is not None:
            change_dfs.append(replacing.selectExpr(*self.key, "false AS _live"))
        self._add(
            with_columns(
                union_by_name(change_dfs, fill=True),
                _merged_after=str(self._last_version()),
            ),
            notes,
        )

    def _contents(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        base_df = self._scan(versions[:1], schema)
        if len(versions) == 1:
            return base_df
        change_schema = (
            StructType(list(schema))
            .add("_merged_after", "integer")
            .add("_live", "boolean")
        )
        changes = self._scan(versions[1:], change_schema)
        latest_change_expr = f"max_by(struct({', '.join(schema.names)}, _live), struct(_merged_after, _live))"
        latest_changes = aggregate_by(
            changes, self.key, newest=latest_change_expr
        ).selectExpr("newest.*")
        return union_by_name(
            [
                filter_by_keys_null_safe(base_df, changes, self.key, "left_anti"),
                latest_changes.filter("_live").drop("_live"),
            ]
        )
