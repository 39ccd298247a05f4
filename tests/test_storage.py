"""Tests that tables stay readable across failures and reruns, and scratch data uses the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from duecast.errors import DataQualityError
from duecast.operators.rules import require_unique
from duecast.sources.literals import create_small_df
from duecast.storage.scratch import materialize, scratch_scope, get_checkpoint_folder
from duecast.storage.tables import KeyedTable, Table
from tests.support import values


def make_key_value_table(spark, mapping):
    rows = ({"key": key, "value": value} for key, value in mapping.items())
    return create_small_df(spark, rows, "key int, value string")


def test_rerun_replaces_rows_and_retains_previous_version(spark, location):
    table = Table(location)
    first_version_df = table.replace(spark.range(3))
    table.replace(spark.range(10, 12))
    assert values(table.read(), "id") == [10, 11]
    assert values(first_version_df, "id") == [0, 1, 2]
    assert table.obsolete_folders() == [(location / "v000001").path]


def test_failed_write_preserves_existing_rows(spark, location):
    table = Table(location)
    table.replace(spark.range(3), notes={"run": 1})
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id")
        )
    with pytest.raises(DataQualityError):
        table.replace(
            spark.range(4).selectExpr("id % 2 AS id"), check=require_unique("id")
        )
    assert (values(table.read(), "id"), table.notes) == ([0, 1, 2], {"run": 1})
    table.append(spark.range(3, 4))
    assert values(table.read(), "id") == [0, 1, 2, 3]


def test_reading_uncommitted_table_fails(location):
    assert not Table(location).exists()
    with pytest.raises(FileNotFoundError):
        Table(location).read()


def test_empty_partitioned_table_preserves_schema(spark, location):
    Table(location).replace(make_key_value_table(spark, {}), partition_by=["key"])
    assert Table(location).read().dtypes == [("key", "int"), ("value", "string")]


@pytest.mark.parametrize("base_rows", [1, 50_000])
def test_appended_folders_are_compacted_without_losing_rows(spark, location, base_rows):
    table = Table(location, max_folders=3)
    table.replace(spark.range(-base_rows, 0, numPartitions=1))
    for i in range(5):
        table.append(spark.range(i, i + 1, numPartitions=1))
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) <= 3
    assert ("v000001" in folders) == (base_rows > 1)
    assert values(table.read(), "id") == list(range(-base_rows, 5))


@pytest.mark.parametrize(("max_folders", "other_rows"), [(16, 0), (2, 0), (2, 50_000)])
def test_merge_inserts_updates_and_deletes_rows(
    spark, location, max_folders, other_rows
):
    table = KeyedTable(location, ["key"], max_folders)
    expected = {}
    batches = [
        (
            {1: "a", 2: "b", 3: "c", None: "d", **dict.fromkeys(range(-other_rows, 0))},
            [],
        ),
        ({2: None, 4: "e"}, [1, 2, 9]),
        ({None: "f", 1: "back"}, []),
        ({}, [4]),
        ({3: "g"}, [None, 3]),
    ]
    for upserts, replaced_keys in batches:
        table.merge(
            make_key_value_table(spark, upserts),
            replacing=make_key_value_table(spark, dict.fromkeys(replaced_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        } | upserts
        assert values(table.read(), "key", "value") == values(
            make_key_value_table(spark, expected), "key", "value"
        )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.exists()
    assert outer_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_scope_discards_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope() as scope:
        discarded_df = materialize(spark.range(2))
        retained_df = materialize(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in discarded_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        scope.discard(discarded_df)
        scope.discard(outer_df)
        assert not any(file.exists() for file in files)
        assert (values(outer_df, "id"), values(retained_df, "id")) == ([0], [0, 1, 2])
