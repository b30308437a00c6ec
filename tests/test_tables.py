import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import get_executed_plan, collect_sorted_rows
from tillhouse import Store
from tillhouse.operators import joins
from tillhouse.sources.files import FileSystem
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    materialize,
    releasing_intermediates,
    scratch_path,
)


def reopen_table(store: Store, name: str = "t"):
    """Open the table from a new Store, as another process would, with key ranges of a few hundred rows."""
    return Store(store.spark, store.root, range_bytes=5000).table("gold", name)


def test_replace_from_same_table_preserves_reader_snapshot(spark, store):
    table = store.table("gold", "t")
    original_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("string(id + 5) AS text"))
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    assert collect_sorted_rows(reopen_table(store).read()) == [("5",), ("6",)]
    assert table.superseded() == [f"{table.path}/00000001-snapshot"]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("gold", "t")
    table.append(spark.range(1), "first")
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(0, 9, 1, 3).filter("assert_true(id < 8) IS NULL"), "second"
        )
    assert collect_sorted_rows(reopen_table(store).read()) == [(0,)]
    table.append(spark.range(1, 2), "second")
    assert collect_sorted_rows(reopen_table(store).read()) == [(0,), (1,)]


def test_ignores_files_without_success_marker(spark, store):
    table = store.table("gold", "t")
    writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/00000001-snapshot")
    assert store.names("gold") == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_and_supports_schema_evolution(spark, store):
    for batch_id, query in (
        ("1", "SELECT 1 a"),
        ("2", "SELECT 'x' b"),
        ("1", "SELECT 1 a"),
        ("3", "SELECT 3 a"),
    ):
        reopen_table(store).append(spark.sql(query), batch_id)
    assert collect_sorted_rows(reopen_table(store).read(), "a", "b") == [
        (None, "x"),
        (1, None),
        (3, None),
    ]
    assert collect_sorted_rows(reopen_table(store).appended_since(2)) == [(3, None)]
    assert reopen_table(store).appended_since(reopen_table(store).version()).isEmpty()


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.MAX_BROADCAST_BYTES, 0],
    ids=["few changes", "many changes"],
)
def test_merge_upserts_and_deletes_by_key(spark, store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    schema = "key int, value bigint, _deleted boolean"
    expected = {}
    for size in (900, 8, 8, 0, 8, 8, 600, 8, 8):
        keys = rng.sample([None, *range(max(size, 12))], size)
        changes = [(key, rng.getrandbits(60), rng.random() < 0.3) for key in keys]
        reopen_table(store).merge(
            create_literal_df(spark, changes, schema).coalesce(1), ["key"]
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert set(collect_sorted_rows(reopen_table(store).read())) == {
            item for item in expected.items() if item[1] is not None
        }
    assert not re.search("Join|Exchange", get_executed_plan(reopen_table(store).read()))


def test_merge_rewrites_only_affected_ranges_and_can_empty_them(spark, store):
    def make_changes(start: int, end: int, deleted: bool = False):
        return spark.range(start, end, 1, 1).selectExpr(
            "id", "xxhash64(id) AS value", f"{deleted} AS _deleted"
        )

    for batch_df in (make_changes(0, 2000), make_changes(2000, 2001)):
        reopen_table(store).merge(batch_df, ["id"])
    files_before = set(reopen_table(store).read().inputFiles())
    reopen_table(store).merge(
        make_changes(3, 4).union(make_changes(2001, 2002)), ["id"]
    )
    files_after = set(reopen_table(store).read().inputFiles())
    assert (
        len({Path(file).parent for file in files_after - files_before})
        == 2
        < len(files_before & files_after)
    )
    assert (
        reopen_table(store)
        .near(make_changes(0, 1).union(make_changes(1999, 2000)), "id")
        .count()
        < 600
    )
    reopen_table(store).merge(make_changes(0, 1500, deleted=True), ["id"])
    assert collect_sorted_rows(reopen_table(store).read(), "id") == [
        (key,) for key in range(1500, 2002)
    ]


def test_opening_table_avoids_per_folder_existence_checks(spark, store, monkeypatch):
    reopen_table(store).append(spark.range(1))
    for version in range(2, 5001):
        (folder := Path(reopen_table(store).path, f"{version:08d}-append")).mkdir()
    (folder / "_SUCCESS").touch()
    calls, original_exists = [], FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: calls.append(path) or original_exists(fs, path),
    )
    assert reopen_table(store).version() == 5000 and len(calls) <= 2


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [1] {a,b} 100%"))
    store.table("gold", "t").replace(spark.range(1))
    assert collect_sorted_rows(reopen_table(store).read()) == [(0,)]


@pytest.mark.parametrize("name", ["", "..", "../silver/orders", "file:x"])
def test_rejects_path_traversal_in_table_name(store, name):
    with pytest.raises(ValueError):
        store.table("bronze", name)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_releases_only_intermediates_created_in_context(spark):
    def write_intermediate() -> Path:
        return Path(
            materialize(spark.range(0, 1, 1, 1)).inputFiles()[0].removeprefix("file://")
        )

    outer_path = write_intermediate()
    with releasing_intermediates():
        assert (inner_path := write_intermediate()).exists()
    assert outer_path.exists() and not inner_path.exists()


@pytest.mark.parametrize(
    ("master", "offered"),
    [("yarn", "/scratch"), ("local-cluster[2,1,512]", "/scratch"), ("local[2]", "")],
)
def test_missing_checkpoint_dir_raises_instead_of_using_local_dir(
    monkeypatch, master, offered
):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, offered)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))
