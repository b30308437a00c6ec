"""Tests for ingesting landing files and database tables. All files, including malformed ones, are synthetic."""

import gzip
import json
import os
import uuid
from dataclasses import replace

import pytest

from tests.support import (
    SimulatedFailure,
    write_landing_file,
    collect_sorted_rows,
    stop_before_writing,
    parse_utc,
)
from tillhouse import Run, Store
from tillhouse.functions.names import source_column_sql
from tillhouse.plans import bronze, cleaning, control, marks
from tillhouse.plans.bronze import Landing
from tillhouse.plans.control import Configuration, Source
from tillhouse.plans.feeds import Feed
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import describe_csv_folder
from tillhouse.sources.database import Database, read_database_table
from tillhouse.sources.literals import create_literal_df

DIALECTS = pytest.mark.parametrize("dialect", ["csv", "csv_lines"])


def ingest(store, landing, file_format, run_id="run", **kwargs):
    """Ingest the `in` folder with a fresh Store to simulate a newly started job."""
    source = Source("feed", "in", file_format, "feed")
    return bronze.ingest(
        Store(store.spark, store.root), source, landing, Run(run_id), **kwargs
    )


def collect_source_columns(df, *names):
    return collect_sorted_rows(
        df.selectExpr(*(source_column_sql(name, df.columns) for name in names))
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_raw_text(store, landing, line_end):
    texts = [
        " 007 ",
        'say "hi", twice',
        "two\nlines",
        "back\\",
        '\\"',
        "Zoë 🛒",
        "#hash",
        "NULL",
        '"',
        "x" * 50_000,
    ]
    lines = [
        "n,text",
        *(
            f'{n},"{text.replace(chr(34), 2 * chr(34))}"'
            for n, text in enumerate(texts)
        ),
        'a,""',
        "b,",
    ]
    write_landing_file(landing, "in/1.csv", line_end.join(lines))
    bronze_df = ingest(store, landing, "csv")
    assert [text for _, text in collect_sorted_rows(bronze_df, "n", "text")] == [
        *texts,
        None,
        None,
    ]
    assert bronze_df.filter(
        "_run_id != 'run' OR _ingested_at IS NULL OR _rescued_data IS NOT NULL"
    ).isEmpty()


@DIALECTS
def test_columns_match_by_name_and_new_columns_evolve_schema(store, landing, dialect):
    write_landing_file(landing, "in/1.csv", "a,b\n1,2\n")
    write_landing_file(landing, "in/2 [copy] 100%.csv", "\ufeffb,a\r\n4,3\r\n\r\n")
    assert collect_source_columns(ingest(store, landing, dialect), "a", "b") == [
        ("1", "2"),
        ("3", "4"),
    ]
    write_landing_file(landing, "in/day=2/3.csv.gz", gzip.compress(b'\n"c.d",a\n6,5'))
    evolved_df = ingest(store, landing, dialect)
    assert collect_source_columns(evolved_df, "a", "b", "c.d") == [
        ("1", "2", None),
        ("3", "4", None),
        ("5", None, "6"),
    ]


@DIALECTS
def test_column_names_match_exactly_and_resolve_to_first_occurrence(
    store, landing, dialect
):
    write_landing_file(landing, "in/1.csv", "ID,_run_id,\n1,mine,x\n")
    ingest(store, landing, dialect)
    write_landing_file(landing, "in/2.csv", "id,ID,id\n2,3,4\n")
    bronze_df = ingest(store, landing, dialect)
    assert collect_source_columns(bronze_df, "ID", "id", "id#2") == [
        ("1", None, None),
        ("3", "2", "4"),
    ]
    assert collect_source_columns(bronze_df, "_run_id", "") == [
        (None, None),
        ("mine", "x"),
    ]
    assert collect_sorted_rows(bronze_df, "_run_id") == [("run",), ("run",)]


@DIALECTS
def test_rows_with_wrong_field_count_are_kept_and_rescued(store, landing, dialect):
    write_landing_file(
        landing, "in/1.csv", 'a,b\r\n1,"x,y"\r\n2\r\n3,x,\r\n4,\r\na,b\r\n'
    )
    assert collect_sorted_rows(
        ingest(store, landing, dialect), "a", "b", "_rescued_data", "_rescue_reason"
    ) == [
        ("1", "x,y", None, None),
        ("2", None, "2", "too_few_fields"),
        ("3", "x", "3,x,", "too_many_fields"),
        ("4", None, None, None),
        ("a", "b", None, None),
    ]


@DIALECTS
def test_unclosed_quote_affects_only_its_own_line(store, landing, dialect):
    write_landing_file(landing, "in/1.csv", 'a,b\n1,"open\n2,cr\rinside\n')
    bronze_df = ingest(store, landing, dialect)
    assert collect_sorted_rows(bronze_df, "a", "b")[1:] == [("2", "cr\rinside")]
    assert collect_sorted_rows(bronze_df, "_rescued_data", "_rescue_reason") == [
        (None, None),
        ('1,"open', "unclosed_quote"),
    ]


@DIALECTS
def test_handles_mixed_line_endings_and_reserves_no_characters(store, landing, dialect):
    write_landing_file(landing, "in/1.csv", "a,b\r\n1,x\ufdd0y\n2\ufdd0,z\r\n")
    write_landing_file(landing, "in/2 é.csv", "a,b\n3,x\r\n\x004,\ufdd1\n")
    expected = [("\x004", "\ufdd1"), ("1", "x\ufdd0y"), ("2\ufdd0", "z"), ("3", "x")]
    assert collect_sorted_rows(
        ingest(store, landing, dialect), "a", "b", "_rescued_data"
    ) == [(*row, None) for row in expected]


@pytest.mark.parametrize("files_per_batch", [1, 3, 2000])
def test_deduplication_is_independent_of_batch_size(store, landing, files_per_batch):
    for i, mtime_offset in enumerate((3, 0, 2, 1)):
        os.utime(
            write_landing_file(landing, f"in/{i}.csv", f"id,n\n7,{i}"),
            (10**9 + mtime_offset, 10**9 + mtime_offset),
        )
    bronze_df = ingest(store, replace(landing, files_per_batch=files_per_batch), "csv")
    assert collect_sorted_rows(
        cleaning.valid(bronze_df, Feed("feed", keys=("id",))), "n"
    ) == [("0",)]


@pytest.mark.parametrize("files_per_batch", [1, 2000])
def test_malformed_file_is_rescued_without_blocking_others(
    store, landing, monkeypatch, files_per_batch
):
    monkeypatch.setattr(csv_files, "_HEADER_CHARACTERS", 20)
    for name, content in {
        "good.csv": "a\n1",
        "manifest.json": '{"files": 2}',
        "endless.csv": "x" * 30,
    }.items():
        write_landing_file(landing, f"in/{name}", content)
    bronze_df = ingest(store, replace(landing, files_per_batch=files_per_batch), "csv")
    assert collect_sorted_rows(bronze_df, "a", "_rescued_data") == [
        (None, "x" * 30),
        (None, '{"files": 2}'),
        ("1", None),
    ]


def test_schema_evolution_handles_very_wide_headers(store, landing):
    write_landing_file(
        landing,
        "in/1.csv",
        ",".join(f"c{n}" for n in range(1100)) + "\n" + ",".join(map(str, range(1100))),
    )
    assert collect_sorted_rows(ingest(store, landing, "csv"), "c0", "c1099") == [
        ("0", "1099")
    ]


@pytest.mark.parametrize("file_format", ["csv", "csv_lines", "json"])
def test_files_without_records_produce_empty_table(store, landing, file_format):
    write_landing_file(landing, "in/1", "")
    assert ingest(store, landing, file_format).isEmpty()
    write_landing_file(landing, "in/2", "\r\n\n")
    assert ingest(store, landing, file_format).isEmpty()


def test_files_are_ingested_exactly_once_across_failures(store, landing):
    def fail_after_write(batch_df):
        raise SimulatedFailure

    landing = replace(landing, files_per_batch=1)
    for i in (1, 2):
        write_landing_file(landing, f"in/{i}.csv", "n\n7\n7\n")
    with pytest.raises(SimulatedFailure), stop_before_writing(
        store.table("bronze", "feed")
    ):
        bronze.ingest(store, Source("feed", "in", "csv", "feed"), landing, Run("0"))
    with pytest.raises(SimulatedFailure):
        ingest(store, landing, "csv", "1", on_batch=fail_after_write)
    ingest(store, landing, "csv", "2")
    ingest(store, landing, "csv", "3")
    old_mtime = 1_000_000_000
    os.utime(
        write_landing_file(landing, "in/backlog.csv", "n\n8\n"), (old_mtime, old_mtime)
    )
    bronze_df = ingest(store, landing, "csv", "4")
    assert collect_sorted_rows(bronze_df, "n", "_run_id") == [
        ("7", "1"),
        ("7", "1"),
        ("7", "2"),
        ("7", "2"),
        ("8", "4"),
    ]


def test_infers_columns_of_unregistered_json_feed(store, landing):
    write_landing_file(landing, "in/1.json", '{"a": 1.50}\n{broken\n')
    ingest(store, landing, "json")
    write_landing_file(landing, "in/2.json", '{"b": {"c": [1]}, "a": "x"}')
    assert collect_sorted_rows(
        ingest(store, landing, "json"), "a", "b", "_rescued_data"
    ) == [
        (None, None, "{broken"),
        ("1.50", None, None),
        ("x", '{"c":[1]}', None),
    ]


def test_every_json_key_gets_a_column(store, landing):
    write_landing_file(
        landing, "in/1.json", json.dumps({f"k{n}": n for n in range(1100)})
    )
    assert collect_sorted_rows(
        ingest(store, landing, "json"), "k0", "k999", "k1099"
    ) == [("0", "999", "1099")]


@pytest.mark.parametrize("in_one_batch", [False, True])
def test_parquet_preserves_types_and_rescues_type_mismatches(
    spark, store, landing, in_one_batch
):
    projections = (
        "1 id, named_struct('a', 2) s, 3 n",
        "2 id, named_struct('b', 'x', 'a', 4) s, 'many' n",
    )
    for projection in projections:
        spark.sql(f"SELECT {projection}").write.mode("append").parquet(
            f"{landing.root}/in"
        )
        if projection == projections[-1] or not in_one_batch:
            bronze_df = ingest(store, landing, "parquet")
    first, second = collect_sorted_rows(
        bronze_df, "id", "s.a", "s.b", "n", "_rescued_data"
    )
    assert first == (1, 2, None, 3, None)
    assert second[:4] == (2, 4, "x", None) and json.loads(second[4]) == {"n": "many"}


def test_partitioned_jdbc_read_loads_full_table(spark, store, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=3
    )
    rows = [
        (None, None),
        (-5, ""),
        (1, " two\nlines "),
        (1, " two\nlines "),
        (900, "é" * 40_000),
    ]
    create_literal_df(spark, rows, "seq bigint, name string").write.jdbc(
        database.url, "items"
    )
    assert read_database_table(spark, database, "items").rdd.getNumPartitions() == 3

    source = Source("items", "erp/items", "jdbc", "items")
    landing = Landing(databases={"erp": database})
    bronze.ingest(store, source, landing, Run())
    assert (
        collect_sorted_rows(
            bronze.ingest(Store(spark, store.root), source, landing, Run()),
            "seq",
            "name",
        )
        == rows
    )


def test_jdbc_fetches_only_rows_above_watermark_even_after_failure(
    spark, store, tmp_path
):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    source = Source("items", "erp/items?mark=at&split=at", "jdbc", "items")
    landing = Landing(databases={"erp": database})

    def insert_rows(*days: int) -> None:
        rows = [(day, parse_utc(f"2025-01-0{day} 00:00:00.000001")) for day in days]
        create_literal_df(spark, rows, "day int, at timestamp").write.jdbc(
            database.url, "items", "append"
        )

    insert_rows(1, 2)
    with pytest.raises(SimulatedFailure), stop_before_writing(
        control.table(store, "source_marks")
    ):
        bronze.ingest(store, source, landing, Run("stopped"))
    for run_id in ("restarted", "idle"):
        bronze.ingest(store, source, landing, Run(run_id))
    insert_rows(3, 3)
    bronze_df = bronze.ingest(store, source, landing, Run("next"))
    assert collect_sorted_rows(bronze_df, "day", "_run_id") == [
        (1, "stopped"),
        (2, "stopped"),
        (3, "next"),
        (3, "next"),
    ]


def test_failed_source_is_logged_without_blocking_others(store, landing):
    write_landing_file(landing, "in/1.csv", "n\n1\n2\n")
    entries = [
        ("good", "in", "csv", "shared", "full", "Y"),
        ("good", "in", "csv", "shared", "incremental", "Y"),
        ("twin", "in", "csv", "shared", "full", "Y"),
        ("absent", "o'clock\n", "csv", "absent", "full", "Y"),
        ("misread", "in", "json", "misread", "full", "Y"),
        ("unknown", "in", "xlsx", "unknown", "full", "Y"),
        ("escaping", "../in", "csv", "escaping", "full", "Y"),
        (None, "in", "csv", "nameless", "full", "Y"),
        ("idle", "in", "csv", "idle", "full", "y"),
    ]
    control.set_up(store, Configuration.from_entries(source_config=entries))
    for run_id in ("1", "2"):
        loads = bronze.ingest_active_sources(store, landing, Run(run_id))

    log_df = control.table(store, "load_log").read()
    succeeded = collect_sorted_rows(
        log_df.filter("status = 'SUCCESS'"),
        "run_id",
        "source_name",
        "records_processed",
        "error_message",
    )
    assert succeeded == [
        ("1", "good", 2, None),
        ("1", "twin", 2, None),
        ("2", "good", 0, None),
        ("2", "twin", 0, None),
    ]
    failed = collect_sorted_rows(
        log_df.filter("status = 'FAILED' AND run_id = '1'"),
        "source_name",
        "error_message",
    )
    assert [name for name, _ in failed] == [
        None,
        "absent",
        "escaping",
        "misread",
        "unknown",
    ]
    assert all(message and not set(message) & set("'\r\n") for _, message in failed)
    assert control.table(store, "error_log").read().count() == 2 * len(failed)
    assert (
        store.names("bronze") == ["shared"]
        and store.read("bronze", "shared").count() == 4
    )

    watermarks_df = marks.current_watermarks(
        control.table(store, "source_marks").read()
    ).dropna(subset="last_processed_timestamp")
    assert collect_sorted_rows(watermarks_df) == [
        (load.source.name, load.ended_at, None) for load in loads if not load.error
    ]


def test_describe_csv_folder_returns_per_file_stats(spark, landing):
    contents = ["", "\ufeff\n", "a,b", "\ufeff\r\nb,c,c,\r\n1\r\n\r\n1,2,3,4,5\r\n"]
    for i, content in enumerate(contents):
        write_landing_file(landing, f"in/{i} é.csv", content)
    file_stats = collect_sorted_rows(
        describe_csv_folder(spark, f"{landing.root}/in", ["a", "b"])
    )
    assert [row[1:] for row in file_stats] == [
        (0, 0, 2, 0),
        (0, 0, 2, 0),
        (2, 0, 0, 0),
        (4, 2, 1, 3),
    ]
