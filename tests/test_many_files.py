"""Tests for ingesting folders of many small files. All files, including the edge cases, are synthetic."""

import gzip
from pathlib import Path

from pyspark.sql import DataFrameReader

from tests.support import (
    get_executed_plan,
    write_landing_file,
    collect_sorted_rows,
    settings,
)
from tillhouse import Run
from tillhouse.plans import bronze
from tillhouse.plans.control import Source
from tillhouse.sources import csv_files, files
from tillhouse.sources.csv_files import describe_csv_folder, read_csv, read_csv_lines
from tillhouse.sources.files import FileSystem
from tillhouse.sources.landed import FILE_ORDER

READERS = read_csv_lines, read_csv


def test_small_file_headers_are_not_read_individually(store, landing, monkeypatch):
    for i in range(150):
        write_landing_file(
            landing, f"in/{i} [é] %20.csv", f"a,b\n{i},x" if i % 2 else f"b,a\nx,{i}"
        )
    opened_paths, original_head = [], FileSystem.head
    monkeypatch.setattr(
        FileSystem,
        "head",
        lambda fs, path, limit: opened_paths.append(path)
        or original_head(fs, path, limit),
    )
    bronze_df = bronze.ingest(
        store, Source("feed", "in", "csv", "feed"), landing, Run()
    )
    assert collect_sorted_rows(bronze_df, "a", "b") == sorted(
        (str(i), "x") for i in range(150)
    )
    assert opened_paths == []


def test_bulk_header_read_matches_individual_reads(spark, landing):
    contents = [
        b"",
        b"\r\n\n",
        b"\xef\xbb\xbfa,b\r\n1",
        b"\n \n a\rb\n1",
        b"\xff,c\n",
        b"x" * 30,
        b"d\n" * 200_000,
    ]
    paths = [
        write_landing_file(landing, f"in/{i} %41.csv", content)
        for i, content in enumerate(contents * 15)
    ]
    paths.append(
        write_landing_file(landing, "in/packed.csv.gz", gzip.compress(b"\ne,f\n1,2"))
    )
    uris = [f"file:{path}" for path in paths]
    fs = FileSystem(spark, landing.root)
    assert files.read_file_headers(spark, uris, 20) == [
        fs.head(uri, 20) for uri in uris
    ]


def test_describe_csv_folder_uses_bounded_task_count(spark, landing):
    for i in range(400):
        write_landing_file(landing, f"in/{i:03d}.csv", "a,c" + "\n1" * (i % 3))
    summary_df = describe_csv_folder(spark, f"{landing.root}/in", ["a", "b"])
    assert "Coalesce" in get_executed_plan(summary_df)
    assert [row[1:] for row in collect_sorted_rows(summary_df)] == [
        (2, i % 3, 1, 1) for i in range(400)
    ]


def test_records_are_joined_to_headers_only_when_headers_differ(spark, landing):
    texts = ["a,b\n1,2", "a,b\n3", "b,a\n6,5"]
    paths = [
        f"file:{write_landing_file(landing, f'in/{i}.csv', text)}"
        for i, text in enumerate(texts)
    ]
    same_header_df, mixed_header_df = (
        read_csv_lines(spark, subset).select("a", "b", "_rescue_reason")
        for subset in (paths[:2], paths)
    )
    assert collect_sorted_rows(same_header_df) == [
        ("1", "2", None),
        ("3", None, "too_few_fields"),
    ]
    assert collect_sorted_rows(mixed_header_df) == [
        *collect_sorted_rows(same_header_df),
        ("5", "6", None),
    ]
    assert "Join" not in get_executed_plan(same_header_df)


def test_bulk_read_of_small_files_avoids_csv_scan_and_returns_same_records(
    spark, landing, monkeypatch
):
    contents = [
        b"\r\n\n",
        b"a,b",
        b"\xef\xbb\xbfa,b\r\n1,\r\n\r\n",
        b"\n \nb,a\nb,a\n\t\n2\r3,\xff\xed\xa0\x80\n4,5,6",
    ]
    contents += [b'a,b\n"7,""8",\xef\xbb\xbf\n#9, \n', b'a,c\n1,"x\ny"\n2,z']
    small_paths = [
        f"file:{write_landing_file(landing, f'in/{i} [é] %41.csv', content)}"
        for i, content in enumerate(contents * 20)
    ]
    other_files = {
        "packed.csv.gz": gzip.compress(b"b,a\n1,2"),
        "large.csv": b"a\n" + b"x" * 300_000 + b"\ny",
    }
    paths = small_paths + [
        f"file:{write_landing_file(landing, f'in/{name}', content)}"
        for name, content in other_files.items()
    ]

    def read_in_file_order() -> list:
        return [
            read(spark, paths).sort(*FILE_ORDER).drop(FILE_ORDER[-1]).collect()
            for read in READERS
        ]

    assert "Scan csv" not in get_executed_plan(read_csv_lines(spark, small_paths))
    bulk_results = read_in_file_order()
    monkeypatch.setattr(csv_files, "FEW_FILES", len(paths))
    assert bulk_results == read_in_file_order()
    assert list(map(len, bulk_results)) == [20 * 9 + 3, 20 * 8 + 3]


def test_ingest_reads_small_files_without_relisting(store, landing, monkeypatch):
    for i in range(150):
        write_landing_file(landing, f"in/{i} [é] %20.csv", f"a,b\n{i},x\n{i}")
    write_landing_file(
        landing, "in/packed.csv.gz", gzip.compress(b"b,a\ny,packed,surplus")
    )
    write_landing_file(landing, "in/large.csv", "b,a\n" + "y" * 300_000 + ",large")
    load_calls = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *args, **kwargs: load_calls.append(args)
        or original_load(*args, **kwargs),
    )
    bronze_df = bronze.ingest(
        store, Source("feed", "in", "csv_lines", "feed"), landing, Run()
    )
    small_file_rows = [
        (str(i), reason) for i in range(150) for reason in (None, "too_few_fields")
    ]
    expected = [*small_file_rows, ("packed", "too_many_fields"), ("large", None)]
    assert collect_sorted_rows(bronze_df, "a", "_rescue_reason") == sorted(
        expected, key=lambda row: row[0]
    )
    assert load_calls == []
    assert [
        source.name
        for source in Path(store.checkpoint("bronze/feed")).glob("*/sources/*")
    ] == ["0"]


def test_small_files_of_uneven_size_are_balanced_across_tasks(spark, store, landing):
    for i in range(200):
        write_landing_file(
            landing, f"in/{i}.csv", "a" + "\n123456789" * (2000 if i < 40 else 1)
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        bronze_df = bronze.ingest(
            store, Source("feed", "in", "csv_lines", "feed"), landing, Run()
        )
    rows_per_file = dict(
        bronze_df.groupBy("_metadata.file_name").count().collect()
    ).values()
    assert sum(rows_per_file) == 80_160 and max(rows_per_file) <= 20_000
