"""Tests for CSV files with multiline records. All files are synthetic."""

from tests.support import write_landing_file, collect_sorted_rows, settings
from tillhouse.sources.csv_files import read_csv


def test_multiline_files_are_sorted_across_multiple_partitions(spark, landing):
    paths = [
        write_landing_file(landing, f"in/{i}.csv", f'a,b\n{i},"x\ny"')
        for i in range(40)
    ]
    records_df = read_csv(spark, [f"file:{path}" for path in paths])
    rows = collect_sorted_rows(records_df.selectExpr("a", "b", "spark_partition_id()"))
    assert [row[:2] for row in rows] == sorted((str(i), "x\ny") for i in range(40))
    assert len({partition_id for *_, partition_id in rows}) >= 4


def test_sort_parallelism_scales_with_input_despite_few_shuffle_partitions(
    spark, landing
):
    paths = [
        write_landing_file(landing, f"in/{i}.csv", f'a,b\n{i},"x\n{"y" * 300_000}"')
        for i in range(40)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        records_df = read_csv(spark, [f"file:{path}" for path in paths])
        rows = collect_sorted_rows(
            records_df.selectExpr("int(a)", "length(b)", "spark_partition_id()")
        )
    assert [row[:2] for row in rows] == [(i, 300_002) for i in range(40)]
    assert len({partition_id for *_, partition_id in rows}) >= 12
