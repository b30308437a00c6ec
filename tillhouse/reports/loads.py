"""Run history and source health reports. Exact duplicate rows in the load log are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import HOUR, time_block
from tillhouse.operators.ordering import number_rows
from tillhouse.plans.audit import FAILED, SUCCESS


def recent_runs(load_log_df: DataFrame) -> DataFrame:
    """Return one row per run, ranked latest first in `recency`. A run is marked failed if any of its loads failed."""
    runs_df = (
        load_log_df.distinct()
        .groupBy("run_id")
        .agg(
            F.min("execution_time").alias("start_time"),
            F.max("execution_time").alias("end_time"),
            F.count("*").alias("loads"),
            F.count_if(F.col("status") != SUCCESS).alias("failed_loads"),
            F.sum("records_processed").alias("records_processed"),
        )
        .withColumn(
            "status", F.when(F.col("failed_loads") == 0, SUCCESS).otherwise(FAILED)
        )
    )
    return number_rows(
        runs_df, [F.desc("start_time"), F.desc("run_id")], "recency"
    ).orderBy("recency")


def source_health(load_log_df: DataFrame) -> DataFrame:
    """Report loads, failures and failure streaks per source. Failures sort first when timestamps tie.

    There are few sources, so a window partitioned only by source would process the whole log in a few tasks.
    Instead, each log segment is summarized by its failure counts before its first and last success. Segments are
    then merged in two stages: timestamps into hours, and hours into the full history.
    """
    is_success = F.col("status") == SUCCESS
    failure_count = F.count_if(~is_success)
    failures_before_success = F.when(F.bool_or(is_success), failure_count)
    segments_df = (
        load_log_df.distinct()
        .groupBy("source_name", F.col("execution_time").alias("start"))
        .agg(
            F.count("*").alias("loads"),
            failure_count.alias("failures"),
            F.max(F.when(is_success, F.col("execution_time"))).alias(
                "last_success_time"
            ),
            failures_before_success.alias("before_first"),
            failures_before_success.alias("before_last"),
            failures_before_success.alias("longest_ended"),
        )
    )
    current_streak = F.col("failures") - F.coalesce("before_last", F.lit(0))
    return _merge_streak_segments(
        _merge_streak_segments(segments_df, time_block("start", HOUR)), F.lit(0)
    ).select(
        "source_name",
        "loads",
        "failures",
        "last_success_time",
        F.greatest("longest_ended", current_streak).alias("longest_streak"),
        current_streak.alias("current_streak"),
    )


def _merge_streak_segments(segments_df: DataFrame, time_bucket: Column) -> DataFrame:
    preceding_window = (
        Window.partitionBy("source_name", "block")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("failures").over(preceding_window), F.lit(0))
    cross_segment_streak = F.col("before_first") - F.coalesce(
        F.max("before_last").over(preceding_window), F.lit(0)
    )
    return (
        segments_df.withColumn("block", time_bucket)
        .withColumns(
            {
                "before_first": F.col("before_first") + offset,
                "before_last": F.col("before_last") + offset,
            }
        )
        .withColumn("longest_ended", F.greatest("longest_ended", cross_segment_streak))
        .groupBy("source_name", "block")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "before_first")),
            *(F.sum(name).alias(name) for name in ("loads", "failures")),
            *(
                F.max(name).alias(name)
                for name in ("last_success_time", "before_last", "longest_ended")
            ),
        )
    )
