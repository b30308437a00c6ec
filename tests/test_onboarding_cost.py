"""Performance tests for ingesting and validating a large feed with many rules. All records are synthetic."""

import pytest
from pyspark.errors import PySparkException

from tests.support import write_landing_file, settings
from tillhouse import Run
from tillhouse.operators.rules import Rule
from tillhouse.plans import bronze, silver
from tillhouse.plans.control import Source
from tillhouse.plans.feeds import Feed, Field


def test_landing_file_is_parsed_in_small_partitions_despite_low_parallelism(
    spark, store, landing
):
    write_landing_file(landing, "in/large.csv", "a,b" + f"\n1,{'x' * 997}" * 80_000)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        bronze_df = bronze.ingest(
            store, Source("feed", "in", "csv", "feed"), landing, Run()
        )
    rows_per_file = dict(
        bronze_df.groupBy("_metadata.file_name").count().collect()
    ).values()
    assert sum(rows_per_file) == 80_000 and max(rows_per_file) < 40_000


@pytest.mark.parametrize(("rule_count", "is_fused"), [(1, True), (40, False)])
def test_rules_use_whole_stage_codegen_only_within_jit_method_size_limit(
    spark, store, rule_count, is_fused
):
    bronze_df = store.table("bronze", "t").append(
        spark.range(3).selectExpr("string(id) AS n")
    )
    rules = tuple(
        Rule("n", "range", f"{lower_bound}..100", lower_bound)
        for lower_bound in range(rule_count)
    )
    # Force an error so the stack trace shows which generated code was running.
    feed = Feed(
        "t",
        (Field("n", "int", parse="if(n = '2', raise_error('where am I'), n)"),),
        rules=rules,
    )
    with pytest.raises(PySparkException, match="where am I") as exc_info:
        silver.rebuild(store, feed, bronze_df, Run())
    with settings(spark, {"spark.sql.pyspark.jvmStacktrace.enabled": "true"}):
        assert ("GeneratedIteratorForCodegenStage" in str(exc_info.value)) == is_fused
