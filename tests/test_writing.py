from tests.support import settings
from tillhouse.session import preferring
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import APPEND, Store

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_route_avoids_sort_with_default_session_config(spark, store: Store):
    df = spark.range(90).selectExpr("id", "if(id % 3 = 0, 'bad', 'good') AS outcome")
    with settings(spark, {MAX_WRITERS_KEY: "0"}):
        spark.conf.unset(MAX_WRITERS_KEY)
        store.route(df, "outcome", {"good": "silver", "bad": "reject"}, "t", APPEND)
        assert spark.conf.get(MAX_WRITERS_KEY, None) is None
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert (store.read("silver", "t").count(), store.read("reject", "t").count()) == (
        60,
        30,
    )


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    first = preferring(spark, conf_key, 1)
    second = preferring(spark, conf_key, 1)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key, None) == "1"
    assert spark.conf.get(conf_key, None) is None


def test_sequential_ids_compress_to_under_one_byte_per_row(spark, store: Store):
    table = store.table("silver", "t")
    stored_df = table.replace(spark.range(200_000, numPartitions=4))
    assert stored_df.selectExpr("count(DISTINCT id)", "min(id)", "max(id)").first() == (
        200_000,
        0,
        199_999,
    )
    assert FileSystem(spark, table.path).size(table.path) < 200_000
