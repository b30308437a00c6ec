"""The amount of data sorted per task stays bounded as the input grows. All test data is synthetic."""

from tests.support import records, settings
from tillhouse import Run
from tillhouse.plans import cleaning, gold, silver
from tillhouse.plans.feeds import CUSTOMERS, SALES_FEEDS, Feed, Field

SINGLE_CORE_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def test_rebuild_sorts_small_input_splits_regardless_of_core_count(
    spark, store, monkeypatch
):
    noise = (f"xxhash64(id, {seed}) AS noise_{seed}" for seed in range(20))
    bronze_df = store.table("bronze", "t").append(
        spark.range(250_000, numPartitions=1).selectExpr("id", *noise)
    )
    splits, route = [], store.route
    monkeypatch.setattr(
        store,
        "route",
        lambda *args: splits.append(bronze_df.rdd.getNumPartitions()) or route(*args),
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        silver.rebuild(
            store, Feed("t", (Field("id", None),), keys=("id",)), bronze_df, Run()
        )
    assert store.read("silver", "t").count() == 250_000
    assert splits == [3]


def make_single_row_df(spark, feed: Feed):
    return cleaning.cast_records(
        records(spark, feed, [(1, *"1" * len(feed.columns))]), feed
    )


def make_large_df(spark, feed: Feed, noise_col: str):
    """Generate about 40 MB of incompressible rows with unique keys for the feed."""
    noise = " || ".join(
        f"base64(unhex(sha2(concat(id, '-{seed}'), 512)))" for seed in range(6)
    )
    df = spark.range(100_000, numPartitions=1).selectExpr(
        f"int(id) AS {feed.keys[0]}", f"{noise} AS {noise_col}"
    )
    return df.crossJoin(make_single_row_df(spark, feed).drop(*df.columns))


def test_fact_table_is_sorted_in_small_splits_regardless_of_core_count(spark, store):
    for feed in SALES_FEEDS:
        df = (
            make_large_df(spark, feed, "store_code")
            if feed.name == "orders"
            else make_single_row_df(spark, feed)
        )
        store.table("silver", feed.name).replace(df)
    with settings(spark, SINGLE_CORE_CONF):
        gold.refresh(store)
    rows_per_file = [
        count
        for _, count in store.read("gold", "fact_orders")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 100_000 and max(rows_per_file) < 50_000


def test_rebuild_sorts_small_shuffle_partitions(spark, store):
    bronze_df = store.table("bronze", "customers").append(
        make_large_df(spark, CUSTOMERS, "email")
    )
    with settings(spark, SINGLE_CORE_CONF):
        silver.rebuild(store, CUSTOMERS, bronze_df, Run())
    rows_per_file = [
        count
        for _, count in store.read("silver", "customers")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 100_000 and max(rows_per_file) < 50_000
