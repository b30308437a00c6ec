"""A hot key (a walk-in account with half of all orders) must span tasks even well below Spark's skew threshold."""

import pytest

from tests.support import settings
from tillhouse.operators import joins
from tillhouse.plans import cleaning, gold
from tillhouse.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS, SALES_FEEDS
from tillhouse.streaming.orders import update_daily_sales

ORDER_COUNT = 40_000
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def feeds(spark, monkeypatch):
    def make_feed_df(feed, row_count, **column_exprs):
        select_exprs = (
            f"string({column_exprs.get(name, 1)}) AS {name}" for name in feed.columns
        )
        return spark.range(row_count).selectExpr("id AS seq", *select_exprs)

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10_000, raising=False)
    id_exprs = dict(
        order_id="id",
        customer_id="if(id % 2 = 0, 0, id % 2000)",
        product_id="id % 1999",
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield {
            ORDERS.name: make_feed_df(ORDERS, ORDER_COUNT, **id_exprs, order_date=2025),
            PRODUCTS.name: make_feed_df(PRODUCTS, 2000, product_id="id"),
            CUSTOMERS.name: make_feed_df(CUSTOMERS, 2000, customer_id="id"),
        }


def assert_written_evenly(df) -> None:
    rows_per_file = [
        count for _, count in df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == ORDER_COUNT and max(rows_per_file) < ORDER_COUNT / 5


def test_fact_table_is_written_without_skew(store, feeds):
    for feed in SALES_FEEDS:
        store.table("silver", feed.name).replace(cleaning.valid(feeds[feed.name], feed))
    gold.refresh(store)
    assert_written_evenly(store.read(gold.LAYER, "fact_orders"))


def test_order_stream_micro_batch_is_joined_without_skew(spark, store, feeds, tmp_path):
    feeds[ORDERS.name].write.parquet(orders_path := str(tmp_path / "orders"))
    stream_df = spark.readStream.schema(feeds[ORDERS.name].schema).parquet(orders_path)
    lookup_dfs = (
        cleaning.valid(feeds[feed.name], feed) for feed in (PRODUCTS, CUSTOMERS)
    )
    assert [
        row.total_orders
        for row in update_daily_sales(store, stream_df, *lookup_dfs).collect()
    ] == [ORDER_COUNT]
    assert_written_evenly(store.read("state", "order_contributions"))


def test_hot_key_detection_does_not_count_every_key(spark, monkeypatch):
    df = spark.range(ORDER_COUNT).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    group_counts, original_take = [], type(df).take
    monkeypatch.setattr(
        type(df),
        "take",
        lambda counts_df, limit: group_counts.append(counts_df.count())
        or original_take(counts_df, limit),
    )
    assert (
        joins.salted_lookup(df, spark.range(ORDER_COUNT).toDF("key"), ["key"]).count()
        == ORDER_COUNT
    )
    assert max(group_counts) < 1000
