"""Tests that building and correcting the fact table avoids unnecessary shuffles of order data."""

from tests.support import get_executed_plan, records, settings
from tillhouse.plans import cleaning, gold
from tillhouse.plans.feeds import SALES_FEEDS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(plan) -> int:
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_product_columns_are_joined_after_final_orders_shuffle(spark):
    feed_dfs = [
        cleaning.cast_records(
            records(spark, feed, [(1, *"1" * len(feed.columns))]), feed
        )
        for feed in SALES_FEEDS
    ]
    with settings(spark, NO_BROADCAST_CONF):
        last_join, first_join = (
            line
            for line in get_executed_plan(gold.fact_orders(*feed_dfs)).splitlines()
            if "Join" in line
        )
    assert "product_id" in last_join and "customer_id" in first_join
