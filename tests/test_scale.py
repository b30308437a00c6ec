"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, settings
from tillhouse.operators.changes import filter_by_batch_keys
from tillhouse.operators.joins import salted_lookup
from tillhouse.plans import cleaning, gold
from tillhouse.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS, SALES_FEEDS
from tillhouse.queries import quality, sales
from tillhouse.queries.inputs import Inputs

# Simulate terabyte scale with kilobytes of data: disable auto-broadcast and make hot keys exceed the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


@pytest.fixture
def inputs(spark, datasets) -> Inputs:
    return Inputs(spark, datasets["given"])


def test_skewed_customer_and_product_keys_are_split_across_partitions(spark):
    def make_feed_df(feed, row_count, **column_exprs):
        select_exprs = (
            f"string({column_exprs.get(name, 1)}) AS {name}" for name in feed.columns
        )
        return cleaning.valid(
            spark.range(row_count).selectExpr("id AS seq", *select_exprs), feed
        )

    skewed_key_template = "if(pmod(hash(id, {0}), 3) = 0, 0, pmod(hash(id, {0}), 2000))"
    id_exprs = dict(
        order_id="id",
        customer_id=skewed_key_template.format(1),
        product_id=skewed_key_template.format(2),
    )
    fact_df = gold.fact_orders(
        make_feed_df(ORDERS, 90_000, **id_exprs, order_date=2025),
        make_feed_df(PRODUCTS, 2000, product_id="id"),
        make_feed_df(CUSTOMERS, 2000, customer_id="id"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_executed_plan(
                fact_df.groupBy("customer_id").agg(F.max("order_id"))
            ).count("skew=true")
            == 2
        )
        rows_per_partition = Counter(
            partition_id
            for partition_id, _ in fact_df.select(
                F.spark_partition_id(), "order_id"
            ).collect()
        )
    assert rows_per_partition.total() == 90_000
    assert max(rows_per_partition.values()) < 90_000 / 10


def test_salting_distributes_hot_key_without_aqe(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup(
            df,
            spark.range(4000).selectExpr("int(id) AS key", "id AS found"),
            ["key"],
            "left",
        )
        rows = joined_df.select(F.spark_partition_id(), "key", "found").collect()
    assert len(rows) == 90_000 and all(
        value == (key if key < 4000 else None) for _, key, value in rows
    )
    assert (
        max(Counter(partition_id for partition_id, *_ in rows).values()) < 90_000 / 10
    )


@pytest.mark.parametrize("feed", SALES_FEEDS, ids=lambda feed: feed.name)
def test_cleaning_uses_one_shuffle_with_map_side_deduplication(inputs, feed):
    plan = get_executed_plan(inputs.silver(feed))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_daily_summary_prunes_unused_columns(spark, inputs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = " ".join(
            re.findall(
                r"ReadSchema: .*",
                get_executed_plan(gold.daily_sales_summary(inputs.fact())),
            )
        )
    assert "order_date" in read_schemas
    assert not re.search(
        "store_code|product_name|first_name|phone|landed_at", read_schemas
    )


def test_batch_key_range_is_pushed_down_to_scan(spark, store):
    stored_df = store.table("silver", "t").replace(spark.range(100))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(id,90)" in get_executed_plan(
            filter_by_batch_keys(stored_df, spark.range(90, 95), ["id"])
        )


@pytest.mark.parametrize(
    "query",
    [
        sales.fact_orders_point_in_time,
        sales.exchange_rates_daily,
        sales.daily_revenue_in_currencies,
        sales.customer_value,
        quality.rule_violation_counts,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, datasets, query):
    plan = get_executed_plan(query(spark, datasets["given"]))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
