"""Streaming jobs that process all available raw feed files and then stop.

When rerun with the same `store`, each job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillhouse.queries.inputs import Inputs
from tillhouse.run import Run, in_parallel
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Store
from tillhouse.streaming import orders, silver


def stream_orders_gate(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate order records as they arrive, and route each to the valid, reject or dropped table."""
    routed_df = orders.route_records(
        store or Store.scratch(spark), Inputs(spark, data_dir).stream(ORDERS), Run()
    )
    return routed_df.select("seq", *ORDERS.columns, "outcome", "reject_reason")


def stream_silver_orders(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update silver orders, deduplicating across micro-batches."""
    return _stream_to_silver(
        Inputs(spark, data_dir), store or Store.scratch(spark), ORDERS
    )


def stream_silver_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update silver customers, keeping each customer's latest record only if it is valid."""
    return _stream_to_silver(
        Inputs(spark, data_dir), store or Store.scratch(spark), CUSTOMERS
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Update sales per day and category from the order stream, using products and customers as lookup tables."""
    inputs = Inputs(spark, data_dir)
    lookup_dfs = [
        inputs.silver(PRODUCTS).select("product_id", "category"),
        inputs.silver(CUSTOMERS).select("customer_id"),
    ]
    products_df, customers_df = in_parallel(spark, materialize, lookup_dfs)
    return orders.update_daily_sales(
        store or Store.scratch(spark), inputs.stream(ORDERS), products_df, customers_df
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Monitor the order feed's volume, data quality and late arrivals in daily windows per store."""
    return orders.update_feed_metrics(
        store or Store.scratch(spark), Inputs(spark, data_dir).stream(ORDERS)
    )


def _stream_to_silver(inputs: Inputs, store: Store, feed: Feed) -> DataFrame:
    return silver.upsert_silver(store, feed, inputs.stream(feed), Run()).select(
        *feed.columns, "seq"
    )
