"""Queries for the silver tables and their rejected and dropped records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.flatten import flatten
from tillhouse.plans import audit, silver, web_orders
from tillhouse.plans.control import Configuration
from tillhouse.plans.feeds import (
    CUSTOMERS,
    EXCHANGE_RATES,
    ORDERS,
    PRODUCTS,
    RETAIL_FEEDS,
    SALES_FEEDS,
    Feed,
)
from tillhouse.queries.inputs import Inputs
from tillhouse.reports import order_fates
from tillhouse.run import Run, in_parallel
from tillhouse.sources.tables import Store


def silver_orders(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return one typed row per order: its first record, if complete with a positive quantity and price."""
    return _build_silver_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), ORDERS
    )


def silver_products(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return one typed row per product: its first record, if it has a classification, brand and positive cost."""
    return _build_silver_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), PRODUCTS
    )


def silver_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return one typed row per customer: the latest record, if it has an address and an email."""
    return _build_silver_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), CUSTOMERS
    )


def silver_exchange_rates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return one row per base currency and date, with the raw rate for each quoted currency."""
    return _build_silver_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), EXCHANGE_RATES
    )


def reject_orders(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return orders quarantined for a non-positive quantity or price, with the reject reason."""
    return _build_reject_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), ORDERS
    )


def reject_products(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return products quarantined for a non-positive cost."""
    return _build_reject_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), PRODUCTS
    )


def reject_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return customers quarantined because their latest record has no email."""
    return _build_reject_table(
        Inputs(spark, data_dir), store or Store.scratch(spark), CUSTOMERS
    )


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records that reach neither silver nor reject, with the null column that caused the drop."""
    inputs = Inputs(spark, data_dir)
    return order_fates.dropped_records(
        {feed.name: inputs.judged(feed) for feed in SALES_FEEDS}
    )


def silver_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the tables of the active retail feeds using the configured rules, and reconcile row counts."""
    inputs, store, run = Inputs(spark, data_dir), store or Store.scratch(spark), Run()
    configuration = Configuration.from_frames(
        spark,
        source_config=inputs.table("source_config"),
        quality_rules=inputs.table("quality_rules"),
    )
    active_names = {source.name for source in configuration.active_sources()}
    raw_dfs = {
        name: inputs.records(feed)
        for name, feed in RETAIL_FEEDS.items()
        if name in active_names
    }
    feeds = {name: configuration.feed(name) for name in raw_dfs}
    in_parallel(
        spark,
        lambda name: silver.rebuild(store, feeds[name], raw_dfs[name], run),
        raw_dfs,
    )
    audit.log_skipped_rules(store, run, configuration, feeds)
    return silver.reconcile_row_counts(store, raw_dfs)


def silver_web_orders_flat(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Flatten all structs and arrays in web orders, producing the cross product of each order's lines and coupons."""
    flattened_df = flatten(Inputs(spark, data_dir).table("web_orders"))
    return (
        (store or Store.scratch(spark))
        .table("silver", "web_orders")
        .replace(flattened_df)
    )


def web_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per web order line, with its address and amount."""
    return web_orders.order_lines(Inputs(spark, data_dir).table("web_orders"))


def _build_silver_table(inputs: Inputs, store: Store, feed: Feed) -> DataFrame:
    silver.rebuild(store, feed, inputs.records(feed), Run())
    return store.read("silver", feed.name).select(*feed.columns, "seq")


def _build_reject_table(inputs: Inputs, store: Store, feed: Feed) -> DataFrame:
    silver.rebuild(store, feed, inputs.records(feed), Run())
    return store.read("reject", feed.name).select(
        *feed.columns, "seq", "is_rejected", "reject_reason"
    )
