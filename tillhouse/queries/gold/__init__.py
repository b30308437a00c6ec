"""Jobs that build and refresh the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import bronze, control, enforcement, gold, silver
from tillhouse.plans.control import Configuration
from tillhouse.plans.feeds import PRODUCTS, SALES_FEEDS
from tillhouse.queries.inputs import PUBLISH_CUTOFF, Inputs
from tillhouse.reports import sales
from tillhouse.run import Run, in_parallel
from tillhouse.sources.tables import Store


def dim_products(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the product dimension from all cleaned products, including those with no sales."""
    return _replace_gold_table(
        store,
        "dim_products",
        gold.dim_products(Inputs(spark, data_dir).silver(PRODUCTS)),
    )


def fact_orders(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the fact table from cleaned orders that match a cleaned product and customer, adding the sales amount."""
    return _replace_gold_table(store, "fact_orders", Inputs(spark, data_dir).fact())


def daily_sales_summary(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate orders and revenue by trading day."""
    return _replace_gold_table(
        store,
        "daily_sales_summary",
        gold.daily_sales_summary(Inputs(spark, data_dir).fact()),
    )


def category_performance(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate units sold and revenue by product category."""
    return _replace_gold_table(
        store,
        "category_performance",
        gold.category_performance(Inputs(spark, data_dir).fact()),
    )


def city_revenue_summary(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate orders and revenue by the customer's current city and state."""
    return _replace_gold_table(
        store,
        "city_revenue_summary",
        gold.city_revenue_summary(Inputs(spark, data_dir).fact()),
    )


def sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fact rows with the lowest order ids, for spot-checking the sales amount."""
    return sales.sample_sales(Inputs(spark, data_dir).fact())


def gold_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the five gold tables from stored silver tables and return their totals for reconciliation."""
    store = store or Store.scratch(spark)
    Inputs(spark, data_dir).store_silver(store, SALES_FEEDS)
    gold.refresh(store)
    return gold.totals(store)


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, enforce every configured rule, and attribute each excluded sale to the violated rules."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    run = Run()
    control.set_up(
        store,
        Configuration.from_frames(spark, quality_rules=inputs.table("quality_rules")),
    )
    records = {
        name: bronze.add_lineage_columns(df, run)
        for name, df in inputs.sales_records().items()
    }
    in_parallel(
        spark, lambda name: store.table("bronze", name).append(records[name]), records
    )
    _build_fact(store, {name: store.read("bronze", name) for name in records})
    return enforcement.enforce_all_rules(store, run)


def _build_store_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[Store, dict[str, DataFrame]]:
    """Return a store with the silver and fact tables as of `cutoff`, and the records that landed at or after it."""
    store = Store.scratch(spark)
    is_before_cutoff = F.col("landed_at") < F.lit(cutoff)
    _build_fact(store, Inputs(spark, data_dir, is_before_cutoff).sales_records())
    return store, Inputs(spark, data_dir, ~is_before_cutoff).sales_records()


def _build_fact(store: Store, records: dict[str, DataFrame]) -> None:
    run = Run()
    in_parallel(
        store.spark,
        lambda feed: silver.rebuild(store, feed, records[feed.name], run),
        SALES_FEEDS,
    )
    gold.replace_tables(
        store, fact_orders=gold.fact_orders_from_stored(*gold.read_silver_tables(store))
    )


def _replace_gold_table(store: Store | None, name: str, rows: DataFrame) -> DataFrame:
    return (
        (store or Store.scratch(rows.sparkSession))
        .table(gold.LAYER, name)
        .replace(rows)
    )
