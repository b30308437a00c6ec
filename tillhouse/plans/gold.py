"""Gold layer: the product dimension, the sales fact table and its three summary tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.joins import lookup, salted_lookup, estimate_task_count
from tillhouse.plans.feeds import PRODUCTS, SALES_FEEDS
from tillhouse.run import in_parallel
from tillhouse.sources.tables import Store, Table, in_small_tasks

LAYER = "gold"
PRODUCT_COLUMNS = ("category", "sub_category", "brand")
ADDRESS_COLUMNS = ("city", "state")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "store_code",
    "quantity",
    "unit_price",
)

# SQL expressions for each table's (order count, quantity, revenue). Each fact row counts as one order.
_MEASURES = {
    "dim_products": (None, None, None),
    "fact_orders": ("1", "quantity", "sales_amount"),
    "daily_sales_summary": ("total_orders", None, "total_revenue"),
    "category_performance": (None, "total_quantity", "total_revenue"),
    "city_revenue_summary": ("total_orders", None, "revenue"),
}


def dim_products(products: DataFrame) -> DataFrame:
    """Return the silver products without their lineage columns. They are already unique by product id."""
    return products.select(*PRODUCTS.columns)


def enrich_orders(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join orders to their customers and products. Best sellers and walk-in accounts skew the join keys.

    Spark splits a hot key only once it has millions of orders. `counted` is an optional DataFrame that is cheap to
    read and has roughly the same product and customer ids. If given, it is used to detect hot keys, which are salted
    as soon as they exceed the capacity of one task.
    """
    is_large = counted is not None and estimate_task_count(counted) > 1
    join = (
        partial(salted_lookup, counted=counted, dealt_by=["order_id"])
        if is_large
        else lookup
    )
    # Join products last: they add more columns, and this keeps those columns out of the shuffles of the orders.
    return join(
        join(orders, customers, ["customer_id"], how), products, ["product_id"], how
    )


def fact_orders(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    extra_columns: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per silver order with a matching product and customer, using the customer's current address.

    `extra_columns` lists additional product columns to include, so that reports can avoid another join. See
    `enrich_orders` for `counted`.
    """
    enriched = enrich_orders(
        orders.selectExpr(*ORDER_COLUMNS),
        products.selectExpr("product_id", *PRODUCT_COLUMNS, *extra_columns),
        customers.selectExpr("customer_id", *ADDRESS_COLUMNS),
        counted=counted,
    )
    sales = enriched.selectExpr(
        *ORDER_COLUMNS, *PRODUCT_COLUMNS, *ADDRESS_COLUMNS, *extra_columns
    )
    return sales.withColumn("sales_amount", money.line_amount())


def fact_orders_from_stored(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build `fact_orders` from stored orders, which are cheap to scan for hot keys before the join."""
    return fact_orders(orders, products, customers, counted=orders)


def sort_partitions_by_date(fact: DataFrame) -> DataFrame:
    """Sort each partition by order date, so that narrow date queries skip most pages. Requires no shuffle."""
    return fact.sortWithinPartitions("order_date")


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by day. Each order has one fact row, so no distinct-count shuffle is needed."""
    return fact.groupBy("order_date").agg(
        F.count("*").alias("total_orders"),
        money.total("sales_amount").alias("total_revenue"),
    )


def category_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("category").agg(
        F.sum("quantity").alias("total_quantity"),
        money.total("sales_amount").alias("total_revenue"),
    )


def city_revenue_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*ADDRESS_COLUMNS).agg(
        F.count("*").alias("total_orders"), money.total("sales_amount").alias("revenue")
    )


SUMMARIES = {
    "daily_sales_summary": daily_sales_summary,
    "category_performance": category_performance,
    "city_revenue_summary": city_revenue_summary,
}


def silver_tables(
    store: Store, table_names: Mapping[str, str] | None = None
) -> list[Table]:
    """Return the silver orders, products and customers tables. `table_names` overrides the table name per feed."""
    return [
        store.table("silver", (table_names or {}).get(feed.name, feed.name))
        for feed in SALES_FEEDS
    ]


def read_silver_tables(
    store: Store, table_names: Mapping[str, str] | None = None
) -> list[DataFrame]:
    return [table.read() for table in silver_tables(store, table_names)]


def refresh(store: Store, table_names: Mapping[str, str] | None = None) -> None:
    """Rebuild the five gold tables from the stored silver tables and register them as SQL views."""
    orders, products, customers = read_silver_tables(store, table_names)
    with in_small_tasks(store.spark):
        fact = sort_partitions_by_date(
            fact_orders_from_stored(orders, products, customers)
        )
        replace_tables(store, dim_products=dim_products(products), fact_orders=fact)
    refresh_summaries(store)
    store.register_views([LAYER])


def refresh_from_fact(
    store: Store, table_names: Mapping[str, str] | None = None
) -> None:
    """Fully rebuild the product dimension and the summaries, which are small, after a merge into the fact table."""
    replace_tables(
        store, dim_products=dim_products(silver_tables(store, table_names)[1].read())
    )
    refresh_summaries(store)


def refresh_summaries(store: Store) -> None:
    """Rebuild the summaries from the stored fact table, so that its joins run once rather than once per summary."""
    fact = store.read(LAYER, "fact_orders")
    replace_tables(
        store, **{name: summarize(fact) for name, summarize in SUMMARIES.items()}
    )


def replace_tables(store: Store, **tables: DataFrame) -> None:
    in_parallel(
        store.spark, lambda name: store.table(LAYER, name).replace(tables[name]), tables
    )


def revenue_column(name: str) -> str | None:
    return _MEASURES[name][2] if name in _MEASURES else None


def totals(store: Store) -> DataFrame:
    """Return each gold table's row count and total orders, quantity and revenue. Missing measures are null."""
    output_columns = (
        ("total_orders", "bigint"),
        ("total_quantity", "bigint"),
        ("total_revenue", money.TOTAL_TYPE),
    )

    def aggregate_table(name: str) -> DataFrame:
        sums = [
            (money.zero_if_null(F.sum(F.expr(expr))) if expr else F.lit(None))
            .cast(data_type)
            .alias(column)
            for expr, (column, data_type) in zip(_MEASURES[name], output_columns)
        ]
        return store.read(LAYER, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *sums
        )

    return union_by_name(map(aggregate_table, _MEASURES))
