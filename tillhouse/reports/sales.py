"""Sales reports. The fact table is aggregated before any window is applied, to avoid skew from hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.times import utc_date
from tillhouse.operators import history
from tillhouse.operators.dedupe import union_by_name, top_n_per_key
from tillhouse.operators.joins import lookup
from tillhouse.plans.customers import DIMENSION
from tillhouse.plans.gold import PRODUCT_COLUMNS
from tillhouse.sources.scratch import materialize

# 52 weeks, so the comparison falls on the same weekday a year earlier.
YEAR_OVER_YEAR_LAG_DAYS = 364


def order_month() -> Column:
    return F.trunc("order_date", "month").alias("order_month")


def point_in_time_sales(fact_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each sale with the customer's current address and their address as of the order date.

    `fact_df` is read twice.
    """
    addresses_df = history.attributes_as_of(
        history_df, fact_df, DIMENSION, "order_date"
    )
    order_addresses_df = addresses_df.withColumnsRenamed(
        {"city": "city_at_order", "state": "state_at_order"}
    )
    return lookup(
        fact_df, order_addresses_df, ["customer_id", "order_date"], "left"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "sales_amount",
        "city",
        "state",
        "city_at_order",
        "state_at_order",
    )


def sales_across_channels(
    fact_df: DataFrame, web_lines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate store and web sales by day and category, including guest orders. Web orders count once per category."""
    valid_lines_df = web_lines_df.dropna(subset=["order_id", "placed_at"]).filter(
        "quantity > 0 AND unit_price > 0"
    )
    web_sales_df = lookup(
        valid_lines_df, products_df.select("product_id", "category"), ["product_id"]
    )

    def summarize(
        channel: str, sales_df: DataFrame, order_date: Column, order_count: Column
    ) -> DataFrame:
        return sales_df.groupBy(
            F.lit(channel).alias("channel"), order_date.alias("order_date"), "category"
        ).agg(order_count.alias("total_orders"), *_quantity_and_revenue())

    return union_by_name(
        [
            summarize("store", fact_df, F.col("order_date"), F.count("*")),
            summarize(
                "web", web_sales_df, utc_date("placed_at"), F.count_distinct("order_id")
            ),
        ]
    )


def brand_margin(fact_with_cost_df: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per subcategory and brand. The fact rows must include `cost_price`."""
    revenue = money.total("sales_amount")
    cost = money.total(money.line_amount("cost_price"))
    return fact_with_cost_df.groupBy(*PRODUCT_COLUMNS).agg(
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        (revenue - cost).cast(money.TOTAL_TYPE).alias("margin"),
        money.ratio(revenue - cost, revenue).alias("margin_rate"),
        F.count_if(F.col("unit_price") < F.col("cost_price")).alias("loss_orders"),
    )


def sales_cube(fact_df: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct buyers by month, category and state. Rolled-up dimensions are null.

    Distinct buyers are not additive across months or categories, so those four grouping sets are computed from the
    orders. They are additive across states, as each customer has one state in the fact table, so the other four
    grouping sets are derived by summing.
    """
    dimensions = ["order_month", "category"]
    grouping_sets = [
        [*subset, "state"]
        for subset in ([], dimensions[:1], dimensions[1:], dimensions)
    ]
    counts = F.count("*").alias("total_orders"), F.count_distinct("customer_id").alias(
        "buyers"
    )
    with_month_df = fact_df.select("*", order_month())
    by_state_df = with_month_df.groupingSets(grouping_sets, *dimensions, "state").agg(
        *counts, *_quantity_and_revenue()
    )
    return by_state_df.groupingSets(
        [[*dimensions, "state"], dimensions], *dimensions, "state"
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_orders", "buyers", "total_quantity")
        ),
        money.total("total_revenue").alias("total_revenue"),
    )


def top_products(
    fact_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue in each category, with their share of category revenue.

    The category subtotal is ranked first, ahead of its products, so a single pass computes both.
    """
    by_product_df = fact_df.groupBy("category", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )
    totals_df = by_product_df.groupingSets(
        [["category", "product_id"], ["category"]], "category", "product_id"
    ).agg(*_quantity_and_revenue())
    order_by = [F.col("product_id").isNotNull(), F.desc("total_revenue"), "product_id"]
    category_revenue = F.first("total_revenue").over(
        Window.partitionBy("category").orderBy("place")
    )
    ranked_df = (
        top_n_per_key(totals_df, ["category"], order_by, top_n + 1, "place")
        .withColumn(
            "revenue_share", money.ratio(F.col("total_revenue"), category_revenue)
        )
        .withColumn("revenue_rank", F.col("place") - 1)
    )
    return ranked_df.join(
        products_df.select("product_id", "product_name"), "product_id"
    ).select(
        "category",
        "revenue_rank",
        "product_id",
        "product_name",
        "total_quantity",
        "total_revenue",
        "revenue_share",
    )


def store_trend(fact_df: DataFrame) -> DataFrame:
    """Return each store's daily, rolling 7-day, month-to-date and prior-year (same weekday) revenue."""
    daily_df = fact_df.groupBy("store_code", "order_date").agg(
        money.total("sales_amount").alias("revenue")
    )
    store_window = Window.partitionBy("store_code").orderBy(F.unix_date("order_date"))
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "month_to_date": Window.partitionBy(
            "store_code", F.trunc("order_date", "month")
        ).orderBy("order_date"),
        "revenue_year_ago": store_window.rangeBetween(
            -YEAR_OVER_YEAR_LAG_DAYS, -YEAR_OVER_YEAR_LAG_DAYS
        ),
    }
    return daily_df.withColumns(
        {
            name: F.sum("revenue").over(window).cast(money.TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def customer_value(fact_df: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM), and their top category by revenue."""
    by_category_df = fact_df.groupBy("customer_id", "category").agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.count("*").alias("orders"),
        F.sum("sales_amount").alias("revenue"),
    )
    by_customer_df = materialize(
        by_category_df.groupBy("customer_id").agg(
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.sum("orders").alias("total_orders"),
            money.total("revenue").alias("total_revenue"),
            F.min(F.struct(-F.col("revenue"), "category"))["category"].alias(
                "top_category"
            ),
        )
    )
    as_of_date = by_customer_df.select(F.max("last_order_date")).scalar()
    return by_customer_df.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.datediff(as_of_date, "last_order_date").alias("recency_days"),
        "total_orders",
        "total_revenue",
        "top_category",
    )


def sample_sales(fact_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the fact rows with the lowest order IDs, for spot-checking the sales amount."""
    return (
        fact_df.select("order_id", "quantity", "unit_price", "sales_amount")
        .orderBy("order_id")
        .limit(num_rows)
    )


def _quantity_and_revenue() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        money.total("sales_amount").alias("total_revenue"),
    ]
