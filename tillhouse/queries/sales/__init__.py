"""Sales reports built on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold, web_orders
from tillhouse.plans.feeds import EXCHANGE_RATES, PRODUCTS
from tillhouse.queries.inputs import Inputs
from tillhouse.reports import currency, estimates, sales
from tillhouse.sources.scratch import materialize


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's address as of the order date, alongside the current address."""
    inputs = Inputs(spark, data_dir)
    fact = materialize(
        inputs.fact().select(
            "order_id", "customer_id", "order_date", "sales_amount", "city", "state"
        )
    )
    return sales.point_in_time_sales(fact, inputs.table("customer_versions"))


def exchange_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numeric rate per currency pair and day, forward-filled over weekends and outages."""
    return currency.daily_rates(Inputs(spark, data_dir).silver(EXCHANGE_RATES))


def daily_revenue_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily revenue to the five quoted currencies at each day's effective rate."""
    inputs = Inputs(spark, data_dir)
    return currency.revenue_in_currencies(
        gold.daily_sales_summary(inputs.fact()), inputs.silver(EXCHANGE_RATES)
    )


def daily_sales_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store and web sales by day and category."""
    inputs = Inputs(spark, data_dir)
    web_lines = web_orders.order_lines(inputs.table("web_orders"))
    return sales.sales_across_channels(
        inputs.fact(), web_lines, inputs.silver(PRODUCTS)
    )


def brand_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and below-cost orders for each brand within its subcategory."""
    return sales.brand_margin(Inputs(spark, data_dir).fact(also=["cost_price"]))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of month, category and state."""
    return sales.sales_cube(Inputs(spark, data_dir).fact())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    inputs = Inputs(spark, data_dir)
    return sales.top_products(inputs.fact(), inputs.silver(PRODUCTS))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily revenue with its trailing-week, month-to-date and prior-year figures."""
    return sales.store_trend(Inputs(spark, data_dir).fact())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return sales.customer_value(Inputs(spark, data_dir).fact())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category."""
    return estimates.distinct_buyers(Inputs(spark, data_dir).fact())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per category, to help set range rules."""
    return estimates.order_value_quantiles(Inputs(spark, data_dir).fact())
