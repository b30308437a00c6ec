"""Record outcomes from ingestion to the fact table, and the revenue impact of excluded records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.times import utc_date
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.rules import DROPPED, REJECTED, VALID, filter_by_outcome
from tillhouse.plans import cleaning, gold
from tillhouse.plans.feeds import ORDERS


def dropped_records(validated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feed's deduplicated records that are neither valid nor rejected, with the failing column."""
    return union_by_name(
        filter_by_outcome(df, DROPPED).select(
            F.lit(name).alias("source_name"),
            "seq",
            F.col("drop_cause").alias("cause"),
            F.col("drop_column").alias("column_name"),
        )
        for name, df in validated_dfs.items()
    )


def orphan_orders(
    orders_df: DataFrame,
    validated_products_df: DataFrame,
    validated_customers_df: DataFrame,
) -> DataFrame:
    """Return silver orders whose product or customer is invalid (`filtered`) or missing from its feed (`unknown`)."""
    status = F.when(F.col("outcome") == VALID, "ok").otherwise("filtered")
    enriched_df = gold.enrich_orders(
        orders_df,
        validated_products_df.select("product_id", status.alias("product_status")),
        validated_customers_df.select("customer_id", status.alias("customer_status")),
        "left",
    )
    status_columns = ["product_status", "customer_status"]
    return (
        enriched_df.fillna("unknown", status_columns)
        .filter("product_status != 'ok' OR customer_status != 'ok'")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            *status_columns,
            money.line_amount().alias("lost_amount"),
        )
    )


def recoverable_orders(raw_df: DataFrame) -> DataFrame:
    """Return the first valid record of each order excluded because deduplication kept an earlier invalid record."""
    validated_df = cleaning.validate_rows(cleaning.cast_records(raw_df, ORDERS), ORDERS)
    valid_seq = F.when(F.col("outcome") == VALID, F.col("seq"))
    value_columns = [name for name in ORDERS.columns if name != "order_id"]
    return (
        validated_df.groupBy("order_id")
        .agg(
            F.min_by(F.struct(*value_columns, "seq"), valid_seq).alias("good"),
            F.min("seq").alias("hidden_by_seq"),
        )
        .filter("hidden_by_seq < good.seq")
        .select("order_id", "good.*", "hidden_by_seq")
    )


def funnel_by_store(
    raw_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Count each store's raw order rows by outcome. Orders are deduplicated across all stores."""
    enriched_df = gold.enrich_orders(
        cleaning.judged(raw_df, ORDERS),
        products_df.select("product_id", F.lit(True).alias("is_product")),
        customers_df.select("customer_id", F.lit(True).alias("is_customer")),
        "left",
    )
    final_outcome = (
        F.when(F.col("outcome") != VALID, F.col("outcome"))
        .when(F.col("is_product") & F.col("is_customer"), "fact")
        .otherwise("orphan")
    )
    input_df = cleaning.cast_records(raw_df, ORDERS).select(
        "store_code", F.lit("input").alias("fate")
    )
    is_input = F.col("fate") == "input"
    combined_df = union_by_name(
        [input_df, enriched_df.select("store_code", final_outcome.alias("fate"))]
    )
    return combined_df.groupBy("store_code").agg(
        F.count_if(is_input).alias("input_rows"),
        (F.count_if(is_input) - F.count_if(~is_input)).alias("duplicate_rows"),
        *(
            F.count_if(F.col("fate") == name).alias(f"{name}_rows")
            for name in (DROPPED, REJECTED, "orphan", "fact")
        ),
    )


def fact_lineage(
    orders_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return the sequence number and landing time of each fact row's source order, product and customer records."""

    def select_lineage(df: DataFrame, entity: str, *keys: str) -> DataFrame:
        return df.select(
            *keys,
            F.col("seq").alias(f"{entity}_seq"),
            F.col("landed_at").alias(f"{entity}_landed_at"),
        )

    enriched_df = gold.enrich_orders(
        select_lineage(orders_df, "order", "order_id", "product_id", "customer_id"),
        select_lineage(products_df, "product", "product_id"),
        select_lineage(customers_df, "customer", "customer_id"),
    )
    entities = ("order", "product", "customer")
    return enriched_df.select(
        "order_id",
        *(
            f"{entity}_{suffix}"
            for suffix in ("seq", "landed_at")
            for entity in entities
        ),
    )


def late_arrivals(orders_df: DataFrame) -> DataFrame:
    """Aggregate silver orders by days between sale and landing, with the cumulative share of revenue.

    The unpartitioned window runs after aggregation, over only one row per delay.
    """
    by_delay_df = orders_df.groupBy(
        F.datediff(utc_date("landed_at"), "order_date").alias("delay_days")
    ).agg(
        F.count("*").alias("total_orders"),
        money.total(money.line_amount()).alias("total_revenue"),
    )
    running_window = Window.orderBy("delay_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = F.sum("total_revenue")
    return by_delay_df.withColumn(
        "cumulative_share",
        money.ratio(revenue.over(running_window), revenue.over(total_window)),
    )
