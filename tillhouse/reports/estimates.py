"""Approximate reports using fixed-size sketches, which are built per task and merged without shuffling raw keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.reports.sales import order_month
from tillhouse.sources.scratch import materialize

# 2^14 buckets give a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000
# The quantile sketch uses doubles, which are accurate to the cent for amounts below this limit.
_EXACT_AS_DOUBLE = 10**13

# This many counters keep the count error below 0.05% of the total row count.
HOT_KEY_COUNTERS = 10_000
_MERGE_GROUPS = 256


def distinct_buyers(fact_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, and cumulatively by merging the monthly HLL sketches."""
    monthly_df = fact_df.groupBy("category", order_month()).agg(
        F.count("*").alias("total_orders"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )
    cumulative_sketch = F.hll_union_agg("buyers").over(
        Window.partitionBy("category").orderBy("order_month")
    )
    return monthly_df.select(
        "category",
        "order_month",
        "total_orders",
        F.hll_sketch_estimate("buyers").alias("buyers_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date_estimate"),
    )


def order_value_quantiles(fact_df: DataFrame) -> DataFrame:
    """Return the exact min, max and approximate `QUANTILES` of sales amounts per category. All are observed values."""
    amount = F.col("sales_amount")
    stats_df = materialize(
        fact_df.groupBy("category").agg(
            F.count("*").alias("total_orders"),
            F.min(amount).alias("min_amount"),
            F.percentile_approx(
                amount.cast("double"), list(QUANTILES.values()), RANK_ACCURACY
            ).alias("quantiles"),
            F.max(amount).alias("max_amount"),
        )
    )
    estimates = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    amounts = {
        name: value.cast(fact_df.schema["sales_amount"].dataType)
        for name, value in estimates.items()
    }
    if not stats_df.filter(F.array_max("quantiles") >= _EXACT_AS_DOUBLE).isEmpty():
        large_amounts_df = lookup(
            fact_df.filter(amount >= _EXACT_AS_DOUBLE), stats_df, ["category"]
        )
        as_double = amount.cast("double")
        exact_amounts = (
            F.min(F.when(as_double == value, amount)).alias(name)
            for name, value in estimates.items()
        )
        stats_df = stats_df.join(
            large_amounts_df.groupBy("category").agg(*exact_amounts), "category", "left"
        )
        amounts = {name: F.coalesce(name, value) for name, value in amounts.items()}
    quantiles = (value.alias(name) for name, value in amounts.items())
    return stats_df.select(
        "category", "total_orders", "min_amount", *quantiles, "max_amount"
    )


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return each column's non-null values that are estimated to occur in at least `min_share` of all rows.

    Sketches are merged in two stages so that no single task receives one from every partition of a large table.
    """
    top_k = int(1 / min_share) + 2
    partial_df = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {HOT_KEY_COUNTERS}) AS {name}")
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        top_k_sql = f"approx_top_k_estimate(approx_top_k_combine({name}, {HOT_KEY_COUNTERS}), {top_k})"
        return F.struct(F.lit(name).alias("name"), F.expr(top_k_sql).alias("top"))

    # Group by a constant so that an empty table, which has no sketches to combine, produces no rows.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.array(*map(estimate_top_k, columns)).alias("columns"),
    )
    return (
        merged_df.select("rows", F.inline("columns"))
        .select("rows", "name", F.inline("top"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("rows"))
        )
        .selectExpr(
            "name AS column_name", "item AS key_value", "count AS rows_estimate"
        )
    )
