"""Recommend the products a customer is most likely to buy, excluding those already purchased.

The model assumes a customer picks a category by personal preference, then a product by its popularity in that
category. Preference is the customer's purchase history smoothed with a global prior, whose strength is estimated
from category loyalty (a Dirichlet-multinomial, fitted by the method of moments).

The exact top N is computed without a cross join of customers and products. Within a category the product ranking
is the same for all customers, and across categories new to a customer it follows global popularity. A customer's
top N are therefore among the highest-ranked unpurchased products in a few ranking scopes: one per category they
bought from, plus a global one. The `shelf` column holds the scope, and `slot` is a row number ordered by scope
and then by popularity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import union_by_name, top_n_per_key
from tillhouse.operators.joins import lookup, salted_lookup, estimate_task_count
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import materialize

# Clamp loyalty away from 0 and 1, where either the customer's history or the prior would get zero weight.
_LOYALTY_MARGIN = 0.001
# Sentinel for the global scope. It cannot collide with a category, because empty strings are converted to null.
_ALL_PRODUCTS = ""


def recommend_products(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's `top_n` unpurchased products, scored by the probability of being the next purchase."""
    purchases = materialize(
        fact.select("customer_id", "product_id", "category").distinct()
    )
    popularity = purchases.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    rankings = materialize(
        number_rows(
            _explode_category_scopes(popularity),
            ["shelf", F.desc("buyers"), "product_id"],
            "slot",
        )
    )
    scope_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    customer_scopes = (
        _explode_category_scopes(purchases)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("bought"))
    )
    customer_scopes = materialize(lookup(customer_scopes, scope_stats, ["shelf"]))
    prior, total_purchases = _estimate_prior_strength(customer_scopes, scope_stats)

    # Candidates from the global scope are scored without the customer's category preference. If that underestimates
    # a product, it is either also a candidate in its category scope, or that scope has `top_n` better products.
    is_global = F.col("shelf") == _ALL_PRODUCTS
    category_affinity = F.when(is_global, 0.0).otherwise(
        F.col("bought") / F.col("shelf_buyers")
    )
    customer_totals = customer_scopes.filter(is_global).select(
        "customer_id", F.col("bought").alias("all_bought")
    )
    weighted_scopes = lookup(customer_scopes, customer_totals, ["customer_id"]).select(
        "customer_id",
        "shelf",
        "first_slot",
        F.least("last_slot", F.col("first_slot") + F.col("bought") + top_n - 1).alias(
            "reach"
        ),
        (
            (category_affinity + prior / total_purchases)
            / (F.col("all_bought") + prior)
        ).alias("weight"),
    )
    candidates = materialize(
        _get_candidate_slots(purchases, rankings, weighted_scopes, top_n)
    )
    # Candidates take only a few bytes on disk, so partitioning by file size would put tens of millions in one task.
    num_partitions = max(
        estimate_task_count(candidates),
        fact.sparkSession.sparkContext.defaultParallelism,
    )
    scored = (
        salted_lookup(candidates, rankings, ["slot"])
        .repartition(num_partitions, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(F.col("buyers") * F.col("weight")).alias("score"),
            F.bool_or("is_bought").alias("is_bought"),
        )
        .filter(~F.col("is_bought"))
    )
    recommendations = top_n_per_key(
        scored, ["customer_id"], [F.desc("score"), "product_id"], top_n, "rank"
    )
    return recommendations.select("customer_id", "rank", "product_id", "score")


def _explode_category_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("category", F.lit(_ALL_PRODUCTS))))


def _estimate_prior_strength(
    customer_scopes: DataFrame, scope_stats: DataFrame
) -> tuple[float, int]:
    """Return the prior strength, as a pseudo-count of purchases, and the total number of purchases.

    Two purchases by one customer share a category more often than two by different customers. Loyalty measures
    that excess. Customers are weighted equally, so a high-volume walk-in account cannot dominate the estimate.
    """
    is_category = F.col("shelf") != _ALL_PRODUCTS
    buyers = F.col("shelf_buyers").cast("double")
    total_purchases, sum_squares = (
        scope_stats.filter(is_category)
        .agg(F.sum(buyers), F.sum(buyers * buyers))
        .first()
    )
    match_rate = F.try_divide(
        F.sum(_count_ordered_pairs(F.col("bought"))),
        _count_ordered_pairs(F.sum("bought")),
    )
    observed = (
        customer_scopes.filter(is_category)
        .groupBy("customer_id")
        .agg(match_rate.alias("alike"))
        .agg(F.avg("alike"))
        .first()[0]
    )
    expected = sum_squares / total_purchases**2 if total_purchases else 1.0
    loyalty = (
        (observed - expected) / (1 - expected)
        if observed is not None and expected < 1
        else 0.0
    )
    return (
        1 / min(max(loyalty, _LOYALTY_MARGIN), 1 - _LOYALTY_MARGIN) - 1,
        total_purchases or 1,
    )


def _count_ordered_pairs(item_count: Column) -> Column:
    return item_count.cast("double") * (item_count - 1)


def _get_candidate_slots(
    purchases: DataFrame, rankings: DataFrame, scopes: DataFrame, top_n: int
) -> DataFrame:
    """Return candidate slots that cover the first `top_n` unpurchased products for each customer and scope.

    These fall within the first `bought + top_n` slots, each at most `top_n` after the start of the scope or after
    a purchased slot. Each purchase therefore adds a bounded number of candidates, even for very large accounts.
    """
    purchased = salted_lookup(
        purchases.drop("category"),
        rankings.select("product_id", "shelf", "slot"),
        ["product_id"],
    )
    joined = salted_lookup(
        purchased,
        scopes,
        ["customer_id", "shelf"],
        counted=_explode_category_scopes(purchases),
    )
    purchased_in_range = joined.filter("slot <= reach").withColumnRenamed(
        "slot", "start"
    )
    range_starts = union_by_name(
        [purchased_in_range, scopes.withColumn("start", F.col("first_slot") - 1)]
    )
    slot_range = F.sequence(
        F.greatest("start", "first_slot"), F.least("reach", F.col("start") + top_n)
    )
    candidates = range_starts.withColumn("slot", F.explode(slot_range))
    return candidates.selectExpr(
        "customer_id", "slot", "weight", "slot = start AS is_bought"
    )
