"""Models trained on sales and customer records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    forecast,
    identity,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.plans.feeds import CUSTOMERS
from tillhouse.queries.inputs import Inputs
from tillhouse.reports import sales


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by a shared email or phone, directly or transitively."""
    return identity.identity_clusters(Inputs(spark, data_dir).records(CUSTOMERS))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's trend and weekly seasonality, and forecast its revenue for the next four weeks."""
    return forecast.category_forecast(Inputs(spark, data_dir).fact())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        sales.customer_value(Inputs(spark, data_dir).fact())
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    return repeat_purchase.predict_purchase_probabilities(
        Inputs(spark, data_dir).fact()
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten products each customer is most likely to buy next, excluding past purchases."""
    return recommendations.recommend_products(Inputs(spark, data_dir).fact())
