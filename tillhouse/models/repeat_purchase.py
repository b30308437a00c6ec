"""Predict repeat purchase probability using logistic regression on recency, frequency and spend (RFM)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# The training objective is mean log loss plus this coefficient times the sum of squared weights.
L2_PENALTY = 0.005


def predict_purchase_probabilities(
    fact: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's probability of ordering within `horizon_days` after the fact table's latest date.

    The model trains on the most recent horizon, with features as of its start and a label for whether an order
    followed. The probability is null if there is no training data, and equals the label if there is only one class.
    """
    sales = materialize(
        fact.select(
            "customer_id", F.unix_date("order_date").alias("day"), "sales_amount"
        )
    )
    latest_day = sales.agg(F.max("day")).first()[0] or 0
    cutoff = latest_day - horizon_days
    customers = materialize(
        sales.groupBy("customer_id").agg(
            _features_as_of(latest_day).alias("features"),
            _features_as_of(cutoff).alias("earlier_features"),
            (F.min("day") <= cutoff).alias("was_customer"),
            (F.max("day") > cutoff).cast("double").alias("label"),
        )
    )
    training_df = customers.filter("was_customer").selectExpr(
        "earlier_features AS features", "label"
    )
    return customers.select("customer_id", _fit(training_df).alias("buy_probability"))


def _features_as_of(day: int) -> Column:
    """Aggregate a customer's sales up to and including `day` into log-transformed recency, order count and spend."""
    in_window = F.col("day") <= day
    recency = day - F.max(F.when(in_window, F.col("day")))
    spend = F.sum(F.when(in_window, F.col("sales_amount")))
    return F.array(F.log1p(recency), F.log1p(F.count_if(in_window)), F.log1p(spend))


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over `features`."""
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label).cast("double")
    # MLlib halves the L2 penalty, and by default applies it to the weights of standardized features.
    estimator = LogisticRegression(
        regParam=2 * L2_PENALTY, standardization=False, tol=1e-12, maxIter=200
    )
    model = estimator.fit(
        training_df.select(array_to_vector("features").alias("features"), "label")
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
