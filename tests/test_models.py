"""Validate the models against brute-force NumPy and Python implementations and on held-out sales."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.models import forecast, recommendations, repeat_purchase, segments
from tillhouse.operators.components import connected_components
from tillhouse.queries import models
from tillhouse.sources.literals import create_literal_df

SALES_SCHEMA = (
    "customer_id int, category string, order_date date, sales_amount decimal(22,2)"
)
CUSTOMER_VALUE_SCHEMA = "customer_id int, recency_days int, total_orders bigint, total_revenue decimal(33,2)"
PURCHASES_SCHEMA = "customer_id int, product_id int, category string"
FIRST_DAY = date(2025, 1, 1)


@pytest.fixture(params=["given", "awkward"])
def folder(request, datasets) -> str:
    return datasets[request.param]


def make_sales(spark, days_by_customer: dict[int, list[int]]):
    order_dates = [
        (customer, FIRST_DAY + timedelta(offset))
        for customer, offsets in days_by_customer.items()
        for offset in offsets
    ]
    sales = [(customer, "Home", day, Decimal(5)) for customer, day in order_dates]
    return create_literal_df(spark, sales, SALES_SCHEMA)


@pytest.mark.parametrize(
    "query",
    [
        models.category_revenue_forecast,
        models.customer_segments,
        models.repeat_purchase_model,
        models.product_recommendations,
    ],
)
def test_models_return_no_rows_for_empty_sales(spark, datasets, query):
    assert query(spark, datasets["empty"]).collect() == []


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    groups = [range(300), range(1000, 1500), range(2000, 2005)]
    edges = [(node, node + 1) for node in groups[0][:-1]] + [
        (1200, node) for node in groups[1]
    ]
    edges += [(node, 2000 + (node + 1) % 5) for node in groups[2]] * 2
    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        (tuple(group),) for group in groups
    ]


def test_forecast_requires_two_weeks_of_history(spark):
    assert forecast.category_forecast(make_sales(spark, {1: [0, 12]})).count() == 0
    assert forecast.category_forecast(make_sales(spark, {1: [0, 13]})).count() == 28


def assert_good_segments(rows: list[tuple]) -> None:
    rows = sorted(rows, key=lambda row: (row[3], row[0]))
    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (log_features - log_features.mean(0)) / np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(0), np.inf
    )
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    distances = np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(5)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_distances <= distances.min(1) + 1e-12) >= 0.98
    assert (
        assigned_distances.sum()
        <= sum(
            ((quintile - quintile.mean(0)) ** 2).sum()
            for quintile in np.array_split(points, 5)
        )
        + 1e-9
    )


def test_all_segments_are_used_when_most_customers_have_identical_features(spark):
    values = [(i, 3, 1, Decimal(max(i - 880, 1))) for i in range(1000)]
    assert_good_segments(
        collect_sorted_rows(
            segments.customer_segments(
                create_literal_df(spark, values, CUSTOMER_VALUE_SCHEMA)
            )
        )
    )


def test_fewer_distinct_feature_vectors_than_segments(spark):
    values = [(i, 3, 1, Decimal(1 + i % 2)) for i in range(7)]
    actual = collect_sorted_rows(
        segments.customer_segments(
            create_literal_df(spark, values, CUSTOMER_VALUE_SCHEMA)
        ),
        "total_revenue",
        "segment",
    )
    assert len(actual) == 7 and len(set(actual)) == 2


@pytest.mark.parametrize(
    ("days", "probability"),
    [({1: [0], 2: [89]}, None), ({1: [0], 2: [90]}, 0.0), ({1: [0, 1], 2: [90]}, 1.0)],
)
def test_purchase_probabilities_with_fewer_than_two_training_classes(
    spark, days, probability
):
    assert collect_sorted_rows(
        repeat_purchase.predict_purchase_probabilities(make_sales(spark, days))
    ) == [(1, probability), (2, probability)]


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark):
    rng = random.Random(4)
    training_rows, held_out = [], {}
    for customer in range(400):
        weights = [
            (10 if product % 8 == customer % 8 else 1) / (1 + product // 8)
            for product in range(240)
        ]
        held_out[customer], *purchased = dict.fromkeys(
            rng.choices(range(240), weights, k=9)
        )
        training_rows += [
            (customer, product, f"category {product % 8}") for product in purchased
        ]
    recommendations_df = recommendations.recommend_products(
        create_literal_df(spark, training_rows, PURCHASES_SCHEMA)
    )
    recommended = collect_sorted_rows(recommendations_df, "customer_id", "product_id")

    purchased_pairs = {purchase[:2] for purchase in training_rows}
    best_sellers = [
        product
        for product, _ in Counter(
            product for _, product in purchased_pairs
        ).most_common()
    ]
    baseline_hits = sum(
        product
        in [
            candidate
            for candidate in best_sellers
            if (customer, candidate) not in purchased_pairs
        ][:10]
        for customer, product in held_out.items()
    )
    assert len(set(recommended) & set(held_out.items())) > 1.3 * baseline_hits


def test_partition_count_scales_with_candidate_count_before_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins.ROWS_PER_TASK", 10, raising=False)
    purchases = [
        (customer, (customer + offset) % 20, "one")
        for customer in range(40)
        for offset in range(3)
    ]
    plan = (
        recommendations.recommend_products(
            create_literal_df(spark, purchases, PURCHASES_SCHEMA)
        )
        ._jdf.queryExecution()
        .executedPlan()
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_id\S+ product_id\S+ (\d+)\), REPARTITION",
        plan.toString(),
    )
    assert int(num_partitions) > 80
