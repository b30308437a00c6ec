"""Validate reports that have no reference SQL query against exact results computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.support import (
    collect_sorted_rows,
    run_duckdb_query,
    run_named_query,
    parse_utc,
)
from tillhouse.plans.feeds import EXCHANGE_RATES, SALES_FEEDS
from tillhouse.queries import quality
from tillhouse.reports import currency, estimates, feed_quality
from tillhouse.sources.literals import create_literal_df


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request, datasets) -> str:
    return datasets[request.param]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_profile(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.feed_column_profile(spark, folder))
    }
    assert len(profile) == 21
    for feed in SALES_FEEDS:
        _, rows = run_duckdb_query(
            folder, f"SELECT {', '.join(feed.columns)} FROM raw_{feed.name}"
        )
        for index, name in enumerate(feed.columns):
            values = [row[index] for row in rows if row[index]]
            lengths = list(map(len, values))
            *exact_stats, approx_distinct = profile[feed.name, name]
            assert exact_stats == [
                len(rows),
                len(rows) - len(values),
                min(lengths, default=None),
                max(lengths, default=None),
            ]
            assert is_close(approx_distinct, len(set(values)))


def test_registry_conformance(spark, datasets):
    folder = datasets["awkward"]
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(quality.registry_conformance(spark, folder))
    }
    ids = run_named_query(folder, "typed_orders", "delivered.order_id", "order_id")
    assert actual.pop(("orders", "order_date", "timestamp"))[0] == "mismatch"
    assert {
        key: result
        for key, result in actual.items()
        if result != ("unregistered", None)
    } == {
        ("orders", "order_id", "bigint"): (
            "mismatch",
            sum(bool(raw_id) and parsed_id is None for raw_id, parsed_id in ids),
        ),
        ("orders", "order_id", "int"): (
            "mismatch",
            sum(bool(raw_id) and parsed_id != -3 for raw_id, parsed_id in ids),
        ),
        ("orders", "store_code", "string"): ("ok", 0),
        ("orders", "Quantity", "int"): ("missing", None),
        ("orders", "seq", "bigint"): ("missing", None),
        ("products", "brand", None): ("unknown_type", None),
        ("products", "cost_price", "DECIMAL(10,2)"): ("unknown_type", None),
        ("customers", None, "int"): ("missing", None),
    }
    assert len(actual) == 8 + 16


def test_delivery_anomalies_account_for_weekly_seasonality(spark):
    monday = parse_utc("2025-01-06 02:00")
    daily_counts = {day: 10 if day % 7 < 5 else 0 for day in range(40)} | {
        9: 0,
        29: 0,
        31: 3,
        32: 31,
        35: 30,
    }
    landing_times = [
        (monday + timedelta(day),)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    anomalies_df = feed_quality.delivery_anomalies(
        {"rates": create_literal_df(spark, landing_times, "landed_at timestamp")}
    )
    assert collect_sorted_rows(anomalies_df, "landing_date", "anomaly") == [
        (date(2025, 2, 4), "missing"),
        (date(2025, 2, 6), "low"),
        (date(2025, 2, 7), "high"),
    ]


def test_delivery_anomalies_report_every_missing_day_for_long_outage_and_stopped_feed(
    spark,
):
    timestamps = [parse_utc("2025-01-06 02:00") + timedelta(day) for day in range(100)]
    gaps_by_feed = {"dead": timestamps[60:], "paused": timestamps[40:61]}
    feeds = {
        name: create_literal_df(
            spark, zip(set(timestamps) - set(gap)), "landed_at timestamp"
        )
        for name, gap in gaps_by_feed.items()
    }
    expected = [
        (name, timestamp.date(), "missing")
        for name, gap in gaps_by_feed.items()
        for timestamp in gap
    ]
    assert (
        collect_sorted_rows(
            feed_quality.delivery_anomalies(feeds),
            "source_name",
            "landing_date",
            "anomaly",
        )
        == expected
    )


def assert_hot_keys(actual: list[tuple], columns: dict[str, list]) -> None:
    for name, values in columns.items():
        exact_counts, row_count = Counter(
            value for value in values if value is not None
        ), len(values)
        estimated_counts = {
            key: estimate for column, key, estimate in actual if column == name
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * row_count
        } <= estimated_counts.keys()
        for key, estimate in estimated_counts.items():
            assert (
                exact_counts[key] >= 0.005 * row_count
                and abs(estimate - exact_counts[key]) <= 0.002 * row_count + 1
            )


def test_hot_keys(spark, folder):
    ids = run_named_query(folder, "typed_orders", "customer_id", "product_id")
    columns = {
        "customer_id": [row[0] for row in ids],
        "product_id": [row[1] for row in ids],
    }
    assert_hot_keys(
        collect_sorted_rows(quality.approx_hot_keys(spark, folder)), columns
    )


def test_hot_keys_when_cardinality_far_exceeds_counter_capacity(spark):
    df = spark.range(0, 300_000, 1, 7).selectExpr(
        "int(CASE WHEN id % 100 < 40 THEN -(id % 100) ELSE id END) AS key"
    )
    values = [-(i % 100) if i % 100 < 40 else i for i in range(300_000)]
    assert_hot_keys(
        collect_sorted_rows(estimates.estimate_hot_keys(df, ["key"])), {"key": values}
    )


def assert_quantiles(actual: list[tuple], sales: list[tuple]) -> None:
    assert [row[0] for row in actual] == sorted({category for category, _ in sales})
    for category, order_count, min_amount, *quantiles, max_amount in actual:
        amounts = sorted(
            amount for sale_category, amount in sales if sale_category == category
        )
        assert (order_count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for estimate, quantile in zip(quantiles, estimates.QUANTILES.values()):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * order_count) <= 0.001 * order_count + 1
                for rank in ranks
            )


def test_quantiles_are_observed_amounts_even_beyond_double_precision(spark):
    rng = random.Random(2)
    upper_bounds = (("small", 10**6), ("huge", 10**19)) * 6000
    sales = [
        (category, Decimal(rng.randrange(1, cents)) / 100)
        for category, cents in upper_bounds
    ]
    fact_df = create_literal_df(
        spark, sales, "category string, sales_amount decimal(22,2)"
    )
    assert_quantiles(
        collect_sorted_rows(estimates.order_value_quantiles(fact_df)), sales
    )


@pytest.mark.parametrize(
    ("revenue", "rate"),
    [("0.01", "0.499999"), ("0.01", "0.5"), ("98765432109876543210.99", "123.456789")],
)
def test_converted_revenue_is_exact_to_the_cent(spark, revenue, rate):
    daily_df = create_literal_df(
        spark,
        [(date(2025, 1, 2), Decimal(revenue))],
        "order_date date, total_revenue decimal(33,2)",
    )
    schema = ", ".join(f"{name} string" for name in EXCHANGE_RATES.columns)
    rates_df = create_literal_df(spark, [("USD", "2025-01-01", rate)], schema)
    with localcontext(prec=60):
        expected = (Decimal(revenue) * Decimal(rate)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    converted = dict(
        collect_sorted_rows(
            currency.revenue_in_currencies(daily_df, rates_df), "currency", "revenue"
        )
    )
    assert converted == {
        "AED": expected,
        "EUR": None,
        "GBP": None,
        "INR": None,
        "JPY": None,
    }
