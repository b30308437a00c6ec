"""Tests for enforcing additional rules on existing tables. The orders are synthetic."""

from tests.support import records, collect_sorted_rows
from tillhouse import Run
from tillhouse.operators.rules import RULE_ID, Rule
from tillhouse.plans import cleaning, enforcement, silver
from tillhouse.plans.feeds import ORDERS


def test_only_keys_with_a_violating_record_are_deduplicated_again(
    spark, store, monkeypatch
):
    quantities = [
        (1, 50),
        (1, 2),
        (2, 2),
        (2, 50),
        *((order_id, 3) for order_id in range(3, 100)),
    ]
    rows = [
        (seq, str(key), "1", "1", "2025-01-01", str(quantity), "5", "S")
        for seq, (key, quantity) in enumerate(quantities)
    ]
    silver.rebuild(
        store,
        ORDERS,
        store.table("bronze", "orders").append(records(spark, ORDERS, rows)),
        Run(),
    )
    input_counts, dedupe = [], cleaning.first_per_key
    monkeypatch.setattr(
        cleaning,
        "first_per_key",
        lambda df, *args: input_counts.append(df.count()) or dedupe(df, *args),
    )
    enforcement._reject_invalid_rows(
        store, ORDERS.with_rules(Rule("quantity", "range", "1..10", 8)), Run()
    )
    assert collect_sorted_rows(store.read("reject", "orders"), "order_id", RULE_ID) == [
        (1, 8)
    ]
    assert collect_sorted_rows(store.read("silver", "orders"), "order_id") == [
        (order_id,) for order_id in range(2, 100)
    ]
    assert input_counts == [4]
