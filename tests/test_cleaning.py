"""Tests for deduplication and data quality validation. All names and contact details are synthetic."""

import pytest
from pyspark.sql.types import IntegerType, StringType

from tests.support import (
    get_executed_plan,
    write_landing_file,
    records,
    collect_sorted_rows,
)
from tillhouse import Run
from tillhouse.operators import rules
from tillhouse.operators.rules import Rule
from tillhouse.plans import bronze, cleaning, silver
from tillhouse.plans.control import Source
from tillhouse.plans.feeds import CUSTOMERS, ORDERS, Feed


def order(seq, order_id, quantity="1", unit_price="1.00", order_date="2025-01-01"):
    return seq, order_id, "2000", "1", order_date, quantity, unit_price, "AVN01"


def customer(
    seq, updated_at, email="a@shop.example", phone="5550000001", customer_id="7"
):
    return seq, customer_id, "A", "B", email, phone, "Avon", "North", updated_at


def test_each_deduplicated_record_gets_one_validation_outcome(spark):
    expected = {
        ("1", "1.00", "2025-01-01"): ("valid", None, None, None),
        ("0", "1.00", "2025-01-01"): ("rejected", "quantity <= 0", None, None),
        ("-5", "-1.00", "2025-01-01"): ("rejected", "quantity <= 0", None, None),
        (None, "-1.00", "2025-01-01"): ("rejected", "unit_price <= 0", None, None),
        ("1", "0.004", "2025-01-01"): ("rejected", "unit_price <= 0", None, None),
        (None, None, "2025-01-01"): ("dropped", None, "undecided", "quantity"),
        ("1", "x", "2025-01-01"): ("dropped", None, "undecided", "unit_price"),
        ("-5", "1.00", "2026-99-99"): ("dropped", None, "required", "order_date"),
    }
    raw_df = records(
        spark,
        ORDERS,
        [order(seq, str(seq), *values) for seq, values in enumerate(expected)],
    )
    actual = collect_sorted_rows(
        cleaning.judged(raw_df, ORDERS), "seq", *rules.VALIDATION_COLUMNS
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_deduplication_keeps_first_order_even_if_invalid(spark):
    raw_rows = [
        order(2, "007"),
        order(1, " 7", quantity="0"),
        order(3, "8"),
        order(3, "8"),
    ]
    raw_rows += [order(4, None), order(5, "#9")]
    validated_df = cleaning.judged(records(spark, ORDERS, raw_rows), ORDERS)
    assert collect_sorted_rows(validated_df, "seq", "outcome") == [
        (1, "rejected"),
        (3, "valid"),
        (4, "dropped"),
    ]


@pytest.mark.parametrize(
    ("delivered", "survivor"),
    [
        (
            [customer(1, "2025-01-01"), customer(2, "2025-01-02", email=None)],
            (2, "rejected"),
        ),
        (
            [customer(2, "2025-01-01"), customer(1, "2025-01-01T02:00+02:00")],
            (1, "valid"),
        ),
        ([customer(1, None), customer(2, "1999-01-01")], (2, "valid")),
    ],
)
def test_deduplication_keeps_latest_customer_record(spark, delivered, survivor):
    assert collect_sorted_rows(
        cleaning.judged(records(spark, CUSTOMERS, delivered), CUSTOMERS),
        "seq",
        "outcome",
    ) == [survivor]


def test_camel_case_headers_need_no_configuration(store, landing):
    camel_case_header = (
        "seq",
        "OrderID",
        "CustomerID",
        "ProductID",
        "OrderDate",
        "Quantity",
        "UnitPrice",
        "StoreCode",
    )
    files = [
        ("1.csv", camel_case_header, order(1, "7")),
        ("2.csv", ("seq", *ORDERS.columns), order(2, "8")),
    ]
    for filename, header, record in files:
        write_landing_file(
            landing,
            f"in/{filename}",
            f"{','.join(header)}\n{','.join(map(str, record))}",
        )
        bronze_df = bronze.ingest(
            store, Source("orders", "in", "csv", "orders"), landing, Run()
        )
        assert cleaning.valid(bronze_df, ORDERS).count() == bronze_df.count()
    assert collect_sorted_rows(
        cleaning.valid(bronze_df, ORDERS), "order_id", "quantity"
    ) == [(7, 1), (8, 1)]


@pytest.mark.parametrize("name", ["Outcome", "processed_at"])
def test_source_column_colliding_with_audit_column_raises(spark, store, name):
    with pytest.raises(ValueError, match=name.lower()):
        silver.rebuild(store, Feed("calls"), spark.range(1).toDF(name), Run())


def test_phone_numbers_are_validated_on_raw_text(spark):
    phones = [
        "0000000001",
        "0000000001\n",
        " 0000000001",
        "000000001",
        "０００００００００１",
        "",
        None,
    ]
    raw_rows = [
        customer(seq, None, phone=phone, customer_id=str(seq))
        for seq, phone in enumerate(phones)
    ]
    feed = CUSTOMERS.with_rules(Rule("phone", "valid_phone"))
    assert collect_sorted_rows(
        cleaning.valid(records(spark, feed, raw_rows), feed), "phone"
    ) == [("0000000001",)]


def test_range_bounds_are_exact_and_inclusive(spark):
    raw_df = records(spark, ORDERS, [order(seq, str(2**53 + seq)) for seq in range(4)])
    feed = ORDERS.with_rules(
        Rule("order_id", "range", f"{2**53 + 1}..{2**53 + 2}"),
        Rule("unit_price", "range", "1e-400..1e400"),
    )
    assert collect_sorted_rows(cleaning.valid(raw_df, feed), "seq") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("rule", "data_type"),
    [
        (Rule("a", "known_domain", "Y"), StringType()),
        (Rule("a", "not_null"), None),
        (Rule("a", "greater_than", "0"), StringType()),
        (Rule("a", "date_format", "DD/MM/YYYY"), StringType()),
        *(
            (Rule("a", "greater_than", value), IntegerType())
            for value in (None, "", "tbd", "NaN", "0 OR true")
        ),
        *(
            (Rule("a", "range", value), IntegerType())
            for value in (None, "1", "1..", "..1", "1..2..3")
        ),
    ],
)
def test_invalid_rules_do_not_bind(rule, data_type):
    assert rules.bind_rule_to_type(rule, data_type) is None


def test_rebuild_overwrites_all_three_tables_and_preserves_schema_when_empty(
    spark, store
):
    run = Run()
    silver.rebuild(
        store,
        ORDERS,
        records(spark, ORDERS, [order(1, "1", "0"), order(2, "2", None)]),
        run,
    )
    assert collect_sorted_rows(
        store.read("reject", "orders"), "is_rejected", "processed_at"
    ) == [(True, run.at)]
    silver.rebuild(
        store, ORDERS.with_rules(), records(spark, ORDERS, [order(1, "1", "0")]), run
    )
    assert collect_sorted_rows(
        store.read("silver", "orders"), "seq", "is_rejected", "processed_at"
    ) == [(1, False, run.at)]
    for layer in ("reject", "dropped"):
        assert store.read(layer, "orders").isEmpty()
        assert {*ORDERS.columns, "reject_reason"} <= set(
            store.read(layer, "orders").columns
        )


def test_validation_evaluates_each_rule_once(spark):
    df = spark.range(2).selectExpr(
        "id", f"repeat('1', 9 + int(id)) AS {rules.text_column('phone')}"
    )
    validated_df = rules.apply_checks(
        df,
        [],
        [rules.bind_rule_to_type(Rule("phone", "valid_phone", "Y", 5), StringType())],
    )
    assert collect_sorted_rows(validated_df, "id", "outcome", rules.RULE_ID) == [
        (0, "rejected", 5),
        (1, "valid", None),
    ]
    assert get_executed_plan(validated_df).count("RLIKE") == 1
