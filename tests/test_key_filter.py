import re

import pytest

from tests.support import get_executed_plan, collect_sorted_rows, settings
from tillhouse.operators import joins, key_filter
from tillhouse.operators.changes import filter_by_batch_keys
from tillhouse.sources.literals import create_literal_df


@pytest.mark.parametrize("key_type", ["int", "decimal(10,0)"])
def test_large_key_set_filters_rows_exactly(spark, key_type):
    df = spark.range(6000).selectExpr(
        "nullif(id % 3000, 0) AS key", "string(id % 2) AS `a.b`", "id"
    )
    keys_df = df.filter("id % 3 = 0").selectExpr(
        f"CAST(key AS {key_type}) AS key", "`a.b`"
    )
    assert collect_sorted_rows(key_filter.with_keys(df, keys_df, few=False), "id") == [
        (n,) for n in range(0, 6000, 3)
    ]
    assert collect_sorted_rows(
        key_filter.without_keys(df, keys_df, few=False), "id"
    ) == [(n,) for n in range(6000) if n % 3]


def test_bloom_filter_limits_shuffle_when_batch_is_too_large_to_broadcast(
    spark, store, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stored_df = store.table("silver", "t").replace(spark.range(50_000))
    batch_df = spark.range(0, 50_000, 25)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(filter_by_batch_keys(stored_df, batch_df, ["id"]))
    assert re.search(
        r"Exchange hashpartitioning.*Filter.*BroadcastHashJoin.*FileScan",
        plan,
        re.DOTALL,
    )
    assert (
        2000 <= key_filter._split_by_bloom_filter(stored_df, batch_df)[0].count() < 2500
    )


def test_large_integer_key_set_filters_without_shuffle(spark):
    boundary_values = [
        -(2**63),
        -4097,
        -4096,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        4032,
        4095,
        4096,
        2**40,
        2**63 - 1,
    ]
    values = [None, *sorted({*boundary_values, *range(-5000, 9000, 7), 2**63 - 2})]
    df = create_literal_df(spark, enumerate(values * 2), "place int, `a.b` bigint")
    for keys in (
        [
            *boundary_values,
            *boundary_values,
            *range(-700, 700, 3),
            *range(5000, 9000, 135),
        ],
        [None, 2],
        [],
    ):
        keys_df = create_literal_df(spark, zip(keys), "`a.b` bigint")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            for filter_fn, keeps_matches in (
                (key_filter.with_keys, True),
                (key_filter.without_keys, False),
            ):
                filtered_df = filter_fn(df, keys_df, few=False)
                assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
                assert collect_sorted_rows(filtered_df) == [
                    row
                    for row in enumerate(values * 2)
                    if (row[1] in keys) == keeps_matches
                ]


def test_integer_keys_too_sparse_for_bitmap_still_filter_exactly(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(3000).selectExpr("xxhash64(id) AS key", "id")
    keys_df = df.filter("id % 3 = 0").select("key")
    assert key_filter.split_by_bitmap(df, keys_df) is None
    assert collect_sorted_rows(
        key_filter.without_keys(df, keys_df, few=False), "id"
    ) == [(n,) for n in range(3000) if n % 3]
