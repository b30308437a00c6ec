import pytest

from tests.support import collect_sorted_rows
from tillhouse.operators.flatten import explode_with_position, flatten
from tillhouse.plans import cleaning
from tillhouse.plans.feeds import Feed, Field


def test_sibling_arrays_produce_cross_product_and_empty_array_keeps_row(spark):
    nested_df = spark.sql(
        "SELECT array(1, 2) a, array('x', 'x', NULL) b, slice(array(0), 1, 0) c"
    )
    assert collect_sorted_rows(flatten(nested_df)) == [
        (a, b, None) for a in (1, 2) for b in (None, "x", "x")
    ]


def test_flatten_handles_deep_nesting_and_special_characters_in_names(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', array(array(named_struct('d`', 5)))) `a z`, 1 id, map('k', 2) m"
    )
    flat_df = flatten(nested_df)
    assert flat_df.columns == ["id", "m", "a z_b.c_d`"]
    assert flat_df.first()[2] == 5
    assert flatten(flat_df) is flat_df


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(spark.sql("SELECT named_struct('b', 1) a, 2 A_B"))


def test_explode_preserves_positions_around_null_elements(spark):
    nested_df = spark.sql(
        "SELECT array(named_struct('n', 5), NULL, named_struct('n', NULL)) items, array(1, 2) other"
    )
    exploded_df = explode_with_position(nested_df, "items", "place")
    assert collect_sorted_rows(exploded_df, "place", "items_n", "other") == [
        (1, 5, (1, 2)),
        (3, None, (1, 2)),
    ]


def test_cast_records_explodes_only_arrays_referenced_by_feed_fields(spark):
    nested_df = spark.sql(
        "SELECT array(named_struct('n', 5), named_struct('n', 6)) line_items, array(1, 2, 3) coupons"
    )
    feed = Feed("shop", fields=(Field("units", "int", source="line_items_n"),))
    assert collect_sorted_rows(cleaning.cast_records(nested_df, feed)) == [(5,), (6,)]
