from datetime import date

from tests.support import collect_sorted_rows, parse_utc
from tillhouse.operators import history
from tillhouse.operators.history import Dimension
from tillhouse.sources.literals import create_literal_df

SHOPS = Dimension("shop", attributes=("name", "city"), tracked=("city",))
HISTORY_SCHEMA = "shop bigint, name string, city string, effective_start timestamp, effective_end timestamp, is_current boolean"
JANUARY = parse_utc("2025-01-01")
FEBRUARY = parse_utc("2025-02-01")
MARCH = parse_utc("2025-03-01")


def test_scd2_merge_versions_only_tracked_changes_and_is_idempotent(spark):
    cities = {1: "Avon", 2: "Avon", 3: "Avon", 4: None, 5: None}
    history_df = create_literal_df(
        spark,
        [(shop, "old", city, JANUARY, None, True) for shop, city in cities.items()],
        HISTORY_SCHEMA,
    )
    updated_cities = {
        1: "Avon",
        2: "Brill",
        4: "Avon",
        5: None,
        6: "Avon",
        None: "Avon",
    }
    updates_df = create_literal_df(
        spark,
        [(*update, "new") for update in updated_cities.items()],
        "shop int, city string, name string",
    )
    expected = [
        (1, "old", "Avon", JANUARY, None, True),
        (2, "new", "Brill", FEBRUARY, None, True),
        (2, "old", "Avon", JANUARY, FEBRUARY, False),
        (3, "old", "Avon", JANUARY, None, True),
        (4, "new", "Avon", FEBRUARY, None, True),
        (4, "old", None, JANUARY, FEBRUARY, False),
        (5, "old", None, JANUARY, None, True),
        (6, "new", "Avon", FEBRUARY, None, True),
    ]
    merged_df = history.merge_updates(history_df, updates_df, SHOPS, FEBRUARY)
    assert collect_sorted_rows(merged_df) == expected
    assert (
        collect_sorted_rows(history.merge_updates(merged_df, updates_df, SHOPS, MARCH))
        == expected
    )
    assert history.find_invalid_histories(merged_df, "shop").isEmpty()


def test_as_of_lookup_falls_back_to_older_open_version_after_newer_one_expires(spark):
    versions = [
        (1, "", "Avon", JANUARY, None, True),
        (1, "", "Brill", FEBRUARY, MARCH, False),
    ]
    versions += [
        (1, "", "Cley", parse_utc("2025-02-10 08:00"), parse_utc("2025-02-11"), False)
    ]
    days = [
        date(2024, 12, 31),
        *(date(2025, *day) for day in ((1, 31), (2, 1), (2, 10), (2, 11), (3, 1))),
    ]
    lookup_keys_df = create_literal_df(
        spark, [(1, day) for day in days * 2], "shop int, day date"
    )
    result_df = history.attributes_as_of(
        create_literal_df(spark, versions * 2, HISTORY_SCHEMA),
        lookup_keys_df,
        SHOPS,
        "day",
    )
    assert collect_sorted_rows(result_df, "day", "city") == list(
        zip(days[1:], ["Avon", "Brill", "Brill", "Brill", "Avon"])
    )
