"""Shared input readers for the queries."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.plans import cleaning, gold
from tillhouse.plans.feeds import ORDERS, SALES_FEEDS, Feed
from tillhouse.run import in_parallel
from tillhouse.sources.datasets import read_table, stream_table
from tillhouse.sources.json_lines import parse_json_lines
from tillhouse.sources.tables import Store

# The default timestamp for history merges, and the landing-time cutoff of the stored gold tables.
MERGE_TIME = datetime(2026, 1, 2, tzinfo=UTC)
PUBLISH_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)


@dataclass(frozen=True, eq=False)
class Inputs:
    """Reader for the tables in a directory. `landed` is an optional predicate that filters the feed records."""

    spark: SparkSession
    folder: str
    landed: Column | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's records as they would appear in its bronze table."""
        raw = self.table(f"raw_{feed.name}")
        if self.landed is not None:
            raw = raw.filter(self.landed)
        if feed.json_objects:
            return parse_json_lines(
                raw, "json_line", feed.delivered_columns, feed.json_objects
            )
        return raw

    def stream(self, feed: Feed) -> DataFrame:
        return stream_table(self.spark, self.folder, f"raw_{feed.name}")

    def sales_records(self) -> dict[str, DataFrame]:
        return {feed.name: self.records(feed) for feed in SALES_FEEDS}

    def judged(self, feed: Feed) -> DataFrame:
        return cleaning.judged(self.records(feed), feed)

    def silver(self, feed: Feed) -> DataFrame:
        return cleaning.valid(self.records(feed), feed)

    def store_silver(self, store: Store, feeds: Iterable[Feed]) -> None:
        """Write only the silver tables, for jobs that read them from the store."""
        in_parallel(
            self.spark,
            lambda feed: store.table("silver", feed.name).replace(self.silver(feed)),
            feeds,
        )

    def fact(self, also: Sequence[str] = ()) -> DataFrame:
        return gold.fact_orders(
            *map(self.silver, SALES_FEEDS),
            also,
            cleaning.cast_records(self.records(ORDERS), ORDERS),
        )
