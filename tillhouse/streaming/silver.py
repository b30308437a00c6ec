"""Streaming upserts into silver tables."""

from pyspark.sql import DataFrame

from tillhouse.plans import silver
from tillhouse.plans.feeds import Feed
from tillhouse.run import Run
from tillhouse.sources.tables import Store
from tillhouse.streaming.drain import run_available_now


def upsert_silver(store: Store, feed: Feed, records: DataFrame, run: Run) -> DataFrame:
    """Merge each micro-batch into the feed's tables and return the silver table.

    Duplicates are detected no matter how late they arrive. Records are deduplicated against the stored tables,
    which avoids streaming state that would grow with every distinct key.
    """
    run_available_now(
        records,
        store.checkpoint(f"silver/{feed.name}"),
        lambda batch_df, batch_id: silver.merge_records(
            store, feed, batch_df, run, batch_id
        ),
    )
    return store.read("silver", feed.name)
