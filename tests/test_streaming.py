"""Streaming jobs match the batch results when input arrives in shuffled batches and a job fails between writes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    collect_sorted_rows,
    run_named_query,
    stop_before_writing,
)
from tillhouse import Run
from tillhouse.operators.history import find_invalid_histories
from tillhouse.plans.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import orders, silver

BATCHES = 3


@pytest.fixture
def folder(datasets) -> str:
    return datasets["awkward"]


@pytest.fixture
def feed_in_batches(spark, folder, tmp_path):
    """Run `job` twice per input batch: first with a failure injected before it writes `last_table`, then as a retry."""

    def run_batches(feed, job, last_table, after_batch=lambda result: None):
        name = f"raw_{feed.name}"
        table = pq.read_table(Path(folder, f"{name}.parquet"))
        indices = random.Random(7).sample(range(len(table)), len(table))
        (tmp_path / f"{name}.parquet").mkdir()
        for batch in range(BATCHES):
            pq.write_table(
                table.take(indices[batch::BATCHES]),
                tmp_path / f"{name}.parquet" / f"{batch}.parquet",
            )
            stream = stream_table(spark, str(tmp_path), name)
            with pytest.raises(SimulatedFailure), stop_before_writing(last_table):
                job(stream)
            after_batch(result := job(stream))
        return result

    return run_batches


def test_order_routing_matches_batch(store, folder, feed_in_batches):
    routed_df = feed_in_batches(
        ORDERS,
        lambda stream: orders.route_records(store, stream, Run()),
        store.table("reject", orders.RECORDS_TABLE),
    )
    rows = collect_sorted_rows(
        routed_df, "seq", *ORDERS.columns, "outcome", "reject_reason"
    )
    assert_same_rows(rows, run_named_query(folder, "stream_orders_gate"))


@pytest.mark.parametrize("feed", [ORDERS, CUSTOMERS], ids=lambda feed: feed.name)
def test_silver_upsert_matches_batch(store, folder, feed_in_batches, feed):
    silver_df = feed_in_batches(
        feed,
        lambda stream: silver.upsert_silver(store, feed, stream, Run()),
        store.table("reject", feed.name),
    )
    assert_same_rows(
        collect_sorted_rows(silver_df, *feed.columns, "seq"),
        run_named_query(folder, f"silver_{feed.name}"),
    )
    rejected_rows = collect_sorted_rows(
        store.read("reject", feed.name), "seq", "reject_reason"
    )
    assert_same_rows(
        rejected_rows,
        run_named_query(folder, f"reject_{feed.name}", "seq", "reject_reason"),
    )


def test_feed_metrics_match_batch(store, folder, feed_in_batches):
    metrics_table = store.table("monitoring", "order_feed")
    metrics_df = feed_in_batches(
        ORDERS, lambda stream: orders.update_feed_metrics(store, stream), metrics_table
    )
    assert_same_rows(
        collect_sorted_rows(metrics_df), run_named_query(folder, "stream_feed_monitor")
    )
