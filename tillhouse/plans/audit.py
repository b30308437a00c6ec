"""Audit logging for loads, errors, runs and skipped rules."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.plans import cleaning, control
from tillhouse.plans.control import Configuration, Source
from tillhouse.plans.feeds import Feed
from tillhouse.run import Run, utc_now
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import Store, Table, JobCounter

SUCCESS, FAILED = "SUCCESS", "FAILED"
_SKIPPED_RULES_SCHEMA = f"run_id string, run_time timestamp, {control.SCHEMAS['quality_rules']}, cause string"


@dataclass(frozen=True)
class LoadResult:
    """The result of one attempt to load a source. `records` counts the rows written, even if the load later failed."""

    source: Source
    records: int
    ended_at: datetime
    error: str | None = None

    @property
    def status(self) -> str:
        return SUCCESS if self.error is None else FAILED


def format_error_message(error: BaseException) -> str:
    """Format an exception without line breaks or single quotes so that alerting tools can forward it."""
    return re.sub(
        r"\s+", " ", f"{type(error).__name__}: {error}".replace("'", "")
    ).strip()


def log_loads(store: Store, run: Run, job: str, loads: Sequence[LoadResult]) -> None:
    """Append one load log row per attempt, and an error log row per failure."""
    rows = [
        (
            run.id,
            job,
            *load.source,
            load.status,
            load.records,
            load.ended_at,
            load.error,
        )
        for load in loads
    ]
    appended_df = control.append_entries(store, "load_log", rows)
    if any(load.error for load in loads):
        log_errors(control.table(store, "error_log"), appended_df)


def log_errors(error_log: Table, load_log_df: DataFrame) -> DataFrame:
    """Append the failed loads that are not yet in the error log, and return the full error log."""
    failures_df = (
        load_log_df.filter(F.col("status") == FAILED)
        .distinct()
        .select(
            "run_id",
            "job_name",
            "source_name",
            F.col("execution_time").alias("error_time"),
            "error_message",
        )
    )
    error_log.append(
        failures_df.exceptAll(error_log.read()) if error_log.exists() else failures_df
    )
    return error_log.read()


def log_run(
    store: Store,
    run: Run,
    job: str,
    started_at: datetime,
    status: str,
    records: int,
    last_step: str | None,
):
    """Append a run's audit row with the current time as its end time. `last_step` is the last completed step."""
    control.append_entries(
        store,
        "run_audit",
        [(run.id, job, started_at, utc_now(), status, records, last_step)],
    )


def finished_run_counter(store: Store) -> JobCounter:
    """Return the counter of finished runs, including runs in which some sources failed to load."""
    return store.tally("runs")


def skipped_rules(store: Store) -> Table:
    return store.table("audit", "skipped_rules")


def log_skipped_rules(
    store: Store, run: Run, configuration: Configuration, feeds: Mapping[str, Feed]
) -> None:
    """Log each configured rule that was skipped when building the given silver tables, along with the reason."""
    processed_feeds = {
        feed.name: (store.table("silver", table).schema(), feed)
        for table, feed in feeds.items()
    }

    def get_reason(entry: Row) -> str | None:
        if entry.table_name not in processed_feeds:
            return "source_not_processed"
        rule, (schema, feed) = control.as_rule(entry), processed_feeds[entry.table_name]
        return cleaning.get_skip_reason(rule, schema, feed) or (
            None if rule in feed.rules else "not_enforced"
        )

    rows = [
        (run.id, run.at, *entry, reason)
        for entry in configuration.quality_rules
        if (reason := get_reason(entry))
    ]
    if rows or not skipped_rules(store).exists():
        skipped_rules(store).append(
            create_literal_df(store.spark, rows, _SKIPPED_RULES_SCHEMA).coalesce(1)
        )
