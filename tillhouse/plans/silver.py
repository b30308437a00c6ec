"""Silver layer: one typed row per key, routed by validation outcome to the silver, reject or dropped layer.

Together the three tables hold the deduplicated record for every key, so no key is silently lost and new records can
be merged incrementally without rereading bronze.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted, check_name_collisions
from tillhouse.operators.changes import DELETED, filter_by_batch_keys
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.rules import (
    DROPPED,
    REJECTED,
    RULE_ID,
    STANDARD_RULES,
    VALID,
    filter_by_outcome,
)
from tillhouse.plans import audit, cleaning
from tillhouse.plans.control import Configuration, Source
from tillhouse.plans.feeds import Feed
from tillhouse.run import Run, in_parallel
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import cached, materialize
from tillhouse.sources.tables import APPEND, SNAPSHOT, Store, in_small_tasks

OUTCOME_LAYERS = {VALID: "silver", REJECTED: "reject", DROPPED: "dropped"}

_RECONCILIATION_SCHEMA = (
    "source_name string, input_rows bigint, duplicate_rows bigint, dropped_rows bigint, rejected_rows bigint, "
    "valid_rows bigint"
)


def add_audit_columns(validated: DataFrame, run: Run) -> DataFrame:
    """Add `processed_at` and `is_rejected` to validated rows, plus a null rule id if that column is missing."""
    audit_columns = {
        "processed_at": F.lit(run.at),
        "is_rejected": F.expr(f"outcome = '{REJECTED}'"),
    }
    check_name_collisions([*validated.columns, *audit_columns])
    return validated.withColumns(
        audit_columns
        if RULE_ID in validated.columns
        else {RULE_ID: F.lit(None).cast("bigint"), **audit_columns}
    )


def replace_reject_table(
    store: Store, name: str, validated: DataFrame, run: Run
) -> DataFrame:
    """Overwrite only the named reject table, for quality checks that run separately from the main validation."""
    return store.table(OUTCOME_LAYERS[REJECTED], name).replace(
        filter_by_outcome(add_audit_columns(validated, run), REJECTED)
    )


def read_outcomes(store: Store, name: str) -> DataFrame | None:
    """Union a source's three outcome tables with an `outcome` column, or return None if none of them exists yet."""
    tables = {
        outcome: store.table(layer, name) for outcome, layer in OUTCOME_LAYERS.items()
    }
    dfs = [
        table.read().withColumn("outcome", F.lit(outcome))
        for outcome, table in tables.items()
        if table.exists()
    ]
    return union_by_name(dfs) if dfs else None


def append_to_tables(
    store: Store, name: str, validated: DataFrame, run: Run, batch_id: str | None = None
) -> None:
    """Append each validated row to the table for its outcome."""
    store.route(
        add_audit_columns(validated, run),
        "outcome",
        OUTCOME_LAYERS,
        name,
        APPEND,
        batch_id,
    )


def rebuild(
    store: Store, feed: Feed, records: DataFrame, run: Run, name: str | None = None
) -> None:
    """Overwrite data and schema of a feed's outcome tables from all its records. Empty tables keep their columns."""
    with in_small_tasks(records.sparkSession):
        store.route(
            add_audit_columns(cleaning.judged(records, feed), run),
            "outcome",
            OUTCOME_LAYERS,
            name or feed.name,
            SNAPSHOT,
        )


def merge_records(
    store: Store,
    feed: Feed,
    records: DataFrame,
    run: Run,
    batch_id: str | None = None,
    name: str | None = None,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> None:
    """Upsert records into a feed's outcome tables. The result matches a full `rebuild` regardless of batch order.

    Each incoming record is ranked against the existing record for its key, valid or not. If it ranks first, it is
    written to the table for its outcome and the superseded record is removed. If the merge is interrupted between
    tables, a retry completes it. Before any write, `on_changes` is called with the rows that are about to be upserted
    into or deleted from the silver table.
    """
    name = name or feed.name
    if not feed.keys:
        append_to_tables(store, name, cleaning.judged(records, feed), run, batch_id)
        return
    tables = {
        outcome: store.table(layer, name) for outcome, layer in OUTCOME_LAYERS.items()
    }
    if not (
        stored_outcomes := [
            outcome for outcome, table in tables.items() if table.exists()
        ]
    ):
        rebuild(store, feed, records, run, name)
        return

    def merge_changes(outcome: str) -> None:
        outcome_changes = changes.filter(F.col("outcome") == outcome).filter(
            f"NOT ({DELETED} AND outcome = _winning_outcome)"
        )
        tables[outcome].merge(
            outcome_changes.drop("outcome", "_winning_outcome"), feed.keys
        )

    def read_existing(outcome: str) -> DataFrame:
        return (
            tables[outcome]
            .near(incoming, feed.keys[0])
            .withColumn("outcome", F.lit(outcome))
        )

    with cached(add_audit_columns(cleaning.judged(records, feed), run)) as incoming:
        changes = materialize(
            _resolve_key_conflicts(
                union_by_name(map(read_existing, stored_outcomes)), incoming, feed
            )
        )
    if on_changes:
        on_changes(changes.filter(F.col("outcome") == VALID))
    in_parallel(store.spark, merge_changes, OUTCOME_LAYERS)


def refresh_active_sources(
    store: Store,
    run: Run,
    configuration: Configuration | None = None,
    enforced_rules: Collection[str] = STANDARD_RULES,
) -> None:
    """Rebuild every active source's outcome tables from its bronze table, applying the configured rules."""
    configuration = configuration or Configuration.stored(store)
    sources = loaded_sources(store, configuration)
    feeds = {
        source.target: configuration.feed(source.name, enforced_rules)
        for source in sources
    }
    in_parallel(
        store.spark,
        lambda name: rebuild(store, feeds[name], store.read("bronze", name), run, name),
        feeds,
    )
    audit.log_skipped_rules(store, run, configuration, feeds)


def loaded_sources(store: Store, configuration: Configuration) -> list[Source]:
    """Return the active sources that have a bronze table, keeping only the first source for each target."""
    bronze_tables = set(store.names("bronze"))
    by_target = {}
    for source in configuration.active_sources():
        if source.name is not None and source.target in bronze_tables:
            by_target.setdefault(source.target, source)
    return list(by_target.values())


def reconcile_row_counts(store: Store, inputs: dict[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate, dropped, rejected and valid row counts, which sum to `input_rows`."""

    def count_rows(name: str) -> tuple:
        valid, rejected, dropped = (
            store.read(layer, name).count() for layer in OUTCOME_LAYERS.values()
        )
        input_rows = inputs[name].count()
        return (
            name,
            input_rows,
            input_rows - dropped - rejected - valid,
            dropped,
            rejected,
            valid,
        )

    return create_literal_df(
        store.spark,
        in_parallel(store.spark, count_rows, inputs),
        _RECONCILIATION_SCHEMA,
    )


def _resolve_key_conflicts(
    existing: DataFrame, incoming: DataFrame, feed: Feed
) -> DataFrame:
    """Return incoming rows that rank first for their key, plus superseded existing rows flagged as `DELETED`."""
    matched = filter_by_batch_keys(existing, incoming, feed.keys)
    candidates = union_by_name(
        [
            incoming.withColumn(DELETED, F.lit(False)),
            matched.withColumn(DELETED, F.lit(True)),
        ]
    )
    sort_order = [*cleaning.dedupe_order(feed, incoming.columns), F.desc(DELETED)]
    window = Window.partitionBy(*map(quoted, feed.keys)).orderBy(*sort_order)
    rank_columns = {
        "_wins": F.row_number().over(window) == 1,
        "_winning_outcome": F.first("outcome").over(window),
    }
    changes = candidates.withColumns(rank_columns).filter(f"_wins != {DELETED}")
    return changes.select(*map(quoted, incoming.columns), DELETED, "_winning_outcome")
