"""The control tables that configure the jobs, and the audit tables that the jobs write."""

import logging
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from itertools import starmap, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.functions import convert
from tillhouse.operators.rules import ALL_RULES, STANDARD_RULES, Rule
from tillhouse.plans.feeds import RETAIL_FEEDS, Feed, Field
from tillhouse.run import in_parallel
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import Store, Table

LAYER = "control"
SCHEMAS = {
    "source_config": "source_name string, source_path string, file_format string, target_table string, "
    "load_type string, is_active string",
    "schema_registry": "source_name string, column_name string, expected_datatype string, target_name string, "
    "parse_expression string, is_key boolean, is_required boolean, date_patterns string",
    "quality_rules": "rule_id bigint, table_name string, column_name string, rule_name string, rule_value string",
    "source_marks": "source_name string, last_processed_file string, last_processed_timestamp timestamp, "
    "watermark_value timestamp",
    "load_log": "run_id string, job_name string, source_name string, source_path string, file_format string, "
    "target_table string, status string, records_processed bigint, execution_time timestamp, error_message string",
    "run_audit": "run_id string, job_name string, start_time timestamp, end_time timestamp, status string, "
    "records_processed bigint, last_step string",
    "error_log": "run_id string, job_name string, source_name string, error_time timestamp, error_message string",
}

# Sources, registered columns and rules are maintained manually and collected to the driver to build plans.
CONFIG_TABLES = ("source_config", "schema_registry", "quality_rules")
MAX_ENTRIES = 100_000
# Registered types that only need Spark's built-in cast.
_PLAIN_TYPES = ("boolean", "tinyint", "smallint", "float", "double")

log = logging.getLogger(__name__)


class Source(NamedTuple):
    """A source's name, landing path and format, and its target table name in every layer."""

    name: str | None
    path: str | None
    file_format: str | None
    target: str | None


@dataclass(frozen=True)
class Configuration:
    """The entries of the three manually maintained control tables."""

    source_config: tuple[Row, ...] = ()
    schema_registry: tuple[Row, ...] = ()
    quality_rules: tuple[Row, ...] = ()

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Configuration":
        """Build from the distinct rows of DataFrames keyed by control table name. Missing columns are null."""
        entries = in_parallel(
            spark, lambda name: collect_entries(tables[name], name), tables
        )
        return cls(**dict(zip(tables, entries)))

    @classmethod
    def from_entries(cls, **tables: Collection[tuple]) -> "Configuration":
        """Build from distinct tuples in each control table's column order. Trailing columns may be omitted."""
        return cls(**{name: _as_entries(rows, name) for name, rows in tables.items()})

    @classmethod
    def stored(cls, store: Store) -> "Configuration":
        return cls.from_frames(
            store.spark, **{name: table(store, name).read() for name in CONFIG_TABLES}
        )

    @classmethod
    def retail(cls, load_type: str = "full") -> "Configuration":
        """Configure the four retail feeds, which land in `landing/<name>`, with their columns and rules."""
        feeds = RETAIL_FEEDS.values()
        rules = [
            (feed.name, rule.column, rule.name, rule.value)
            for feed in feeds
            for rule in feed.rules
        ]
        types = {
            (feed.name, field.name): field.data_type
            for feed in feeds
            for field in feed.fields
        }
        return cls.from_entries(
            source_config=[
                (
                    feed.name,
                    f"landing/{feed.name}",
                    "json" if feed.json_objects else "csv",
                    feed.name,
                    load_type,
                    "Y",
                )
                for feed in feeds
            ],
            schema_registry=[
                (feed.name, name, types.get((feed.name, name), "string"))
                for feed in feeds
                for name in feed.delivered_columns
            ],
            quality_rules=[
                (rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)
            ],
        )

    def active_sources(self) -> list[Source]:
        """Return the distinct sources whose `is_active` flag is exactly `Y`."""
        return list(
            dict.fromkeys(
                Source(*entry[:4])
                for entry in self.source_config
                if entry.is_active == "Y"
            )
        )

    def is_incremental(self, source: Source) -> bool:
        """Return whether the source is configured for incremental merges rather than a full refresh."""
        return all(
            entry.load_type == "incremental"
            for entry in self.source_config
            if entry[:4] == source
        )

    def feed(self, name: str, enforced_rules: Collection[str] = STANDARD_RULES) -> Feed:
        """Build a source's feed with its configured rules of the types in `enforced_rules`, ordered by `rule_id`.

        The schema registry defines the columns of a custom source. Retail feeds have built-in columns and only use
        entries with a `target_name`, which add a column or remap a built-in one. A custom source always has all
        its rules enforced.
        """
        feed = RETAIL_FEEDS.get(name, Feed(name))
        registry_entries = [
            entry
            for entry in self.schema_registry
            if entry.source_name == name
            and entry.column_name
            and (entry.target_name or not feed.fields)
        ]
        by_name = {
            entry.target_name or entry.column_name: entry for entry in registry_entries
        }
        fields = {
            field.name: field
            for field in (*feed.fields, *starmap(_registered_field, by_name.items()))
        }
        keys = [target for target, entry in by_name.items() if entry.is_key]
        required = [target for target, entry in by_name.items() if entry.is_required]
        source_rules = sorted(
            (rule for rule in self.quality_rules if rule.table_name == name),
            key=_rule_sort_key,
        )
        rule_names = enforced_rules if name in RETAIL_FEEDS else ALL_RULES
        return replace(
            feed,
            fields=tuple(fields.values()),
            keys=tuple(dict.fromkeys((*feed.keys, *keys))),
            required=tuple(dict.fromkeys((*feed.required, *required))),
            rules=tuple(
                dict.fromkeys(
                    as_rule(entry)
                    for entry in source_rules
                    if entry.rule_name in rule_names
                )
            ),
        )


def table(store: Store, name: str) -> Table:
    return store.table(LAYER, name)


def as_rule(entry: Row) -> Rule:
    return Rule(entry.column_name, entry.rule_name, entry.rule_value, entry.rule_id)


def collect_entries(df: DataFrame, name: str) -> tuple[Row, ...]:
    """Collect the distinct rows of a configuration DataFrame, cast to the named control table's schema."""
    columns = df.columns
    casts = [
        f"CAST({column if column in columns else 'NULL'} AS {dtype})"
        for column, dtype in _column_types(name).items()
    ]
    rows = df.selectExpr(*casts).take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        rows = df.selectExpr(*casts).distinct().take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"{name} has more than {MAX_ENTRIES} entries")
    return _as_entries(rows, name)


def append_entries(store: Store, name: str, rows: Collection[tuple]) -> DataFrame:
    """Append rows, given in column order, to a control or audit table as one file."""
    return table(store, name).append(
        create_literal_df(store.spark, rows, SCHEMAS[name]).coalesce(1)
    )


def set_up(store: Store, configuration: Configuration) -> None:
    """Create the control and audit tables and insert missing entries, with an empty watermark per source.

    Existing rows are never modified, so this is idempotent and can also be used to register a new source.
    """

    def seed_table(name: str) -> None:
        target = table(store, name)
        exists = target.exists()
        if name == "source_marks":
            entries = [
                (entry.source_name,)
                for entry in configuration.source_config
                if entry.source_name is not None
            ]
            tracked_sources = (
                collect_entries(target.read().select("source_name").distinct(), name)
                if exists
                else ()
            )
            existing_entries = {(entry.source_name,) for entry in tracked_sources}
        else:
            entries = getattr(configuration, name, ())
            existing_entries = (
                set(collect_entries(target.read(), name))
                if entries and exists
                else set()
            )
        missing_entries = [
            entry for entry in dict.fromkeys(entries) if entry not in existing_entries
        ]
        if missing_entries or not exists:
            append_entries(store, name, missing_entries)

    in_parallel(store.spark, seed_table, SCHEMAS)


def reconfigure(store: Store, configuration: Configuration) -> None:
    """Overwrite all sources, registered columns and rules to update or remove entries. Keep watermarks and logs."""
    for name in CONFIG_TABLES:
        table(store, name).replace(
            create_literal_df(
                store.spark, getattr(configuration, name), SCHEMAS[name]
            ).coalesce(1)
        )
    set_up(store, configuration)


def _column_types(name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[name].split(", "))


def _as_entries(rows: Iterable[tuple], name: str) -> tuple[Row, ...]:
    return tuple(
        dict.fromkeys(
            Row(**dict(zip_longest(_column_types(name), row))) for row in rows
        )
    )


def _rule_sort_key(entry: Row) -> tuple:
    return entry.rule_id is None, entry.rule_id or 0


def _registered_field(name: str, entry: Row) -> Field:
    patterns = convert.date_patterns(entry.date_patterns)
    if entry.date_patterns and not patterns:
        log.warning(
            "%s.%s: unusable date patterns %s",
            entry.source_name,
            entry.column_name,
            entry.date_patterns,
        )
    return Field(
        name,
        _registered_type(entry),
        entry.column_name,
        entry.parse_expression,
        patterns,
    )


def _registered_type(entry: Row) -> str | None:
    """Return the normalised registered type. If it is missing or unknown, return None to keep the source type."""
    data_type = re.sub(r"\s", "", entry.expected_datatype or "").lower()
    if convert.is_supported_type(data_type) or data_type in _PLAIN_TYPES:
        return data_type
    if data_type:
        log.warning(
            "%s.%s: unknown type %s, keeping it as delivered",
            entry.source_name,
            entry.column_name,
            data_type,
        )
    return None
