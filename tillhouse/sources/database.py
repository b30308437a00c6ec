"""Read SQL database tables over JDBC."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType, TimestampType

from tillhouse.functions.names import quoted
from tillhouse.operators.changes import filter_after_watermark

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")
_PARTITION_COLUMN_TYPES = NumericType | DateType | TimestampType

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` holds credentials and other JDBC options and is never logged."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    identifier_quote: str = '"'


@dataclass(frozen=True)
class TablePath:
    """A configured path such as `erp/items?mark=changed_at&split=item_id`. Both query parameters are optional.

    `mark` is the watermark timestamp column for incremental reads; `split` is the partition column for parallel reads.
    """

    database: str
    table: str
    mark: str | None = None
    split: str | None = None

    @classmethod
    def parse(cls, path: str) -> Self:
        location, _, query_string = path.partition("?")
        return cls(*location.partition("/")[::2], **dict(parse_qsl(query_string)))


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
    watermark: tuple[str, datetime] | None = None,
) -> DataFrame:
    """Read a table, optionally pushing down a filter for rows strictly after a (column, timestamp) `watermark`.

    Each connection reads a range of `partition_column`, by default the first non-constant numeric, date or timestamp
    column. Spark leaves the outer ranges unbounded and assigns nulls to the first, so no rows are lost or duplicated.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table} is not usable as the name of a database table")

    def read_jdbc(source: str, **options: object) -> DataFrame:
        jdbc_options = {
            "fetchsize": 10_000,
            **database.properties,
            **options,
            "url": database.url,
            "dbtable": source,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()

    def quote_identifier(name: str) -> str:
        quote = database.identifier_quote
        return quote + name.replace(quote, 2 * quote) + quote

    df = read_jdbc(table)
    where_clause = (
        f" WHERE {quote_identifier(watermark[0])} > {{ts '{watermark[1].astimezone():%Y-%m-%d %H:%M:%S}'}}"
        if watermark
        else ""
    )
    candidate_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _PARTITION_COLUMN_TYPES)
    ]
    for name in [partition_column] if partition_column else candidate_columns:
        bounds_sql = f"MIN({quote_identifier(name)}) AS lowest, MAX({quote_identifier(name)}) AS highest"
        lower_bound, upper_bound = read_jdbc(
            f"(SELECT {bounds_sql} FROM {table}{where_clause}) extremes"
        ).first()
        if lower_bound is not None and isinstance(
            df.schema[name].dataType, NumericType
        ):
            lower_bound = int(lower_bound)
            upper_bound = int(upper_bound)
        if lower_bound != upper_bound:
            partition_options = {
                "partitionColumn": name,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            df = read_jdbc(
                table, **partition_options, numPartitions=database.max_connections
            )
            break
    else:
        log.warning(
            "no column of %s divides its rows, so one connection reads them", table
        )
    return (
        filter_after_watermark(df, quoted(watermark[0]), watermark[1])
        if watermark
        else df
    )
