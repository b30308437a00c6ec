"""Bronze ingestion: append all landed data exactly once, with lineage columns and without validation."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.names import quoted
from tillhouse.operators.dedupe import union_by_name
from tillhouse.plans import audit, control, marks
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.cleaning import INGESTED_AT, LOAD_NO, RUN_ID
from tillhouse.plans.control import Configuration, Source
from tillhouse.plans.feeds import RETAIL_FEEDS, Feed
from tillhouse.run import Run, in_parallel, utc_now
from tillhouse.sources.csv_files import CsvBatch, files_with_open_quotes
from tillhouse.sources.database import Database, TablePath, read_database_table
from tillhouse.sources.files import FileSystem, SmallFiles, is_plain_name, literal_path
from tillhouse.sources.json_lines import read_json_lines
from tillhouse.sources.landed import (
    RESCUE_REASON,
    RESCUED_DATA,
    SOURCE_FILE,
    rescue_type_mismatches,
    rescue_files,
    align_column_names,
)
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.parquet_files import read_parquet
from tillhouse.sources.tables import Store, Table
from tillhouse.streaming.drain import process_new_files

JOB = "bronze_ingest"
# Limits the number of file names held in memory and does not affect the output. Each batch costs several Spark
# jobs and a scan of all landed file names.
FILES_PER_BATCH = 20_000

# The file extensions recognised for each format.
EXTENSIONS = {
    "csv": {"csv"},
    "csv_lines": {"csv"},
    "json": {"json", "jsonl", "ndjson"},
    "parquet": {"parquet"},
}

_EMPTY_BRONZE_SCHEMA = (
    f"{RESCUED_DATA} string, {RESCUE_REASON} string, {SOURCE_FILE} string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landing:
    """Source data locations. A file source's path is a folder under `root`, an absolute path or a URI.

    The path of a `jdbc` source is a `TablePath`. It references one of `databases` by name, which keeps credentials
    out of the control tables.
    """

    root: str = ""
    databases: Mapping[str, Database] = field(default_factory=dict)
    files_per_batch: int = FILES_PER_BATCH


def ingest_active_sources(
    store: Store, landing: Landing, run: Run, configuration: Configuration | None = None
) -> list[LoadResult]:
    """Load all active sources in parallel and log each result. A failed source does not stop the others."""
    configuration = configuration or Configuration.stored(store)

    def try_ingest(source: Source) -> LoadResult:
        batch_counts = []
        try:
            ingest(
                store,
                source,
                landing,
                run,
                configuration.feed(source.name),
                on_batch=batch_counts.append,
            )
        except Exception as error:
            log.warning(
                "loading %s failed: %s", source.name, audit.format_error_message(error)
            )
            return LoadResult(
                source, sum(batch_counts), utc_now(), audit.format_error_message(error)
            )
        return LoadResult(source, sum(batch_counts), utc_now())

    # Tables do not support concurrent writers, so sources that share a target load sequentially.
    by_target = defaultdict(list)
    for source in configuration.active_sources():
        by_target[source.target].append(source)
    results = in_parallel(
        store.spark,
        lambda sources: [try_ingest(source) for source in sources],
        by_target.values(),
    )
    loads = [load for target_loads in results for load in target_loads]
    load_times = {
        load.source.name: load.ended_at for load in loads if load.error is None
    }
    marks.record_load_times(control.table(store, "source_marks"), load_times)
    audit.log_loads(store, run, JOB, loads)
    return loads


def ingest(
    store: Store,
    source: Source,
    landing: Landing,
    run: Run,
    feed: Feed | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Append a source's new files or database rows to its bronze table, and return that table.

    All rows appended until a call succeeds belong to one load, across any number of batches and restarts. A database
    table without a watermark column is copied once per combination of run id and finished run count. `on_batch` is
    called with each batch's record count after the batch is written.
    """
    if None in source:
        raise ValueError(f"incomplete entry {source}")
    table = store.table("bronze", source.target)
    load_counter = store.tally(f"loads/{source.target}")
    loader = _SourceLoader(store, source, run, load_counter.count(), on_batch)
    if source.file_format == "jdbc":
        loader.take_database_rows(landing)
    else:
        loader.take_files(
            landing, feed or RETAIL_FEEDS.get(source.name, Feed(source.name))
        )
    if not table.exists():
        table.append(
            add_lineage_columns(
                create_literal_df(store.spark, [], _EMPTY_BRONZE_SCHEMA), run
            )
        )
    load_counter.add_one()
    return table.read()


def add_lineage_columns(df: DataFrame, run: Run, load_no: int = 0) -> DataFrame:
    """Add the run id, load number and ingestion time. The time is a literal, so task retries write the same value."""
    return df.withColumns(
        {RUN_ID: F.lit(run.id), LOAD_NO: F.lit(load_no), INGESTED_AT: F.lit(utc_now())}
    )


@dataclass(frozen=True)
class _SourceLoader:
    store: Store
    source: Source
    run: Run
    number: int
    on_batch: Callable[[int], None] | None

    def take_files(self, landing: Landing, feed: Feed) -> None:
        folder = _folder(self.store.spark, self.source, landing)

        def load_batch(
            spark: SparkSession,
            files: list[str],
            batch_id: str,
            small_files: SmallFiles | None,
        ) -> None:
            read = _make_batch_reader(
                spark,
                folder,
                files,
                self.source.file_format,
                feed,
                self._table.schema(),
                small_files,
            )

            def reread_multiline_csv(written_df: DataFrame) -> DataFrame | None:
                multiline_files = (
                    self.source.file_format == "csv"
                    and files_with_open_quotes(written_df)
                )
                return self._stamped(read(multiline_files)) if multiline_files else None

            self._report(
                self._table.append(
                    self._stamped(read(())), batch_id, reread_multiline_csv
                )
            )

        checkpoint = self.store.checkpoint(
            f"bronze/{self.source.target}/{_digest(*self.source)}"
        )
        is_csv = "csv" in EXTENSIONS[self.source.file_format]
        process_new_files(
            self.store.spark,
            folder,
            checkpoint,
            load_batch,
            landing.files_per_batch,
            with_texts=is_csv,
        )

    def take_database_rows(self, landing: Landing) -> None:
        """Load a JDBC source. The batch id comes from stored state, not the clock, so it is stable across restarts."""
        path = TablePath.parse(self.source.path)
        source_marks = control.table(self.store, "source_marks")
        if path.database not in landing.databases:
            raise ValueError(f"no connection is given for the database {path.database}")
        watermark_name = marks.database_watermark_name(self.source.name, path.mark)
        watermark = (
            marks.get_watermark(source_marks.read(), watermark_name)
            if path.mark and source_marks.exists()
            else None
        )
        database = landing.databases[path.database]
        watermark_filter = watermark and (path.mark, watermark)
        source_df = read_database_table(
            self.store.spark, database, path.table, path.split, watermark_filter
        )
        batch_key = (
            (self.number, watermark)
            if path.mark
            else (self.run.id, audit.finished_run_counter(self.store).count())
        )
        batch_df = self._stamped(
            align_column_names(source_df, self._table.schema().names)
        )
        written_df = self._table.append(
            batch_df, _digest(*self.source, *map(str, batch_key))
        )
        self._report(written_df)
        if path.mark:
            marks.advance_watermarks(
                source_marks, {watermark_name: (written_df, quoted(path.mark))}
            )

    @property
    def _table(self) -> Table:
        return self.store.table("bronze", self.source.target)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return add_lineage_columns(
            rescue_type_mismatches(df, self._table.schema()), self.run, self.number
        )

    def _report(self, written_df: DataFrame) -> None:
        if self.on_batch:
            self.on_batch(written_df.count())


def _folder(spark: SparkSession, source: Source, landing: Landing) -> str:
    if source.file_format not in EXTENSIONS:
        raise ValueError(f"unknown format {source.file_format}")
    if re.match(r"([A-Za-z][A-Za-z0-9+.-]*:)?/", source.path):
        folder = source.path
    elif all(map(is_plain_name, source.path.split("/"))):
        folder = f"{landing.root.rstrip('/')}/{source.path}"
    else:
        raise ValueError(
            f"{source.path} is neither a plain relative path nor an absolute one"
        )
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(f"no landing folder {folder}")
    return folder


def _make_batch_reader(
    spark: SparkSession,
    folder: str,
    files: list[str],
    file_format: str,
    feed: Feed,
    schema: StructType,
    small_files: SmallFiles | None,
) -> Callable[[Collection[str]], DataFrame]:
    """Return a function that reads the batch, given the CSV files that may contain multiline records."""
    wrong_format_files = _find_wrong_format_files(spark, folder, files, file_format)
    rescued_dfs = (
        [rescue_files(spark, sorted(wrong_format_files))] if wrong_format_files else []
    )
    if not (
        matching_files := [file for file in files if file not in wrong_format_files]
    ):
        return lambda _: union_by_name(rescued_dfs)
    if file_format == "parquet":
        return lambda _: union_by_name(
            [read_parquet(spark, matching_files, schema), *rescued_dfs]
        )
    if file_format == "json":
        keys = feed.delivered_columns
        return lambda _: union_by_name(
            [
                read_json_lines(
                    spark, matching_files, schema.names, keys, feed.json_objects
                ),
                *rescued_dfs,
            ]
        )
    batch = CsvBatch(spark, matching_files, schema.names, small_files)
    return lambda multiline_files: union_by_name(
        [batch.records(multiline_files), *rescued_dfs]
    )


def _find_wrong_format_files(
    spark: SparkSession, folder: str, files: list[str], file_format: str
) -> set[str]:
    """Return the files with another format's extension. Raise a configuration error if the folder has only those."""
    other_extensions = "|".join(
        set().union(*EXTENSIONS.values()) - EXTENSIONS[file_format]
    )
    wrong_format_pattern = rf"(?i)\.({other_extensions})(\.(gz|bz2|zst|deflate))?$"
    wrong_format_files = {
        file for file in files if re.search(wrong_format_pattern, file)
    }
    if len(wrong_format_files) == len(files):
        paths_df = spark.read.load(
            literal_path(folder), "binaryFile", recursiveFileLookup=True
        ).select("path")
        if paths_df.filter(~F.col("path").rlike(wrong_format_pattern)).isEmpty():
            raise ValueError(f"{folder} holds no {file_format} file")
    for file in wrong_format_files:
        log.warning("%s is not a %s file, so its lines are rescued", file, file_format)
    return wrong_format_files


def _digest(*parts: str) -> str:
    return hashlib.sha256("\0".join(parts).encode()).hexdigest()[:16]
