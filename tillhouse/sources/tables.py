"""Tables stored as directories of versioned Parquet outputs.

    <root>/silver/orders/00000001-snapshot/                  full snapshot
    <root>/silver/orders/00000002-ranges/_keys_from=<key>/   all rows of each key range rewritten by a merge
    <root>/bronze/orders/00000001-append-<batch_id>/         appended rows

Each write is a regular Spark job that targets a new directory and is committed by a `_SUCCESS` marker. An interrupted
job therefore leaves the table unchanged, and a job can read the table it is replacing. A retry reuses the version
number with an attempt suffix, so only the latest version can be uncommitted. Reads are plain Parquet scans. Files are
never overwritten or deleted. Concurrent writes to a table are not supported.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.names import quoted
from tillhouse.operators import key_ranges
from tillhouse.operators.changes import DELETED, filter_by_batch_keys
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.joins import estimate_total_bytes
from tillhouse.operators.key_filter import can_broadcast_keys, without_keys
from tillhouse.operators.key_ranges import MIN_BOUND, RANGE_COLUMN
from tillhouse.run import in_parallel
from tillhouse.session import preferring
from tillhouse.sources.files import FileSystem, is_plain_name, literal_path
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import scratch_path

SNAPSHOT = "snapshot"
APPEND = "append"
RANGES = "ranges"
LAYERS = (
    "bronze",
    "silver",
    "reject",
    "dropped",
    "gold",
    "control",
    "audit",
    "monitoring",
)
# A merge splits key ranges that exceed this size. A smaller table is a single range and is rewritten in full.
RANGE_BYTES = 256 * 1024**2
# Partition directories a task writes concurrently. Also the approximate limit on splits per range in one merge.
MAX_OPEN_FOLDERS = 16
# A row group is the smallest unit a task can read from a large file: about a million narrow rows.
ROW_GROUP_BYTES = 16 * 1024**2

# Minimum size of a value in Spark's in-memory row format.
_VALUE_BYTES = 8
# The JVM does not JIT-compile larger methods. Whole-stage codegen for a feed's casts and about eight rules exceeds this.
_COMPILED_METHOD_BYTES = 8000
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Parquet v2 delta-encodes ascending IDs, line numbers and timestamps.
_PARQUET_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": ROW_GROUP_BYTES,
}
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{8}})(?:\.(\d+))?-({SNAPSHOT}|{APPEND}|{RANGES})(?:-(.+))?"
)


class _Output(NamedTuple):
    number: int
    attempt: int
    kind: str
    batch: str | None
    path: str


class Table:
    """A versioned Parquet table. Writes with a `batch_id` are idempotent, so batches are safe to replay."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fs: FileSystem | None = None,
        range_bytes: int = RANGE_BYTES,
    ):
        self.spark = spark
        self.path = path
        self._files = fs or FileSystem(spark, path)
        self._range_bytes = range_bytes
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self._outputs())

    def schema(self) -> StructType:
        """Return the latest output's schema, which is the widest, or an empty schema if the table does not exist."""
        return (
            self._schema_of(outputs[-1])
            if (outputs := self._outputs())
            else StructType()
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(chain(*self._ranges().values()))

    def near(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Read the key ranges that cover the batch's values of the leading merge key."""
        ranges = self._ranges()
        return self._scan(
            chain(
                *map(
                    ranges.get,
                    key_ranges.find_affected_ranges(batch_df, key, list(ranges)),
                )
            )
        )

    def rows_for(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read rows matching the batch on the merge keys, or a prefix of them. Other ranges are pruned before listing."""
        return filter_by_batch_keys(self.near(batch_df, keys[0]), batch_df, keys)

    def version(self) -> int:
        """Return the latest committed version, which increases with each write, or 0 before the first write."""
        return outputs[-1].number if (outputs := self._outputs()) else 0

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows appended after `version` without listing older files."""
        return self._scan(
            output.path for output in self._outputs() if output.number > version
        )

    def replace(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Replace the table's data and schema, and return the stored rows."""
        return self._rows_of(
            self._written(batch_id) or self._finish(self._write(df, SNAPSHOT, batch_id))
        )

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        pre_commit: Callable[[DataFrame], DataFrame | None] | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. New columns are added to the schema and are null for existing rows.

        `pre_commit` receives the written rows before the commit and may return a DataFrame to store instead.
        """
        if committed := self._written(batch_id):
            return self._rows_of(committed)
        output = self._write(
            union_by_name([self._scan([]), df]) if self.exists() else df,
            APPEND,
            batch_id,
        )
        if pre_commit and (revised_df := pre_commit(self._rows_of(output))) is not None:
            return self.append(revised_df, batch_id)
        return self._rows_of(self._finish(output))

    def merge(
        self, changes: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Upsert `changes`, which must have one row per key. Rows with the optional `DELETED` flag set are deletes.

        Affected ranges of the first key are rewritten, so every merge into a table must use the same leading
        key. `changes` is read several times, so it should be cached or materialized.
        """
        if self._written(batch_id):
            return
        upserts = (
            changes.filter(~F.col(DELETED)).drop(DELETED)
            if DELETED in changes.columns
            else changes
        )
        changed_keys = changes.select(*map(quoted, keys))
        if not self.exists():
            self.replace(upserts, batch_id)
        elif key_bytes := changed_keys.agg(estimate_total_bytes()).first()[0]:
            self._rewrite_ranges(
                changed_keys, can_broadcast_keys(key_bytes), upserts, batch_id
            )

    def adopt(
        self, staged_path: str, schema: StructType, kind: str, batch_id: str | None
    ) -> None:
        """Move staged Parquet files into the table and commit them. A missing directory is treated as empty input."""
        if self._written(batch_id):
            return
        if self._files.exists(staged_path):
            output = self._next_output(kind, batch_id)
            self._files.move(staged_path, output.path)
            self._schemas[output.path] = schema
            self._finish(output)
        elif kind == SNAPSHOT or not self.exists():
            self._finish(
                self._write(create_literal_df(self.spark, [], schema), kind, batch_id)
            )

    def superseded(self) -> list[str]:
        """List unreferenced directories, which a retention job can delete once readers of older versions finish."""
        version = self.version()
        active_paths = set(chain(*self._ranges().values())) if version else set()
        unpartitioned = [
            output.path
            for output in self._attempts()
            if output.kind != RANGES and output.number <= version
        ]
        return [
            path
            for path in (*unpartitioned, *self._range_folders(self._outputs()))
            if path not in active_paths
        ]

    def _rewrite_ranges(
        self,
        changed_keys: DataFrame,
        can_broadcast: bool,
        upserts: DataFrame,
        batch_id: str | None,
    ) -> None:
        keys = changed_keys.columns
        ranges = self._ranges()
        affected = {
            bound: ranges[bound]
            for bound in key_ranges.find_affected_ranges(
                changed_keys, keys[0], list(ranges)
            )
        }
        existing = self._scan(chain(*affected.values()))
        unchanged = without_keys(existing, changed_keys, can_broadcast)
        bounds = sorted({*affected, *self._cuts(affected.values(), keys[0])})
        if len(ranges) == len(bounds) == 1:
            self.replace(union_by_name([unchanged, upserts]), batch_id)
            return
        unchanged, upserts = (
            key_ranges.assign_key_range(df, keys[0], bounds)
            for df in (unchanged, upserts)
        )
        # Unchanged rows are not repartitioned. Upserts are rebalanced only if a task cannot open a writer for every range.
        df = union_by_name(
            [
                unchanged,
                (
                    upserts.hint("rebalance", RANGE_COLUMN)
                    if len(bounds) > MAX_OPEN_FOLDERS
                    else upserts
                ),
            ]
        )
        output = self._write(df, RANGES, batch_id)
        for empty_partition in {
            f"{RANGE_COLUMN}={bound}" for bound in bounds
        }.difference(self._files.names_in(output.path)):
            df.drop(RANGE_COLUMN).limit(0).write.parquet(
                f"{output.path}/{empty_partition}"
            )
        self._finish(output)

    def _cuts(self, ranges: Iterable[list[str]], key: str) -> list[int]:
        """Compute split points for any oversized ranges, targeting half the size limit.

        Rewrite cost depends on the number of values regardless of compression, so in-memory size is a lower bound.
        """
        sizes = ((paths, sum(map(self._files.size, paths))) for paths in ranges)
        if not (
            oversized := {
                tuple(paths): size for paths, size in sizes if size > self._range_bytes
            }
        ):
            return []
        df = self._scan(chain(*oversized))
        size = max(sum(oversized.values()), df.count() * len(df.columns) * _VALUE_BYTES)
        return key_ranges.compute_split_points(
            df,
            key,
            min(2 * size // self._range_bytes, MAX_OPEN_FOLDERS * len(oversized)),
        )

    def _attempts(self) -> list[_Output]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._files.names_in(self.path))
        )
        attempts = (
            _Output(int(m[1]), int(m[2] or 0), m[3], m[4], f"{self.path}/{m[0]}")
            for m in matches
        )
        return sorted(attempts, key=lambda output: output[:2])

    def _outputs(self) -> list[_Output]:
        """Return all committed outputs using a single directory listing and a single existence check."""
        outputs = list({output.number: output for output in self._attempts()}.values())
        return (
            outputs
            if outputs and self._files.exists(f"{outputs[-1].path}/_SUCCESS")
            else outputs[:-1]
        )

    def _written(self, batch_id: str | None) -> _Output | None:
        return (
            next(
                (output for output in self._outputs() if output.batch == batch_id), None
            )
            if batch_id
            else None
        )

    def _ranges(self) -> dict[int, list[str]]:
        """Map each key range's lower bound to its latest directories. A snapshot and its appends form a single range."""
        if not (outputs := self._outputs()):
            raise FileNotFoundError(f"no table at {self.path}")
        active = outputs[
            max(
                (i for i, output in enumerate(outputs) if output.kind == SNAPSHOT),
                default=0,
            ) :
        ]
        ranges = {
            MIN_BOUND: [output.path for output in active if output.kind != RANGES]
        }
        ranges |= {
            int(path.rpartition("=")[2]): [path] for path in self._range_folders(active)
        }
        return dict(sorted(ranges.items()))

    def _range_folders(self, outputs: list[_Output]) -> list[str]:
        """List the range partition directories of the given outputs, oldest first."""
        merge_paths = {output.path for output in outputs if output.kind == RANGES}
        partition_paths = (
            self._files.matching(self.path, f"*-{RANGES}*/{RANGE_COLUMN}=*")
            if merge_paths
            else []
        )
        return [
            path for path in partition_paths if path.rpartition("/")[0] in merge_paths
        ]

    def _schema_of(self, output: _Output) -> StructType:
        if output.path not in self._schemas:
            path = (
                self._range_folders([output])[0]
                if output.kind == RANGES
                else output.path
            )
            self._schemas[output.path] = self.spark.read.parquet(
                literal_path(path)
            ).schema
        return self._schemas[output.path]

    def _scan(
        self, directories: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = list(map(literal_path, directories))
        schema = schema or self.schema()
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _rows_of(self, output: _Output) -> DataFrame:
        return self._scan([output.path], self._schema_of(output))

    def _next_output(self, kind: str, batch_id: str | None) -> _Output:
        latest = self._outputs()[-1:]
        if kind == APPEND and latest and latest[0].kind == RANGES:
            raise ValueError(
                f"{self.path} is kept by merges; merge the rows instead of appending them"
            )
        version = latest[0].number + 1 if latest else 1
        attempt = max(
            (
                output.attempt + 1
                for output in self._attempts()
                if output.number == version
            ),
            default=0,
        )
        name = (
            f"{version:08d}"
            + (f".{attempt}" if attempt else "")
            + f"-{kind}"
            + (f"-{batch_id}" if batch_id else "")
        )
        return _Output(version, attempt, kind, batch_id, f"{self.path}/{name}")

    def _write(self, df: DataFrame, kind: str, batch_id: str | None) -> _Output:
        output = self._next_output(kind, batch_id)
        partition_cols = [RANGE_COLUMN] if kind == RANGES else []
        _write_without_success_marker(df, output.path, partition_cols)
        self._schemas[output.path] = StructType(
            [field for field in df.schema if field.name not in partition_cols]
        )
        return output

    def _finish(self, output: _Output) -> _Output:
        self._files.touch(f"{output.path}/_SUCCESS")
        return output


class JobCounter:
    """A persistent count of completed jobs. A job restarted after an interruption sees the same count as before."""

    def __init__(self, fs: FileSystem, path: str):
        self._files, self._folder = fs, path

    def count(self) -> int:
        return sum(name.isdigit() for name in self._files.names_in(self._folder))

    def add_one(self) -> None:
        self._files.touch(f"{self._folder}/{self.count()}")


class Store:
    """The tables and streaming checkpoints of a lakehouse, under a single root directory."""

    def __init__(self, spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES):
        self.spark = spark
        self._range_bytes = range_bytes
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, scratch_path(spark))

    def table(self, layer: str, name: str) -> Table:
        if not is_plain_name(name):
            raise ValueError(f"{name} is not usable as a table name")
        table = Table(
            self.spark, f"{self.root}/{layer}/{name}", self._files, self._range_bytes
        )
        return self._tables.setdefault((layer, name), table)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def names(self, layer: str) -> list[str]:
        """List the table names in a layer."""
        return [
            name
            for name in self._files.names_in(f"{self.root}/{layer}")
            if self.table(layer, name).exists()
        ]

    def register_views(self, layers: Iterable[str] = LAYERS) -> None:
        """Register each table's current version as the temp view `<layer>_<name>`, and gold tables also as `<name>`."""

        def register(table: tuple[str, str]) -> None:
            layer, name = table
            df = self.read(layer, name)
            for view in (f"{layer}_{name}", *([name] if layer == "gold" else [])):
                df.createOrReplaceTempView(quoted(view))

        in_parallel(
            self.spark,
            register,
            [(layer, name) for layer in layers for name in self.names(layer)],
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the views from `register_views`. No data is loaded or written."""
        self.register_views()
        return self.spark.sql(query)

    def route(
        self,
        df: DataFrame,
        partition_col: str,
        layers: Mapping[str, str],
        name: str,
        kind: str,
        batch_id: str | None = None,
    ) -> None:
        """Write each row to table `name` in the layer mapped to its `partition_col` value, as a `SNAPSHOT` or `APPEND`.

        A single job stages one partition per value, and each partition is then moved into its table. This
        computes the DataFrame once without caching it.
        """
        schema = df.drop(partition_col).schema
        with self._files.staging_folder(self.root) as staging_dir:
            _write_without_success_marker(df, staging_dir, [partition_col])
            for value, layer in layers.items():
                self.table(layer, name).adopt(
                    f"{staging_dir}/{partition_col}={value}", schema, kind, batch_id
                )

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def tally(self, name: str) -> JobCounter:
        return JobCounter(self._files, self.checkpoint(f"finished/{name}"))


@contextmanager
def in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small partitions for jobs whose tasks sort all their rows. By default a task can get ten million narrow rows."""
    with (
        preferring(spark, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES),
        preferring(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", ROW_GROUP_BYTES
        ),
    ):
        yield


def _write_without_success_marker(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write Parquet without a `_SUCCESS` marker. Concurrent writers avoid the default per-task sort by partition."""
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    writer = df.write.options(**_PARQUET_WRITE_OPTIONS, compression=codec).option(
        _SUCCESS_MARKER_CONF, "false"
    )
    with (
        preferring(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_FOLDERS + 1,
        ),
        preferring(
            df.sparkSession, "spark.sql.codegen.hugeMethodLimit", _COMPILED_METHOD_BYTES
        ),
    ):
        writer.partitionBy(*partition_cols).parquet(path)
