"""Helpers that process all available streaming input in micro-batches and then stop."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import preferring
from tillhouse.sources.files import (
    MAX_FILE_AGE,
    SmallFiles,
    path_and_prefix_columns,
    literal_path,
    with_small_file_text,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# With Spark's default open cost of 4 MB per file, every 32 small files would produce a task and an output file.
_OPEN_COST_BYTES = 64 * 1024
# Whole-file text reads have a lower open cost. A higher value would pack the largest files into a single task.
_TEXT_OPEN_COST_BYTES = 2 * 1024
# Spark's default 128 MB splits take so long to parse and write that most cores would sit idle waiting for stragglers.
_SPLIT_BYTES = 32 * 1024**2


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `handler(batch_df, batch_id)` for each micro-batch until all currently available input is processed.

    On restart, Spark replays the uncommitted batch with the same `batch_id`. The ID is unique across streams
    and checkpoints, so passing it to a table write makes that write idempotent.
    """
    failures = []

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            handler(batch_df, f"{query_id}-{epoch_id}")
        except Exception as error:
            failures.append(error)
            raise

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        raise
    finally:
        query.stop()


def process_new_files(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    handler: Callable[[SparkSession, list[str], str, SmallFiles | None], None],
    files_per_batch: int,
    with_texts: bool = False,
) -> None:
    """Stream new, non-empty files under `source_dir` to `handler(spark, paths, batch_id, small_files)`, oldest first.

    The stream carries file paths rather than records, because a stream's schema is fixed at startup and later
    files may add columns. Each batch has at most `files_per_batch` paths. `with_texts` also provides the full
    text of `small_files`, which is read by the stream's own scan and stays on the executors.
    """

    def handle_batch(files_df: DataFrame, batch_id: str) -> None:
        prefix_cols = path_and_prefix_columns() if with_texts else ()
        file_rows = sorted(
            files_df.select(
                F.unix_millis("modificationTime"), "path", *prefix_cols
            ).collect()
        )
        prefixes = (
            {uri: prefix for _, _, uri, prefix in file_rows if uri}
            if with_texts
            else {}
        )
        small_files = (
            SmallFiles(files_df.dropna(subset="value"), prefixes) if prefixes else None
        )
        if paths := [path for _, path, *_ in file_rows]:
            handler(files_df.sparkSession, paths, batch_id, small_files)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    # By default, Spark launches a separate listing task for each file in a batch.
    listing_parallelism = spark.sparkContext.defaultParallelism
    with (
        preferring(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
        preferring(
            spark,
            "spark.sql.files.openCostInBytes",
            _TEXT_OPEN_COST_BYTES if with_texts else _OPEN_COST_BYTES,
        ),
        preferring(spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES),
    ):
        source_df = reader.load(literal_path(source_dir))
        files_df = (
            with_small_file_text(source_df)
            if with_texts
            else source_df.select("modificationTime", "path")
        )
        run_available_now(files_df, checkpoint, handle_batch)
