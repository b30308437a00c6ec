"""Store intermediate results on shared storage so that they survive executor loss."""

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import preferring
from tillhouse.sources.files import FileSystem, literal_path

LOCAL_SCRATCH_VARIABLE = "TILLHOUSE_LOCAL_SCRATCH"

_cache_lock = threading.Lock()
_cleanup_stacks: list[ExitStack] = []


def scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_scratch_root(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to Parquet. Later reads benefit from column pruning."""
    path = scratch_path(rows.sparkSession)
    # Shuffle files are not needed after the write, but would otherwise remain until garbage collection.
    with preferring(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        rows.write.parquet(path)
    if _cleanup_stacks:
        _cleanup_stacks[-1].callback(FileSystem(rows.sparkSession, path).remove, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the folders that `materialize` created in any thread during the block."""
    with ExitStack() as cleanup_stack:
        _cleanup_stacks.append(cleanup_stack)
        try:
            yield
        finally:
            _cleanup_stacks.remove(cleanup_stack)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan, or a small batch keeps all shuffle partitions and writes a tiny file for each.
    with _cache_lock, preferring(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the scratch environment variable only in local mode."""
    sc = spark.sparkContext
    local_fallback = (
        os.environ.get(LOCAL_SCRATCH_VARIABLE)
        if sc.master.partition("[")[0] == "local"
        else None
    )
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or local_fallback
    ):
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
