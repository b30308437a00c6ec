"""Spark session setup with settings tuned for these jobs. The jobs also work with any other session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured in compressed bytes, and rows sharing a hot key compress better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Lets a task write silver, reject and dropped rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = threading.Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def preferring(spark: SparkSession, setting: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a performance-only Spark setting, unless the user has set it explicitly.

    Overrides are reference-counted across threads. When contexts overlap, the first value applies until all have exited.
    """
    with _settings_lock:
        is_unset = spark.conf.get(setting, None) is None
        if is_unset:
            spark.conf.set(setting, value)
        if holds_override := is_unset or (spark, setting) in _active_override_counts:
            _active_override_counts[spark, setting] += 1
    try:
        yield
    finally:
        if holds_override:
            with _settings_lock:
                _active_override_counts[spark, setting] -= 1
                if not _active_override_counts[spark, setting]:
                    del _active_override_counts[spark, setting]
                    spark.conf.unset(setting)
