"""The run ID and timestamp shared by a job's steps, and helpers for running independent steps concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """A single job execution. All of its audit columns use the same `id` and timestamp `at`."""

    id: str = "Manual_Run"
    at: datetime = field(default_factory=utc_now)


def in_parallel(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of `step(item)` concurrently, so that small tables don't leave the cluster idle.

    Results are returned in the order of `items`. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in futures]


def for_each_file(func: Callable[[str], Result], files: Iterable[str]) -> list[Result]:
    """Apply `func` to each file concurrently, since small file system calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        return list(pool.map(func, files))
