"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    max_workers: int = 6,
) -> list[Result]:
    """Run `func` on each task in a thread pool and return the results in task order.

    Jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per task so each gets its own copy of the caller's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
        return [future.result() for future in futures]
