"""Submit independent Spark jobs concurrently, so one job's straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 12


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run the steps concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
