"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_CALLS = 4


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small stages don't leave the cluster idle.

    If a call fails, the remaining calls run to completion before its exception is raised.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = [pool.submit(with_session(func), item) for item in items]
    return [future.result() for future in futures]
