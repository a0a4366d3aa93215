"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run the actions in a thread pool, so that short stages of one can use the cores another leaves idle.

    Results are returned in input order. Every action inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
