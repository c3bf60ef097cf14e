"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results keyed by action name. If one fails, the rest finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
