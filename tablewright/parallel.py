"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Actions inherit the caller's job group, scheduler pool and scratch scope. If one fails, the
    others are allowed to finish before its error is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
