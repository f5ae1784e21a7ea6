"""Run independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable, at_most: int | None = None
) -> list:
    """Run the steps in threads that inherit the caller's job group and scratch scope.

    Waits for all steps, then returns their results in order or raises the first error in that order.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(at_most or len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
