"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 16


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` in a thread pool and return their results in order.

    Their Spark jobs share the cluster and inherit the caller's job group. If a step fails, pending
    steps are cancelled and the error is raised once the running steps have finished.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
