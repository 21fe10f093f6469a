"""Run independent jobs concurrently so that one job's stragglers do not leave cores idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run `jobs` concurrently and return their results by name.

    Jobs inherit the caller's job group and scratch scope. Errors are raised after all jobs finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        # Wrap each job separately: threads that share a wrapper share Spark's local properties.
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
