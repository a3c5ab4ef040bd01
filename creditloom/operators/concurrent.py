"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creditloom.storage.scratch import materialize

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run all ``steps`` concurrently and return their results in input order.

    Executors left idle between one step's stages can work on the other steps. Each step inherits
    the caller's scratch scope, scheduler pool and job group, so they can be cancelled together.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def materialize_all(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize several DataFrames concurrently."""
    return run_concurrently(
        spark, *(lambda build=build: materialize(build()) for build in builders)
    )
