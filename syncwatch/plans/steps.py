"""Run the independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in a thread pool, so their Spark jobs can use otherwise idle cores.

    Results are returned in step order. If one step fails, the others still run to completion.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
