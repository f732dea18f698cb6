"""Concurrent submission of independent Spark jobs, so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 5


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], Result]],
    on_done: Callable[[str], None] | None = None,
) -> dict[str, Result]:
    """Run named jobs and return their results, calling ``on_done`` with each job's name as it completes.

    Jobs are submitted in order. If a job or ``on_done`` raises, no more jobs are submitted, and running jobs
    finish before the exception propagates.
    """
    pending = iter(jobs.items())
    running = {}
    results = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        while len(results) < len(jobs):
            for name, job in islice(pending, MAX_CONCURRENT_JOBS - len(running)):
                running[pool.submit(inheritable_thread_target(spark)(job))] = name
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                name = running.pop(future)
                results[name] = future.result()
                if on_done is not None:
                    on_done(name)
    return results
