"""Tests that an interrupted run does not start its pending jobs."""

import time
from functools import partial

import pytest

from firnflow.scale.concurrent import MAX_CONCURRENT_JOBS, run_concurrently


def test_pending_jobs_do_not_start_after_callback_raises(spark):
    started_jobs = []

    def interrupt(name):
        time.sleep(0.5)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(
            spark,
            {
                str(n): partial(started_jobs.append, n)
                for n in range(3 * MAX_CONCURRENT_JOBS)
            },
            interrupt,
        )
    assert sorted(started_jobs) == list(range(MAX_CONCURRENT_JOBS))
