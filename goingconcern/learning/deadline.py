"""Run model fits concurrently under a time limit."""

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

T = TypeVar("T")

_MAX_CONCURRENT_FITS = 6
_CANCEL_INTERVAL_SECONDS = 0.05


def run_with_time_limit(
    spark: SparkSession, fits: Iterable[tuple[str, Callable[[], T]]], seconds: float
) -> dict[str, T]:
    """Submit the named fits in order and return the results of those that finish in time.

    ``fits`` may be infinite. With a finite limit, the first fit runs alone and is always allowed to
    finish. Concurrency is then capped at the number of fits that could run sequentially in the
    remaining time. The Spark jobs of unfinished fits are cancelled to free cluster resources.
    """
    sc = spark.sparkContext
    job_tag = f"search-{uuid.uuid4().hex}"
    deadline = time.monotonic() + seconds
    pending = iter(fits)
    names: dict[Future, str] = {}
    running, durations = set(), {}

    def run_timed(fit: Callable[[], T]) -> tuple[float, T]:
        sc.addJobTag(job_tag)
        start_time, result = time.monotonic(), fit()
        return time.monotonic() - start_time, result

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        try:
            while (seconds_left := deadline - time.monotonic()) > 0 or not durations:
                free_slots = _choose_concurrency(
                    seconds_left, max(durations.values(), default=None)
                ) - len(running)
                for name, fit in islice(pending, max(free_slots, 0)):
                    future = pool.submit(
                        inheritable_thread_target(spark)(run_timed), fit
                    )
                    names[future] = name
                    running.add(future)
                if not running:
                    break
                timeout = (
                    seconds_left if durations and math.isfinite(seconds_left) else None
                )
                done, running = wait(running, timeout, FIRST_COMPLETED)
                durations |= {future: future.result()[0] for future in done}
        finally:
            # Cancel repeatedly: a fit runs many short jobs, and one call may land between two jobs.
            while running:
                sc.cancelJobsWithTag(job_tag)
                running = wait(running, _CANCEL_INTERVAL_SECONDS).not_done
    if unfinished := [
        name for future, name in names.items() if future not in durations
    ]:
        logger.warning("Time was up; left out %s", unfinished)
    return {
        name: future.result()[1]
        for future, name in names.items()
        if future in durations
    }


def _choose_concurrency(seconds_left: float, max_fit_seconds: float | None) -> int:
    if math.isinf(seconds_left):
        return _MAX_CONCURRENT_FITS
    return (
        max(1, min(_MAX_CONCURRENT_FITS, int(seconds_left / max_fit_seconds)))
        if max_fit_seconds
        else 1
    )
