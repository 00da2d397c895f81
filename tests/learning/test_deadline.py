import math
import time
from itertools import count, pairwise

import pytest

from goingconcern.learning.deadline import run_with_time_limit
from goingconcern.learning.settings import TrainingSettings


def test_timed_out_fit_is_cancelled_and_excluded(spark, caplog):
    long_running_df = spark.range(0, 10**15, 1, 2).selectExpr("max(xxhash64(id))")
    start_time = time.monotonic()
    results = run_with_time_limit(
        spark, [("quick", lambda: 1), ("endless", long_running_df.collect)], seconds=2
    )
    assert results == {"quick": 1}
    assert "left out ['endless']" in caplog.text
    assert time.monotonic() - start_time < 60
    assert spark.range(3).count() == 3


def test_at_least_one_fit_completes_despite_time_limit(spark):
    assert run_with_time_limit(
        spark, [("only", lambda: time.sleep(0.2))], seconds=0
    ) == {"only": None}


def test_all_fits_complete_by_default(spark):
    fits = {"slow": lambda: time.sleep(0.2), "quick": lambda: None}
    assert math.isinf(TrainingSettings().time_limit)
    assert list(
        run_with_time_limit(spark, fits.items(), TrainingSettings().time_limit)
    ) == list(fits)


def test_fit_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError):
        run_with_time_limit(
            spark, [("sound", lambda: 1), ("broken", lambda: 1 / 0)], seconds=60
        )


def test_unbounded_search_stops_at_limit_and_runs_more_fits_given_more_time(spark):
    def count_completed_fits(seconds):
        fits = ((str(i), lambda: time.sleep(0.05)) for i in count())
        start_time = time.monotonic()
        results = run_with_time_limit(spark, fits, seconds)
        assert seconds <= time.monotonic() - start_time < seconds + 1
        return len(results)

    assert 1 < count_completed_fits(0.5) < count_completed_fits(2)


def test_fits_run_sequentially_if_concurrent_fits_would_time_out(spark):
    start_times = []

    def fit():
        start_times.append(time.monotonic())
        time.sleep(0.5)

    assert len(run_with_time_limit(spark, ((str(i), fit) for i in count()), 1.4)) == 2
    assert all(later - earlier >= 0.5 for earlier, later in pairwise(start_times))
