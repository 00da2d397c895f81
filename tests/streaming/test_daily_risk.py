import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from goingconcern.sources.tables import Lake
from goingconcern.streaming.daily_risk import dashboard_table, run_daily_risk
from tests.made_up_tables import day
from tests.stops import stopped_before_commit_of
from tests.support import collect_sorted_tuples


def make_prediction(request_id, scored_on, probability):
    return {
        "request_id": request_id,
        "scored_at": day(scored_on),
        "probability": probability,
    }


def test_counts_each_request_once_by_event_date(deliver, lake):
    first = make_prediction(1, 1, 0.25)
    run_daily_risk(
        deliver("endpoint_log", [first, first, make_prediction(2, 30, float("nan"))]),
        lake,
    )
    with stopped_before_commit_of("daily_risk"):
        run_daily_risk(
            deliver("endpoint_log", [first, make_prediction(3, 1, 0.5)]), lake
        )
    run_daily_risk(
        deliver(
            "endpoint_log", [make_prediction(3, 1, 0.5), make_prediction(4, 1, 1.5)]
        ),
        lake,
    )

    assert collect_sorted_tuples(
        dashboard_table(lake).read().drop("probability_sum")
    ) == [
        ("trees", date(2024, 1, 1), 3, 1, 1, 0.375),
        ("trees", date(2024, 1, 30), 1, 1, 0, None),
    ]


def test_missing_checkpoint_raises_instead_of_skipping_rows(
    spark, deliver, lake, tmp_path
):
    run_daily_risk(deliver("endpoint_log", [make_prediction(1, 1, 0.25)]), lake)
    lake_copy = Lake(spark, str(tmp_path / "copy"))
    shutil.copytree(
        lake.root, lake_copy.root, ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(RuntimeError, match="is gone"):
        run_daily_risk(
            deliver("endpoint_log", [make_prediction(2, 1, 0.75)]), lake_copy
        )


def test_running_query_processes_new_files_until_stopped(spark, deliver, lake):
    log_stream = deliver("endpoint_log", [make_prediction(1, 1, 0.25)])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(run_daily_risk, log_stream, lake, every="1 second")
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(
                "endpoint_log",
                [make_prediction(1, 1, 0.25), make_prediction(2, 1, 0.75)],
            )
            query.processAllAvailable()
        finally:
            query.stop()
        job.result()
    assert collect_sorted_tuples(
        dashboard_table(lake).read(), "requests", "mean_probability"
    ) == [(2, 0.5)]


def test_state_store_defaults_to_rocksdb_and_holds_only_keys(spark, deliver, lake):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    run_daily_risk(
        deliver(
            "endpoint_log", [make_prediction(1, 1, 0.25), make_prediction(2, 1, 0.75)]
        ),
        lake,
    )
    checkpoint_dir = lake.path("checkpoints", "daily-risk")
    assert "RocksDB" in Path(checkpoint_dir, "offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(provider_key)
    state_df = spark.read.load(checkpoint_dir, "statestore")
    assert collect_sorted_tuples(state_df, "key.*", "value.*") == [(1, None), (2, None)]
