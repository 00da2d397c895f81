from goingconcern.streaming.risk_changes import risk_changes_table, run_risk_changes
from tests.made_up_tables import make_edge_case_tables
from tests.stops import stopped_before_commit_of
from tests.support import collect_sorted_tuples


def compute_risk_changes_sequentially(predictions):
    latest_by_key, change_counts = {}, {}
    for prediction in predictions:
        key = prediction["model_name"], prediction["company_id"]
        event_order = prediction["scored_at"], prediction["request_id"]
        probability = prediction["probability"]
        if None in (*key, probability) or not 0 <= probability <= 1:
            continue
        if key in latest_by_key and event_order <= latest_by_key[key]:
            continue
        latest_by_key[key] = event_order
        if (probability >= 0.5) != change_counts.get(key, 0) % 2:
            change_counts[key] = change_counts.get(key, 0) + 1
            risk = "High Risk" if probability >= 0.5 else "Low Risk"
            yield prediction["request_id"], risk, change_counts[key]


def test_risk_changes_match_sequential_reference_across_batches_and_restart(
    deliver, lake, small_slices
):
    log_rows = sorted(
        make_edge_case_tables()["endpoint_log"],
        key=lambda r: (r["landed_at"], r["request_id"]),
    )
    run_risk_changes(deliver("endpoint_log", log_rows[:60]), lake)
    with stopped_before_commit_of("current_risk"):
        run_risk_changes(deliver("endpoint_log", log_rows[60:200]), lake)
    run_risk_changes(deliver("endpoint_log", log_rows[200:]), lake)

    actual = collect_sorted_tuples(
        risk_changes_table(lake).read(), "request_id", "risk", "change_no"
    )
    assert actual == sorted(compute_risk_changes_sequentially(log_rows))
    assert max(change_no for *_, change_no in actual) > 2
