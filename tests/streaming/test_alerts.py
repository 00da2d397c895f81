from goingconcern.learning.models import score_profiles
from goingconcern.learning.store import ModelStore
from goingconcern.schema import RATIOS
from goingconcern.streaming.alerts import alerts_table, profile_scores_table, run_alerts
from tests.stops import stopped_before_commit_of
from tests.support import make_source_df, collect_sorted_tuples


def make_profile(row_id, ratio):
    return {"row_id": row_id, **dict.fromkeys(RATIOS, ratio)}


def test_high_risk_profiles_alert_exactly_once_despite_duplicates_and_restart(
    spark, deliver, lake, model_dir
):
    high_risk = make_profile(1, "0.2")
    low_risk = make_profile(2, "0.9")
    higher_risk = make_profile(3, "0.1")
    null_profile = make_profile(4, None)
    with stopped_before_commit_of("monitoring/alerts/v00000002"):
        run_alerts(
            deliver("company_profiles", [high_risk, high_risk, low_risk]),
            model_dir,
            lake,
        )
    run_alerts(
        deliver("company_profiles", [high_risk, higher_risk, null_profile]),
        model_dir,
        lake,
    )

    assert collect_sorted_tuples(alerts_table(lake).read(), "row_id") == [(1,), (3,)]
    batch_df = make_source_df(
        spark, "company_profiles", [high_risk, low_risk, higher_risk, null_profile]
    )
    expected_df = score_profiles(
        ModelStore(spark, model_dir).load_model(), batch_df, ["row_id"]
    )
    assert collect_sorted_tuples(
        profile_scores_table(lake).read(), "row_id", "probability"
    ) == collect_sorted_tuples(expected_df)
