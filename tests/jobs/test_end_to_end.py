from goingconcern.jobs.end_to_end import run_end_to_end
from goingconcern.learning.store import ModelStore
from goingconcern.schema import PROFITABILITY
from tests.made_up_tables import (
    meets_bankruptcy_rule,
    make_labelled_tables,
    write_tables,
)
from tests.stops import stopped_before_commit_of


def test_interrupted_run_resumes_with_its_own_tables_and_model_after_another_run(
    spark, planted_dir, lake, tmp_path
):
    def find_commit_markers():
        return set(tmp_path.rglob("_COMMITTED"))

    with stopped_before_commit_of("recommendations"):
        run_end_to_end(spark, planted_dir, lake, "monday")
    other_tables = make_labelled_tables()
    profitable_rows = (
        row for row in other_tables["ratios"] if float(row[PROFITABILITY]) > 0.7
    )
    other_tables["bankruptcies"] = [
        {"company_id": row["id"], "bankrupt": 1} for row in profitable_rows
    ]
    other_tables["company_profiles"] = other_tables["company_profiles"][:10]
    run_end_to_end(
        spark, write_tables(tmp_path / "other", other_tables), lake, "tuesday"
    )
    markers_before_resume = find_commit_markers()
    recommendations = run_end_to_end(spark, planted_dir, lake, "monday").collect()

    assert [
        marker.parent.parent.name
        for marker in find_commit_markers() - markers_before_resume
    ] == ["recommendations"]
    assert (
        ModelStore(spark, lake.path("models", "bankruptcy"))
        .table("predictions")
        .count()
        == 600
    )
    expected_bankrupt = {
        p["company_id"]: meets_bankruptcy_rule(p)
        for p in make_labelled_tables()["company_profiles"]
    }
    assert len(recommendations) == len(expected_bankrupt)
    assert (
        sum(
            (row.recommendation == "Avoid") == expected_bankrupt[row.company_id]
            for row in recommendations
        )
        >= 92
    )
