import pyarrow.csv
import pytest

from goingconcern.cli import main
from goingconcern.jobs import ingest
from goingconcern.schema import FEED_COLUMNS
from goingconcern.sources.tables import SnapshotTable
from goingconcern.streaming import alerts, daily_risk, risk_changes
from tests.made_up_tables import make_arrow_table, make_labelled_tables, write_rows

TABLES = make_labelled_tables()


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    for feed in ("financials", "ratios", "profiles"):
        table = "company_profiles" if feed == "profiles" else feed
        arrow_table = make_arrow_table(table, TABLES[table]).select(FEED_COLUMNS[feed])
        (tmp_path / "landing" / feed).mkdir(parents=True)
        pyarrow.csv.write_csv(arrow_table, tmp_path / "landing" / feed / "export.csv")
    return tmp_path / "landing"


@pytest.fixture
def inbox(tmp_path):
    log_rows = [{"company_id": "a", "probability": 0.9}]
    for table, rows in (TABLES | {"endpoint_log": log_rows}).items():
        write_rows(tmp_path / "inbox" / table / "first.parquet", table, rows)
    return tmp_path / "inbox"


def test_load_consolidate_and_ingest_landed_files(spark, run, landing, lake, tmp_path):
    folders = (landing / "financials", landing / "ratios", tmp_path / "unified")
    assert "appended_rows=600" in run("load", "nightly", *folders)
    assert "appended_rows=0" in run("load", "nightly", *folders)

    run(
        "consolidate",
        landing,
        tmp_path / "all",
        tmp_path / "skipped",
        "--name",
        "consolidated",
    )
    assert spark.table("consolidated").count() == 600
    run("ingest", landing, lake.root)
    assert ingest.ingest_log_table(lake).read().count() == 3


def test_warehouse_jobs(spark, run, planted_dir, tmp_path):
    run(
        "upsert",
        planted_dir,
        tmp_path / "current",
        tmp_path / "skipped",
        "--name",
        "current_rows",
    )
    assert spark.table("current_rows").count() == 600
    target_args = ("--kind", "orc", "--option", f"path={tmp_path / 'outside'}")
    assert "tax_rate" in run(
        "staged-load", planted_dir, tmp_path / "staged", *target_args
    )


def test_query_train_and_score_pipeline(spark, run, planted_dir, landing, tmp_path):
    table_dir, models_dir, scored_dir = (
        tmp_path / name for name in ("labelled", "models", "scored")
    )
    run("query", "build_labelled_table", planted_dir, "--save-to", table_dir)
    assert "boosted_trees_n2" in run("train", table_dir, models_dir, "--set", "trees=2")
    run("score", models_dir, landing / "profiles", scored_dir, "--threshold", "tuned")
    assert SnapshotTable(spark, str(scored_dir)).read().count() == 100


def test_refresh_promote_and_score_pipeline(run, landing, lake, tmp_path):
    filings = make_arrow_table("bankruptcies", TABLES["bankruptcies"])
    (landing / "bankruptcies").mkdir()
    pyarrow.csv.write_csv(filings, landing / "bankruptcies" / "court.csv")
    table_dir = tmp_path / "labelled"
    models_dir = tmp_path / "models"
    run("refresh", landing, lake.root, table_dir)
    assert "challenger" in run("promote", table_dir, models_dir, "--set", "trees=2")
    assert "Avoid" in run(
        "score", models_dir, landing / "profiles", tmp_path / "scored"
    )


def test_published_tables_are_queryable_with_sql(run, planted_dir, tmp_path):
    run("publish", planted_dir, tmp_path)
    assert "600" in run(
        "sql", tmp_path, "SELECT count(*) FROM unified NATURAL JOIN labels"
    )


def test_run_all_end_to_end(run, planted_dir, lake):
    assert "Invest" in run(
        "run-all", planted_dir, lake.root, "monday", "--set", "trees=2"
    )


def test_streaming_jobs_share_one_lake(spark, run, inbox, lake, model_dir):
    run("watch-sources", inbox, lake.root, "--name", "watched")
    run("watch-profiles", inbox, lake.root, model_dir, "--threshold", "0")
    run("watch-risk-changes", inbox, lake.root)
    run("watch-daily-risk", inbox, lake.root)
    assert spark.table("watched").count() == 600
    assert alerts.alerts_table(lake).read().count() == 100
    assert risk_changes.risk_changes_table(lake).read().count() == 1
    assert daily_risk.dashboard_table(lake).read().count() == 1


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["query", "no_such_query", "data"],
        ["train", "table", "models", "--set", "trees"],
        ["score", "models", "profiles", "scored", "--threshold", "50"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
