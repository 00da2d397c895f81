"""Tests for training on imported tables, promotion and backtests, using synthetic data with a known signal."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from goingconcern.jobs.backtest import run_backtest
from goingconcern.jobs.promotion import run_promotion
from goingconcern.jobs.training import train_on_table
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.store import ModelStore
from goingconcern.plans.shared import load_labelled_companies
from goingconcern.schema import DEBT, RATIOS
from goingconcern.session import checkpoint
from goingconcern.sources.inputs import read_labelled_sources
from goingconcern.sources.labelled import import_labelled
from tests.stops import stopped_before_commit_of
from tests.support import f1, roc_area, collect_sorted_tuples

FAST_TRAINING_SETTINGS = TrainingSettings(trees=[3])


@pytest.fixture(scope="module")
def companies(spark, planted_dir):
    return checkpoint(load_labelled_companies(spark, planted_dir))


def test_external_table_columns_are_matched_by_name(spark, companies, tmp_path):
    string_exprs = [
        f"string({name}) AS {name.upper()}" for name in sorted(RATIOS) if name != DEBT
    ]
    external_df = companies.selectExpr(
        "bankrupt = 1 AS Failed", f"'?' AS {DEBT}", *string_exprs, "company_id"
    )
    external_df.createOrReplaceTempView("foreign_rows")
    predictions = train_on_table(
        spark, "foreign_rows", "failed", str(tmp_path), FAST_TRAINING_SETTINGS
    ).toPandas()
    held_out = predictions[predictions.split == "validation"]
    assert set(predictions.missing_ratios) == {1} and len(predictions) == 600
    leaderboard_row = ModelStore(spark, str(tmp_path)).table("leaderboard").first()
    assert leaderboard_row.f1 == f1(held_out.bankrupt, held_out.prediction) > 0.8


@pytest.mark.parametrize(
    "label", ["0", "nullif(bankrupt, 0)", "pmod(hash(company_id), 3)"]
)
def test_imported_table_requires_exactly_two_classes(spark, companies, tmp_path, label):
    companies.withColumn("bankrupt", F.expr(label)).write.parquet(f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="needs both classes"):
        import_labelled(spark, f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="'failed' is absent"):
        import_labelled(spark, f"{tmp_path}/rows", "failed")


def test_deploys_challenger_only_if_strictly_better_and_committed(
    spark, companies, tmp_path
):
    def promote(df):
        return run_promotion(df, str(tmp_path), FAST_TRAINING_SETTINGS).first().deployed

    def compute_deployed_auc():
        scored = (
            ModelStore(spark, str(tmp_path)).load_model().score(companies).toPandas()
        )
        return roc_area(scored.bankrupt, scored.probability)

    assert (
        promote(companies.withColumn("bankrupt", 1 - F.col("bankrupt"))) == "challenger"
    )
    with stopped_before_commit_of("promotion"):
        promote(companies)
    assert compute_deployed_auc() < 0.5
    assert [promote(companies), promote(companies)] == ["challenger", "incumbent"]
    assert compute_deployed_auc() > 0.9


def test_backtest_uses_only_data_available_at_cutoff(spark, planted_dir, lake):
    financials, ratios, filings = read_labelled_sources(spark, planted_dir)
    month = F.when(F.col("filing_id") % 4 == 0, 6).otherwise(3)
    landed_at = F.make_date(F.lit(2024), month, F.lit(1)).cast("timestamp_ntz")
    cutoffs = date(2024, 3, 1), date(2024, 6, 1)
    tables = lake.snapshot("reports", "advice"), lake.snapshot("reports", "summary")
    run_backtest(
        financials, ratios, filings.withColumn("landed_at", landed_at), cutoffs, *tables
    )

    unscored_row, avoid_row, invest_row = collect_sorted_tuples(tables[1].read())
    assert unscored_row[:3] == (cutoffs[0], None, 600)
    assert (
        avoid_row[2] + invest_row[2]
        == 600 - unscored_row[3] + avoid_row[3] + invest_row[3]
    )
    scored = tables[0].read().where("probability IS NOT NULL").toPandas()
    assert (
        avoid_row[4] > 0.7 and roc_area(scored.later_bankrupt, scored.probability) > 0.9
    )
