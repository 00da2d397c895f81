"""Tests for the lake tables and catalog entries that queries create as side effects."""

from goingconcern.plans import (
    cleaning,
    exploration,
    exploration_sql,
    loading,
    loading_sql,
)
from goingconcern.plans.shared_sql import COMPANIES_CTE, WAREHOUSE_RATIOS
from tests.support import assert_matches_sql


def test_eda_report_persists_three_tables(spark, odd_dir, lake):
    exploration.eda_findings_report(spark, odd_dir, lake.root)
    sql_by_table = {
        "findings": exploration_sql.EDA_FINDINGS,
        "indicators": exploration_sql.INDICATOR_RANK,
        "spread_by_class": exploration_sql.DISPERSION_BY_CLASS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(lake.snapshot("reports", name).read(), sql, odd_dir)


def test_rebuilding_labelled_table_replaces_catalog_table(
    spark, small_dir, odd_dir, lake
):
    for data_dir in (small_dir, odd_dir):
        loading.build_labelled_table(spark, data_dir, lake.root)
    assert_matches_sql(
        spark.table("labelled_companies"), loading_sql.LABELLED_TABLE, odd_dir
    )


def test_medians_are_saved_for_later_batches(spark, odd_dir, lake):
    cleaning.fill_median(spark, odd_dir, lake.root)
    medians_sql = f"""
        WITH {COMPANIES_CTE} SELECT feature, median(v) AS median
        FROM features LEFT JOIN present USING (feature) GROUP BY feature"""
    assert_matches_sql(
        lake.snapshot("models", "ratio_medians").read(), medians_sql, odd_dir
    )


def test_company_unified_exposes_warehouse_columns_in_sql(spark, odd_dir):
    exploration.sql_company_screen(spark, odd_dir)
    unified_sql = (
        f"WITH {COMPANIES_CTE} SELECT company_id, {WAREHOUSE_RATIOS} FROM merged"
    )
    assert_matches_sql(spark.sql("SELECT * FROM company_unified"), unified_sql, odd_dir)
