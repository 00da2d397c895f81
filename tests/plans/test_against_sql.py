"""Compare every query that has an exact result with an independent DuckDB SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from goingconcern.operators import ordered
from goingconcern.plans import (
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    files,
    files_sql,
    loading,
    loading_sql,
    matching,
    matching_sql,
    modelling,
    modelling_sql,
    monitoring,
    monitoring_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    cleaning.missing_value_profile: cleaning_sql.MISSING_VALUE_PROFILE,
    cleaning.reject_values: cleaning_sql.REJECT_VALUES,
    cleaning.drop_incomplete: cleaning_sql.DROP_INCOMPLETE,
    cleaning.fill_constant: cleaning_sql.FILL_CONSTANT,
    cleaning.fill_median: cleaning_sql.FILL_MEDIAN,
    cleaning.fill_from_earlier_rows: cleaning_sql.FILL_FROM_EARLIER_ROWS,
    cleaning.dedup_latest: cleaning_sql.DEDUP_LATEST,
    cleaning.restated_values: cleaning_sql.RESTATED_VALUES,
    cleaning.name_standardise: cleaning_sql.STANDARD_NAMES,
    cleaning.identity_check: cleaning_sql.IDENTITY_CHECK,
    cleaning.cross_source_mismatches: cleaning_sql.CROSS_SOURCE_MISMATCHES,
    cleaning.delivery_quality_report: cleaning_sql.DELIVERY_QUALITY_REPORT,
    exploration.eda_findings_report: exploration_sql.EDA_FINDINGS,
    exploration.feature_profile: exploration_sql.FEATURE_PROFILE,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.indicator_rank: exploration_sql.INDICATOR_RANK,
    exploration.indicator_auc: exploration_sql.INDICATOR_AUC,
    exploration.dispersion_by_class: exploration_sql.DISPERSION_BY_CLASS,
    exploration.histogram_by_class: exploration_sql.HISTOGRAM_BY_CLASS,
    exploration.ratio_outliers: exploration_sql.RATIO_OUTLIERS,
    exploration.feature_corr: exploration_sql.FEATURE_CORRELATIONS,
    exploration.risk_cohorts: exploration_sql.RISK_COHORTS,
    exploration.risk_heatmap: exploration_sql.RISK_HEATMAP,
    exploration.debt_bands: exploration_sql.DEBT_BANDS,
    exploration.decile_bankruptcy_rates: exploration_sql.DECILE_BANKRUPTCY_RATES,
    exploration.filings_dashboard: exploration_sql.FILINGS_DASHBOARD,
    exploration.sql_company_screen: exploration_sql.COMPANY_SCREEN,
    files.header_audit: files_sql.HEADER_AUDIT,
    files.malformed_lines: files_sql.MALFORMED_LINES,
    files.redelivered_files: files_sql.REDELIVERED_FILES,
    files.union_analyst_files: files_sql.UNION_ANALYST_FILES,
    loading.mapped_ratios: loading_sql.MAPPED_RATIOS,
    loading.decimal_cast_audit: loading_sql.DECIMAL_CAST_AUDIT,
    loading.staged_warehouse_load: loading_sql.STAGED_WAREHOUSE_LOAD,
    loading.publish_lake_zones: loading_sql.LAKE_ZONE_INVENTORY,
    loading.build_labelled_table: loading_sql.LABELLED_TABLE,
    matching.outer_join_keep_ids: matching_sql.OUTER_JOIN_KEEP_IDS,
    matching.join_coverage: matching_sql.JOIN_COVERAGE,
    matching.duplicate_key_fanout: matching_sql.DUPLICATE_KEY_FANOUT,
    matching.near_miss_ids: matching_sql.NEAR_MISS_IDS,
    matching.filing_label_audit: matching_sql.FILING_LABEL_AUDIT,
    modelling.assemble_features: modelling_sql.ASSEMBLED_FEATURES,
    monitoring.confusion_metrics: monitoring_sql.CONFUSION_METRICS,
    monitoring.threshold_sweep: monitoring_sql.THRESHOLD_SWEEP,
    monitoring.best_f1_threshold: monitoring_sql.BEST_F1_THRESHOLD,
    monitoring.ranking_quality: monitoring_sql.RANKING_QUALITY,
    monitoring.probability_calibration: monitoring_sql.PROBABILITY_CALIBRATION,
    monitoring.risk_recommendation: monitoring_sql.RISK_RECOMMENDATION,
    monitoring.profile_peer_percentiles: monitoring_sql.PROFILE_PEER_PERCENTILES,
    monitoring.scoring_input_drift: monitoring_sql.SCORING_INPUT_DRIFT,
    monitoring.warning_lead_time: monitoring_sql.WARNING_LEAD_TIMES,
    loading.publish_sql_catalog: loading_sql.COMPANY_OVERVIEW,
}

# Physical plan nodes that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, as query planning dominates each."""
    data_dir = request.getfixturevalue(request.param)
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_dir":
            patch.setattr(ordered, "MAX_UNSLICED_ROWS", 0)
        yield {
            query: pool.submit(compare, spark, query, data_dir)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
