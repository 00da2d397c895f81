"""Check approximate and sampling queries against exact results."""

import numpy as np
import pytest

from goingconcern.operators.cohorts import sample_per_class
from goingconcern.operators.statistics import estimate_percentiles
from goingconcern.plans import exploration, monitoring
from goingconcern.plans.shared import load_labelled_companies
from goingconcern.plans.shared_sql import AS_NUMBERS, COMPANIES_CTE
from goingconcern.schema import RATIOS
from tests.support import run_sql, collect_sorted_tuples

parametrize_data_dirs = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratios_sql = (
        f"SELECT {AS_NUMBERS} FROM (FROM financials UNION ALL BY NAME FROM ratios)"
    )
    ratios_pdf = run_sql(ratios_sql, data_dir)
    estimates = exploration.approx_feature_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(RATIOS) * len(exploration.PROFILE_PERCENTILES)
    for feature, pct, count, estimate in estimates:
        values = np.sort(ratios_pdf[feature].dropna())
        assert count == len(values)
        if count == 0:
            assert estimate is None
        else:
            ranks = 1 + np.flatnonzero(values == estimate)
            assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


def test_approx_percentiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    ranks_df = spark.range(1, 2_000_001, 1, 8).selectExpr("double(id) AS rank")
    estimates_pdf = estimate_percentiles(
        ranks_df, ["rank"], exploration.PROFILE_PERCENTILES
    ).toPandas()
    assert ((estimates_pdf.estimate - 20_000 * estimates_pdf.pct).abs() <= 2_000).all()


@parametrize_data_dirs
def test_approx_distinct_company_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT coalesce(source, 'either'), coalesce(month, 'all'), count(*), count(DISTINCT id)
        FROM (SELECT *, strftime(landed_at, '%Y-%m') AS month
              FROM (SELECT 'financials' AS source, company_id AS id, landed_at FROM financials
                    UNION ALL SELECT 'ratios', id, landed_at FROM ratios))
        GROUP BY CUBE (source, month) HAVING count(*) > 0"""
    exact_rows = sorted(run_sql(exact_counts_sql, data_dir).itertuples(index=False))
    approx_rows = collect_sorted_tuples(
        monitoring.approx_reporting_companies(spark, data_dir)
    )

    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_scatter_sample_is_representative_and_independent_of_row_order(
    spark, medium_dir
):
    eligible_sql = f"""
        WITH {COMPANIES_CTE} SELECT company_id, bankrupt, liquidity, profitability, debt
        FROM indicators WHERE liquidity IS NOT NULL AND profitability IS NOT NULL"""
    eligible_pdf = run_sql(eligible_sql, medium_dir)
    sample_df = exploration.scatter_sample(spark, medium_dir)

    sample_pdf = sample_df.toPandas().merge(eligible_pdf)
    for label, population in eligible_pdf.groupby("bankrupt"):
        class_sample = sample_pdf[sample_pdf.bankrupt == label]
        assert (
            class_sample.company_id.nunique()
            == len(class_sample)
            == min(200, len(population))
        )
        assert (
            abs(population.liquidity.lt(class_sample.liquidity.median()).mean() - 0.5)
            < 0.15
        )
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        sample_per_class(load_labelled_companies(spark, medium_dir).repartition(3))
    )
