"""DuckDB reference SQL for the queries in ``exploration`` that have exact results."""

from goingconcern.plans.shared_sql import COMPANIES_CTE

_BANKRUPTCY_RATE_AGGS = """count(*) AS companies, count(*) FILTER (bankrupt = 1) AS bankrupt_companies,
    avg(bankrupt) AS bankruptcy_rate"""

EDA_FINDINGS = f"""
    WITH {COMPANIES_CTE},
    members AS (
        SELECT bankrupt, liquidity < mid_liquidity AS illiquid,
               profitability < mid_profitability AS unprofitable, debt > mid_debt AS indebted,
               unnest(['all', if(illiquid, 'low_liquidity', NULL),
                       if(unprofitable, 'low_profitability', NULL), if(indebted, 'high_debt', NULL),
                       if(illiquid AND unprofitable, 'low_both', NULL),
                       if(illiquid AND unprofitable AND indebted, 'low_both_high_debt', NULL)])
                   AS segment
        FROM indicators)
    SELECT segment, count(bankrupt) AS companies,
           count(*) FILTER (bankrupt = 1) AS bankrupt_companies, avg(bankrupt) AS bankruptcy_rate,
           avg(bankrupt) / (SELECT nullif(avg(bankrupt), 0) FROM labelled) AS lift,
           bankrupt_companies / (SELECT nullif(sum(bankrupt), 0) FROM labelled) AS captured
    FROM (SELECT unnest(['all', 'low_liquidity', 'low_profitability', 'high_debt', 'low_both',
                         'low_both_high_debt']) AS segment)
    LEFT JOIN members USING (segment) GROUP BY segment"""

FEATURE_PROFILE = f"""
    WITH {COMPANIES_CTE}
    SELECT feature, count(v) AS present_count,
           (SELECT count(*) FROM companies) - count(v) AS missing_count, min(v) AS min_value,
           max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS sd
    FROM features LEFT JOIN present USING (feature) GROUP BY feature"""

CLASS_BALANCE = f"""
    WITH {COMPANIES_CTE}
    SELECT bankrupt, count(company_id) AS companies,
           count(company_id) / (SELECT nullif(count(*), 0) FROM labelled) AS share,
           (SELECT count(*) FROM labelled) / nullif(2 * count(company_id), 0) AS class_weight
    FROM (SELECT unnest([0, 1]) AS bankrupt) LEFT JOIN labelled USING (bankrupt)
    GROUP BY bankrupt"""

INDICATOR_RANK = f"""
    WITH {COMPANIES_CTE}
    SELECT *, CAST(row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)
                   AS INTEGER) AS strength_rank
    FROM (SELECT feature, count(v) AS companies,
                 if(min(v) < max(v) AND min(bankrupt) < max(bankrupt), corr(v, bankrupt), NULL)
                     AS correlation,
                 (avg(v) FILTER (bankrupt = 1) - avg(v) FILTER (bankrupt = 0)) / nullif(sqrt(
                     (var_samp(v) FILTER (bankrupt = 1)
                      + var_samp(v) FILTER (bankrupt = 0)) / 2), 0)
                     AS effect_size
          FROM features LEFT JOIN present USING (feature) GROUP BY feature)"""

INDICATOR_AUC = f"""
    WITH {COMPANIES_CTE},
    ranked AS (
        SELECT feature, bankrupt, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
               sum(bankrupt) OVER up / nullif(sum(bankrupt) OVER whole, 0)
                   - sum(1 - bankrupt) OVER up / nullif(sum(1 - bankrupt) OVER whole, 0) AS gap
        FROM present
        WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY v))
    SELECT feature, count(*) FILTER (bankrupt = 1) AS bankrupt_companies,
           count(*) FILTER (bankrupt = 0) AS healthy_companies,
           (avg(mid_rank) FILTER (bankrupt = 1) - (bankrupt_companies + 1) / 2)
               / nullif(healthy_companies, 0) AS auc,
           max(abs(gap)) AS max_gap
    FROM features LEFT JOIN ranked USING (feature) GROUP BY feature"""

DISPERSION_BY_CLASS = f"""
    WITH {COMPANIES_CTE}
    SELECT feature, bankrupt, count(*) AS companies, avg(v) AS mean_value, stddev_samp(v) AS sd,
           min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
           quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM present GROUP BY ALL"""

HISTOGRAM_BY_CLASS = f"""
    WITH {COMPANIES_CTE}
    SELECT feature, bankrupt, CAST(least(greatest(floor(v * 100), -1), 100) AS INTEGER) AS bin,
           count(*) AS companies,
           count(*) / sum(count(*)) OVER (PARTITION BY feature, bankrupt) AS class_share
    FROM present GROUP BY 1, 2, 3"""

RATIO_OUTLIERS = f"""
    WITH {COMPANIES_CTE}
    SELECT company_id, feature, v AS ratio_value, q1 - 3 * (q3 - q1) AS lower_fence,
           q3 + 3 * (q3 - q1) AS upper_fence, if(v < lower_fence, 'low', 'high') AS side
    FROM present
    JOIN (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
          FROM present GROUP BY feature) USING (feature)
    WHERE v NOT BETWEEN lower_fence AND upper_fence"""

FEATURE_CORRELATIONS = f"""
    WITH {COMPANIES_CTE},
    measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
               if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
        FROM present a JOIN present b ON a.company_id = b.company_id AND a.feature < b.feature
        GROUP BY ALL)
    SELECT feature_a, feature_b, coalesce(n, 0) AS companies, correlation,
           coalesce(abs(correlation) >= 0.95, false) AS redundant
    FROM (SELECT a.feature AS feature_a, b.feature AS feature_b
          FROM features a JOIN features b ON a.feature < b.feature)
    LEFT JOIN measured USING (feature_a, feature_b)"""

RISK_COHORTS = f"""
    WITH {COMPANIES_CTE}
    SELECT CASE WHEN liquidity IS NULL THEN 'unknown'
                WHEN liquidity < mid_liquidity THEN 'low' ELSE 'high' END AS liquidity_level,
           CASE WHEN profitability IS NULL THEN 'unknown'
                WHEN profitability < mid_profitability THEN 'low' ELSE 'high' END
               AS profitability_level,
           {_BANKRUPTCY_RATE_AGGS}
    FROM indicators GROUP BY 1, 2"""

DEBT_BANDS = f"""
    WITH {COMPANIES_CTE}
    SELECT CAST(if(debt IS NULL, 99, least(greatest(floor(debt * 10), -1), 10)) AS INTEGER) AS band,
           {_BANKRUPTCY_RATE_AGGS}
    FROM indicators GROUP BY 1"""

RISK_HEATMAP = f"""
    WITH {COMPANIES_CTE}
    SELECT CAST(least(greatest(floor(liquidity * 50), -1), 50) AS INTEGER) AS liquidity_bin,
           CAST(least(greatest(floor(profitability * 50), -1), 50) AS INTEGER) AS profitability_bin,
           {_BANKRUPTCY_RATE_AGGS}, avg(debt) AS mean_debt
    FROM indicators WHERE liquidity IS NOT NULL AND profitability IS NOT NULL GROUP BY 1, 2"""

DECILE_BANKRUPTCY_RATES = f"""
    WITH {COMPANIES_CTE}
    SELECT feature, CAST(1 + 10 * smaller // n AS INTEGER) AS decile, min(v) AS min_value,
           max(v) AS max_value, {_BANKRUPTCY_RATE_AGGS}
    FROM (SELECT *, rank() OVER (PARTITION BY feature ORDER BY v) - 1 AS smaller,
                 count(*) OVER (PARTITION BY feature) AS n
          FROM present)
    GROUP BY 1, 2"""

FILINGS_DASHBOARD = f"""
    WITH {COMPANIES_CTE},
    periods AS (
        SELECT *, unnest(['month', 'quarter', 'year', 'unknown', 'all']) AS grain,
               unnest([strftime(day, '%Y-%m'), strftime(day, '%Y-Q') || quarter(day),
                       strftime(day, '%Y'), if(day IS NULL, 'unknown', NULL), 'all']) AS period
        FROM indicators
        JOIN (SELECT company_id, min(filed_on) AS day FROM bankruptcies WHERE bankrupt = 1
              GROUP BY 1) USING (company_id))
    SELECT period, grain, count(*) AS bankrupt_companies, avg(liquidity) AS mean_liquidity,
           avg(profitability) AS mean_profitability, avg(debt) AS mean_debt
    FROM periods WHERE period IS NOT NULL GROUP BY ALL"""

COMPANY_SCREEN = f"""
    WITH {COMPANIES_CTE}
    SELECT company_id, liquidity, profitability, debt FROM indicators
    WHERE bankrupt = 0 AND liquidity > mid_liquidity AND profitability > mid_profitability
      AND debt < mid_debt"""
