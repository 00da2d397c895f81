"""DuckDB SQL equivalents of the queries in ``monitoring`` that have exact results."""

from goingconcern.plans.shared_sql import (
    COMPANIES_CTE,
    IS_BANKRUPT,
    unpivot_sql,
    latest,
    number,
)
from goingconcern.schema import INDICATORS, RATIOS

_SCORES_CTE = f"""
    scores AS (
        SELECT model_name, probability, {IS_BANKRUPT} AS bankrupt FROM endpoint_log
        WHERE company_id IS NOT NULL AND probability BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY model_name, company_id ORDER BY scored_at DESC, request_id DESC) = 1)"""

_PRECISION_RECALL_F1 = """tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (probability >= {threshold} AND bankrupt = 1) AS tp,
        count(*) FILTER (probability >= {threshold} AND bankrupt = 0) AS fp,
        count(*) FILTER (probability < {threshold} AND bankrupt = 1) AS fn"""


def _percentile_sql(indicator: str, ratio: str) -> str:
    return f"""(SELECT avg(CAST(known.{indicator} <= {number(f"profile.{ratio}")} AS INTEGER))
                FROM indicators known) AS {indicator}_percentile"""


CONFUSION_METRICS = f"""
    WITH {_SCORES_CTE}
    SELECT model_name, {_confusion_counts_sql("0.5")}, count(*) - tp - fp - fn AS tn,
           (tp + tn) / count(*) AS accuracy, {_PRECISION_RECALL_F1}, avg(bankrupt) AS base_rate
    FROM scores GROUP BY model_name"""

THRESHOLD_SWEEP = f"""
    WITH {_SCORES_CTE}
    SELECT model_name, CAST(pct AS INTEGER) AS threshold_pct, {_confusion_counts_sql("pct / 100")}, {_PRECISION_RECALL_F1}
    FROM (SELECT *, unnest(range(101)) AS pct FROM scores) GROUP BY model_name, pct"""

BEST_F1_THRESHOLD = f"""
    WITH {_SCORES_CTE}
    SELECT model_name, threshold, {_confusion_counts_sql("threshold")}, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM scores JOIN (SELECT DISTINCT model_name, probability AS threshold FROM scores)
    USING (model_name)
    GROUP BY model_name, threshold
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""

RANKING_QUALITY = f"""
    WITH {_SCORES_CTE}
    SELECT model_name, count(*) AS companies, count(*) FILTER (bankrupt = 1) AS bankrupt_companies,
           (avg(mid_rank) FILTER (bankrupt = 1) - (bankrupt_companies + 1) / 2)
               / nullif(companies - bankrupt_companies, 0) AS roc_area,
           avg(hit_rate) FILTER (bankrupt = 1) AS average_precision
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
                 avg(bankrupt) OVER (PARTITION BY model_name ORDER BY probability DESC) AS hit_rate
          FROM scores WINDOW up AS (PARTITION BY model_name ORDER BY probability))
    GROUP BY model_name"""

PROBABILITY_CALIBRATION = f"""
    WITH {_SCORES_CTE}
    SELECT model_name, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin,
           count(*) AS companies, count(*) FILTER (bankrupt = 1) AS bankrupt_companies,
           avg(probability) AS mean_probability, avg(bankrupt) AS bankruptcy_rate,
           avg(pow(probability - bankrupt, 2)) AS squared_error
    FROM scores GROUP BY 1, 2"""

RISK_RECOMMENDATION = """
    SELECT company_id, model_name, probability, scored_at,
           CASE WHEN probability >= 0.5 THEN 'High Risk' WHEN probability < 0.5 THEN 'Low Risk' END
               AS risk,
           CASE risk WHEN 'High Risk' THEN 'Avoid' WHEN 'Low Risk' THEN 'Invest' END
               AS recommendation
    FROM (SELECT DISTINCT company_id FROM endpoint_log WHERE company_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT ON (company_id) * FROM endpoint_log WHERE probability BETWEEN 0 AND 1
               ORDER BY company_id, scored_at DESC, request_id DESC) USING (company_id)"""

PROFILE_PEER_PERCENTILES = f"""
    WITH {COMPANIES_CTE}
    SELECT company_id, company, {", ".join(_percentile_sql(*entry) for entry in INDICATORS.items())}
    FROM {latest("company_profiles")} profile"""

SCORING_INPUT_DRIFT = f"""
    WITH {COMPANIES_CTE},
    edges AS (
        SELECT feature, list_transform(range(1, 10), lambda k: vs[(k * len(vs) + 9) // 10]) AS edges
        FROM (SELECT feature, list(v ORDER BY v) AS vs FROM present GROUP BY feature)),
    binned AS (
        SELECT feature, is_known, coalesce(len(list_filter(edges, lambda e: e < v)), 0) AS bin
        FROM (SELECT feature, v, true AS is_known FROM present
              UNION ALL
              SELECT feature, {number("v")}, false
              FROM {unpivot_sql("(SELECT DISTINCT * FROM company_profiles)", RATIOS)})
        LEFT JOIN edges USING (feature) WHERE v IS NOT NULL),
    bins AS (
        SELECT feature, count(*) FILTER (is_known) AS known, count(*) FILTER (NOT is_known) AS asked
        FROM (SELECT feature, unnest(range(10)) AS bin FROM features)
        LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin),
    shares AS (
        SELECT *, (known + 5e-1) / (sum(known) OVER (PARTITION BY feature) + 5) AS a,
               (asked + 5e-1) / (sum(asked) OVER (PARTITION BY feature) + 5) AS b
        FROM bins)
    SELECT feature, CAST(sum(known) AS BIGINT) AS known_count,
           CAST(sum(asked) AS BIGINT) AS profile_count,
           if(known_count > 0 AND profile_count > 0, sum((a - b) * ln(a / b)), NULL)
               AS stability_index
    FROM shares GROUP BY feature"""

WARNING_LEAD_TIMES = """
    WITH failures AS (
        SELECT company_id, min(filed_on) AS first_filed_on FROM bankruptcies
        WHERE bankrupt = 1 AND company_id IS NOT NULL AND filed_on IS NOT NULL GROUP BY ALL),
    earlier AS (
        SELECT company_id, scored_at, probability >= 0.5 AS warns,
               bool_and(probability >= 0.5) OVER (
                   PARTITION BY company_id ORDER BY scored_at DESC, request_id DESC) AS unbroken
        FROM (SELECT DISTINCT * FROM endpoint_log) JOIN failures USING (company_id)
        WHERE probability BETWEEN 0 AND 1 AND scored_at < first_filed_on)
    SELECT company_id, first_filed_on, count(warns) AS replies, count(*) FILTER (warns) AS warnings,
           CASE WHEN replies = 0 THEN 'unscored' WHEN warnings = 0 THEN 'missed'
                WHEN bool_or(unbroken) THEN 'warned' ELSE 'withdrawn' END AS outcome,
           min(scored_at) FILTER (unbroken) AS warned_since,
           CAST(first_filed_on - CAST(warned_since AS DATE) AS INTEGER) AS lead_days
    FROM failures LEFT JOIN earlier USING (company_id) GROUP BY company_id, first_filed_on"""
