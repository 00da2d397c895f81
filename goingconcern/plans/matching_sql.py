"""DuckDB SQL equivalents of the queries in ``matching``."""

from goingconcern.plans.shared_sql import expand_template, number
from goingconcern.schema import (
    ANALYST_RATIOS,
    LIQUIDITY,
    PROFITABILITY,
    STATEMENT_RATIOS,
)

OUTER_JOIN_KEEP_IDS = f"""
    SELECT coalesce(company_id, id) AS company_id, f.row_id AS financial_row_id,
           r.row_id AS ratio_row_id,
           CASE WHEN company_id = id THEN 'both'
                WHEN f.row_id IS NULL THEN 'ratios_only' ELSE 'financials_only' END AS match_kind,
           {number(LIQUIDITY)} AS liquidity, {number(PROFITABILITY)} AS profitability
    FROM financials f FULL JOIN ratios r ON company_id = id"""

JOIN_COVERAGE = """
    WITH joined AS (
        SELECT coalesce(company_id, id) AS company, f, r,
               CASE WHEN company_id = id THEN 'matched'
                    WHEN company_id IS NOT NULL THEN 'financials_only'
                    WHEN id IS NOT NULL THEN 'ratios_only'
                    WHEN f IS NOT NULL THEN 'financials_null_id'
                    ELSE 'ratios_null_id' END AS coverage
        FROM (SELECT company_id, row_number() OVER () AS f FROM financials)
        FULL JOIN (SELECT id, row_number() OVER () AS r FROM ratios) ON company_id = id)
    SELECT coverage, count(DISTINCT company) AS companies, count(DISTINCT f) AS financial_rows,
           count(DISTINCT r) AS ratio_rows, count(coalesce(f, r)) AS joined_rows
    FROM (SELECT unnest(['matched', 'financials_only', 'ratios_only', 'financials_null_id',
                         'ratios_null_id']) AS coverage)
    LEFT JOIN joined USING (coverage) GROUP BY coverage"""

DUPLICATE_KEY_FANOUT = f"""
    SELECT company_id, coalesce(f.n, 0) AS financial_rows, coalesce(r.n, 0) AS ratio_rows,
           coalesce(f.kinds, 0) AS financial_versions, coalesce(r.kinds, 0) AS ratio_versions,
           coalesce(f.n, 1) * coalesce(r.n, 1) AS joined_rows
    FROM (SELECT company_id, count(*) AS n, count(DISTINCT [{expand_template("@", STATEMENT_RATIOS)}]) AS kinds
          FROM financials GROUP BY 1) f
    FULL JOIN (
          SELECT id AS company_id, count(*) AS n,
                 count(DISTINCT [{expand_template("@", ANALYST_RATIOS)}]) AS kinds
          FROM ratios GROUP BY 1) r USING (company_id)
    WHERE company_id IS NOT NULL AND (f.n > 1 OR r.n > 1)"""

NEAR_MISS_IDS = """
    SELECT financial_id, ratio_id, plain_id, financial_rows, ratio_rows
    FROM (SELECT company_id AS financial_id, lower(trim(company_id, ' ')) AS plain_id,
                 count(*) AS financial_rows
          FROM financials GROUP BY ALL)
    JOIN (SELECT id AS ratio_id, lower(trim(id, ' ')) AS plain_id, count(*) AS ratio_rows
          FROM ratios GROUP BY ALL) USING (plain_id)
    WHERE financial_id != ratio_id AND plain_id != ''"""

FILING_LABEL_AUDIT = """
    SELECT company_id, count(*) FILTER (bankrupt = 1) AS positive_filings,
           count(*) FILTER (bankrupt = 0) AS negative_filings,
           count(*) FILTER (bankrupt IS NULL OR bankrupt NOT IN (0, 1)) AS invalid_filings,
           max(bankrupt) FILTER (bankrupt IN (0, 1)) AS label,
           min(filed_on) FILTER (bankrupt = 1) AS first_filed_on,
           positive_filings > 0 AND negative_filings > 0 AS conflicting,
           coalesce(company_id IN (SELECT company_id FROM financials UNION SELECT id FROM ratios),
                    false) AS known
    FROM (SELECT DISTINCT ON (filing_id) * FROM bankruptcies)
    WHERE company_id IS NOT NULL GROUP BY company_id"""
