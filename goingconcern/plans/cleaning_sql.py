"""DuckDB reference SQL for the queries in ``cleaning``."""

from goingconcern.plans.shared_sql import (
    AS_NUMBERS,
    COMPANIES_CTE,
    unpivot_sql,
    expand_template,
    latest,
    number,
)
from goingconcern.schema import (
    ANALYST_RATIOS,
    DEBT,
    NET_WORTH,
    RATIOS,
    STATEMENT_RATIOS,
)

_SOURCES = (
    ("financials", "company_id", STATEMENT_RATIOS),
    ("ratios", "id", ANALYST_RATIOS),
)


def _text_profile_sql(table: str, _: str, ratios: tuple[str, ...]) -> str:
    return f"""
        SELECT '{table}' AS source_table, feature AS column_name, count(row_id) AS row_count,
               count(row_id) - count(v) AS nulls, count(*) FILTER (trim(v, ' ') = '') AS blanks,
               count(n) AS numbers,
               count(*) FILTER (n IS NULL AND trim(v, ' ') != '') AS unparsable,
               count(*) FILTER (n < 0 OR n > 1) AS out_of_range,
               (count(row_id) - count(n)) / nullif(count(row_id), 0) AS missing_share
        FROM (SELECT unnest({list(ratios)}) AS feature)
        LEFT JOIN (SELECT *, {number("v")} AS n FROM {unpivot_sql(table, ratios)}) USING (feature)
        GROUP BY feature"""


def _rejects_sql(table: str, key: str, ratios: tuple[str, ...]) -> str:
    return f"""
        SELECT '{table}' AS source_table, row_id, {key} AS company_id, feature AS column_name,
               v AS raw_value, 'not_a_number' AS reason
        FROM {unpivot_sql(table, ratios)} WHERE trim(v, ' ') != '' AND {number("v")} IS NULL
        UNION ALL
        SELECT '{table}', row_id, NULL, '{key}', NULL, 'missing_id'
        FROM {table} WHERE {key} IS NULL"""


def _delivery_quality_sql(table: str, key: str, ratios: tuple[str, ...]) -> str:
    return f"""
        SELECT '{table}' AS source_table, source_file, count(*) AS row_count,
               count(*) - count(DISTINCT row_id) AS repeated_rows,
               count(DISTINCT row_id) FILTER ({key} IS NULL) AS null_id_rows,
               count(DISTINCT row_id) FILTER ({expand_template(f"{number('@')} IS NULL", ratios, " OR ")})
                   AS incomplete_rows,
               count(DISTINCT row_id) FILTER (row_id IN (SELECT row_id FROM {latest(table, key)}))
                   AS current_rows,
               count(DISTINCT row_id) FILTER (landed_at > exported_at + INTERVAL 24 HOUR)
                   AS late_rows
        FROM {table} GROUP BY source_file"""


MISSING_VALUE_PROFILE = " UNION ALL ".join(
    _text_profile_sql(*source)
    for source in (*_SOURCES, ("company_profiles", "company_id", RATIOS))
)

REJECT_VALUES = " UNION ALL ".join(_rejects_sql(*source) for source in _SOURCES)

DELIVERY_QUALITY_REPORT = " UNION ALL ".join(
    _delivery_quality_sql(*source) for source in _SOURCES
)

DROP_INCOMPLETE = f"""
    WITH {COMPANIES_CTE} SELECT * FROM companies WHERE {expand_template("@ IS NOT NULL", RATIOS, " AND ")}"""

FILL_CONSTANT = f"""
    WITH {COMPANIES_CTE}
    SELECT company_id, {expand_template("coalesce(c.@, 0) AS @", RATIOS)},
           {expand_template("if(c.@ IS NULL, 1, 0)", RATIOS, " + ")} AS filled_ratios
    FROM companies c"""

FILL_MEDIAN = f"""
    WITH {COMPANIES_CTE}, medians AS (SELECT {expand_template("median(@) AS @", RATIOS)} FROM companies)
    SELECT row_id, company_id, {expand_template("coalesce(p.@, (SELECT @ FROM medians)) AS @", RATIOS)},
           {expand_template("if(p.@ IS NULL AND (SELECT @ FROM medians) IS NOT NULL, 1, 0)", RATIOS, " + ")}
               AS filled_ratios
    FROM (SELECT row_id, company_id, {AS_NUMBERS} FROM company_profiles) p"""

FILL_FROM_EARLIER_ROWS = f"""
    SELECT company_id, arg_min(s.row_id, age) AS row_id,
           {expand_template("arg_min(s.@, age) AS @", STATEMENT_RATIOS)},
           {expand_template("if(min(age) FILTER (s.@ IS NOT NULL) > 1, 1, 0)", STATEMENT_RATIOS, " + ")}
               AS filled_ratios
    FROM (SELECT company_id, row_id, {expand_template(f"{number('@')} AS @", STATEMENT_RATIOS)},
                 rank() OVER (PARTITION BY company_id ORDER BY exported_at DESC, row_id DESC) AS age
          FROM financials WHERE company_id IS NOT NULL) s
    GROUP BY company_id"""

DEDUP_LATEST = f"""
    SELECT company_id, row_id, {expand_template("@", STATEMENT_RATIOS)}, source_file, exported_at, dropped_rows
    FROM {latest("financials")}
    JOIN (SELECT company_id, count(*) - 1 AS dropped_rows FROM financials GROUP BY 1)
    USING (company_id)"""

RESTATED_VALUES = f"""
    SELECT company_id, feature AS column_name, count(*) AS reports,
           count(*) FILTER (n != before) AS changes,
           first(n ORDER BY exported_at, row_id) AS earliest_value,
           last(n ORDER BY exported_at, row_id) AS latest_value,
           max(abs(n - before)) AS largest_step
    FROM (SELECT *, lag(n) OVER (PARTITION BY company_id, feature ORDER BY exported_at, row_id)
                        AS before
          FROM (SELECT DISTINCT company_id, feature, exported_at, row_id, {number("v")} AS n
                FROM {unpivot_sql("financials", STATEMENT_RATIOS)})
          WHERE company_id IS NOT NULL AND n IS NOT NULL)
    GROUP BY company_id, feature HAVING min(n) < max(n)"""

STANDARD_NAMES = r"""
    SELECT row_id, company_id, company,
           nullif(regexp_replace(
               trim(regexp_replace(replace(lower(company), '&', ' and '),
                                   '[.,"\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '),
               '( (inc|corp|ag|ltd|llc|gmbh|co))+$', ''), '') AS standard_name
    FROM company_profiles"""

IDENTITY_CHECK = f"""
    SELECT DISTINCT row_id, company_id, {number(DEBT)} AS debt, {number(NET_WORTH)} AS net_worth,
           debt + net_worth - 1 AS gap
    FROM financials WHERE abs(gap) > 1e-6"""

CROSS_SOURCE_MISMATCHES = f"""
    WITH {COMPANIES_CTE}
    SELECT *, financial_value - ratio_value AS gap
    FROM (SELECT company_id, 'operating_profit' AS measure,
                 operating_profit_per_share AS financial_value,
                 operating_profit_paid_in_capital AS ratio_value
          FROM companies
          UNION ALL
          SELECT company_id, 'pre_tax_profit', per_share_net_profit_pre_tax,
                 net_profit_before_tax_to_paid_in_capital
          FROM companies)
    WHERE abs(gap) > 25e-3"""
