"""DuckDB SQL equivalents of the queries in ``loading``."""

from goingconcern.plans.shared_sql import (
    AS_DECIMALS,
    COMPANIES_CTE,
    WAREHOUSE_RATIOS,
    unpivot_sql,
    decimal_cast_sql,
    expand_template,
    latest,
    number,
)
from goingconcern.schema import ANALYST_RATIOS, RATIOS, STATEMENT_RATIOS


def _inventory_sql(
    dataset_path: str,
    relation: str,
    key: str,
    ratios: tuple[str, ...],
    value_template: str = "@",
) -> str:
    zone, dataset = dataset_path.split("/")
    null_count_expr = (
        expand_template(f"CAST({value_template} IS NULL AS INTEGER)", ratios, " + ")
        or "0"
    )
    return f"""
        SELECT '{zone}' AS zone, '{dataset}' AS dataset, count(*) AS row_count,
               count(DISTINCT {key}) AS companies,
               CAST(coalesce(sum({null_count_expr}), 0) AS BIGINT) AS null_ratios
        FROM {relation}"""


def _decimal_audit_sql(digits: str) -> str:
    return f"""
        SELECT feature AS column_name, 'decimal({digits})' AS target_type, count(exact) AS numbers,
               count(exact) - count(stored) AS overflows,
               count(*) FILTER (stored != exact) AS altered,
               count(DISTINCT stored) AS distinct_stored
        FROM (SELECT *, TRY_CAST(exact AS DECIMAL({digits})) AS stored FROM exact_values)
        GROUP BY feature"""


MAPPED_RATIOS = f"SELECT row_id, id AS company_id, {AS_DECIMALS} FROM ratios"

DECIMAL_CAST_AUDIT = f"""
    WITH exact_values AS (
        SELECT feature, {decimal_cast_sql("v", "38,18")} AS exact
        FROM (SELECT unnest({list(ANALYST_RATIOS)}) AS feature)
        LEFT JOIN {unpivot_sql("ratios", ANALYST_RATIOS)} USING (feature))
    {" UNION ALL ".join(map(_decimal_audit_sql, ("10,0", "10,2", "18,9")))}"""

STAGED_WAREHOUSE_LOAD = f"""
    WITH unified AS (
        SELECT company_id, {WAREHOUSE_RATIOS} FROM financials FULL JOIN ratios ON company_id = id)
    SELECT unnest({["company_id", *RATIOS]}) AS column_name, count(*) AS row_count,
           unnest([{expand_template("count(*) - count(@)", ("company_id", *RATIOS))}]) AS null_count,
           unnest([NULL, {expand_template("NULL", STATEMENT_RATIOS)}, {expand_template("sum(@)", ANALYST_RATIOS)}])
               AS total
    FROM unified"""

LAKE_ZONE_INVENTORY = f"WITH {COMPANIES_CTE}" + " UNION ALL ".join(
    [
        _inventory_sql("raw/financials", "financials", "company_id", STATEMENT_RATIOS),
        _inventory_sql("raw/ratios", "ratios", "id", ANALYST_RATIOS),
        _inventory_sql("raw/bankruptcies", "bankruptcies", "company_id", ()),
        _inventory_sql(
            "cleaned/financials",
            latest("financials"),
            "company_id",
            STATEMENT_RATIOS,
            number("@"),
        ),
        _inventory_sql(
            "cleaned/ratios", latest("ratios", "id"), "id", ANALYST_RATIOS, number("@")
        ),
        _inventory_sql(
            "cleaned/bankruptcies",
            "(SELECT DISTINCT company_id FROM bankruptcies WHERE bankrupt = 1) "
            "WHERE company_id IS NOT NULL",
            "company_id",
            (),
        ),
        _inventory_sql("training/companies", "companies", "company_id", RATIOS),
    ]
)

LABELLED_TABLE = f"WITH {COMPANIES_CTE} SELECT * FROM labelled"

COMPANY_OVERVIEW = f"""
    WITH {COMPANIES_CTE},
    scored AS (
        SELECT DISTINCT ON (company_id) company_id, probability, probability >= 0.5 AS is_high
        FROM endpoint_log WHERE probability BETWEEN 0 AND 1
        ORDER BY company_id, scored_at DESC, request_id DESC)
    SELECT company_id, debt_ratio_percentage AS debt_text, liquidity, profitability, bankrupt,
           probability,
           CASE is_high WHEN true THEN 'High Risk' WHEN false THEN 'Low Risk' END AS risk,
           CASE is_high WHEN true THEN 'Avoid' WHEN false THEN 'Invest' END AS recommendation
    FROM merged JOIN indicators USING (company_id) LEFT JOIN scored USING (company_id)"""
