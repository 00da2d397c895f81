"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

from collections.abc import Iterable

from goingconcern.schema import ANALYST_RATIOS, FEED_COLUMNS, RATIOS, STATEMENT_RATIOS

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def number(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    is_numeric = f"regexp_full_match(trim({expr}, ' '), '{_NUMBER_PATTERN}')"
    return f"if({is_numeric} AND isfinite({cast_expr}), {cast_expr}, NULL)"


def decimal_cast_sql(expr: str, precision_scale: str = "18,9") -> str:
    return f"if({number(expr)} IS NULL, NULL, TRY_CAST(trim({expr}, ' ') AS DECIMAL({precision_scale})))"


def latest(relation: str, key: str = "company_id") -> str:
    return f"""(
        SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY exported_at DESC, row_id DESC) = 1)"""


def unpivot_sql(relation: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots the columns into ``feature`` (name) and ``v`` (value)."""
    return f"""(
        SELECT *, unnest([{expand_template("'@'", columns)}]) AS feature, unnest([{expand_template("@", columns)}]) AS v
        FROM {relation})"""


def feed_records_sql(feed: str) -> str:
    """Build a subquery that selects a feed's valid records. Requires ``LINES_CTE``."""
    select_list = expand_template(
        "nullif(fields[list_position(names, '@')], '') AS @", FEED_COLUMNS[feed]
    )
    return f"""(
        SELECT file_id, file_path, landed_at, line_no, {select_list}
        FROM lines WHERE feed = '{feed}' AND reason IS NULL)"""


def _split_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


AS_NUMBERS = expand_template(f"{number('@')} AS @", RATIOS)
AS_DECIMALS = expand_template(f"{decimal_cast_sql('@')} AS @", ANALYST_RATIOS)
WAREHOUSE_RATIOS = f"{expand_template('@', STATEMENT_RATIOS)}, {AS_DECIMALS}"
IS_BANKRUPT = """CAST(company_id IN (
    SELECT b.company_id FROM bankruptcies b WHERE b.bankrupt = 1 AND b.company_id IS NOT NULL
) AS INTEGER)"""

COMPANIES_CTE = f"""
    merged AS (
        SELECT coalesce(f.company_id, r.id) AS company_id, {expand_template("@", RATIOS)}
        FROM {latest("financials")} f FULL JOIN {latest("ratios", "id")} r ON f.company_id = r.id),
    companies AS (SELECT company_id, {AS_NUMBERS} FROM merged),
    labelled AS (SELECT *, {IS_BANKRUPT} AS bankrupt FROM companies),
    features AS (SELECT unnest([{expand_template("'@'", RATIOS)}]) AS feature),
    present AS (
        SELECT company_id, bankrupt, feature, v FROM {unpivot_sql("labelled", RATIOS)}
        WHERE v IS NOT NULL),
    indicators AS (
        SELECT company_id, bankrupt, working_capital_to_total_assets AS liquidity,
               net_income_to_total_assets AS profitability, debt_ratio_percentage AS debt,
               median(liquidity) OVER () AS mid_liquidity,
               median(profitability) OVER () AS mid_profitability, median(debt) OVER () AS mid_debt
        FROM labelled)"""

LINES_CTE = rf"""
    texts AS (
        SELECT * EXCLUDE (content),
               string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts,
               regexp_extract(texts[1] || ',', '[,\t|]') AS sep
        FROM landing_files),
    headers AS (
        SELECT *, if(texts[1] = '', [], {_split_fields_sql("texts[1]")}) AS written,
               list_transform(written, lambda w:
                   trim(regexp_replace(lower(w), '[^a-z0-9]+', '_', 'g'), '_')) AS names
        FROM texts),
    numbered AS (
        SELECT * EXCLUDE (texts), unnest(texts) AS raw_line,
               generate_subscripts(texts, 1) AS line_no
        FROM headers),
    lines AS (
        SELECT *, {_split_fields_sql("raw_line")} AS fields,
               CASE WHEN NOT regexp_full_match(raw_line || sep,
                            replace('(("([^"]|"")*"|[^"#][^#]*)?[#])*', '#', sep))
                        THEN 'broken_quoting'
                    WHEN len(fields) < len(names) THEN 'too_few_fields'
                    WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
        FROM numbered WHERE line_no > 1 AND raw_line != '')"""
