"""DuckDB SQL equivalents of the queries in ``files``."""

from goingconcern.plans.shared_sql import AS_DECIMALS, LINES_CTE, feed_records_sql
from goingconcern.schema import FEED_COLUMNS

_EXPECTED_COLUMNS_CASES = " ".join(
    f"WHEN '{feed}' THEN {list(columns)}" for feed, columns in FEED_COLUMNS.items()
)


def _join_matching_names_sql(names_expr: str, condition: str) -> str:
    matching_names = (
        f"list_sort(list_distinct(list_filter({names_expr}, lambda n: {condition})))"
    )
    return f"coalesce(array_to_string({matching_names}, ','), '')"


HEADER_AUDIT = f"""
    WITH {LINES_CTE}
    SELECT file_id, feed, CAST(len(names) AS INTEGER) AS column_count,
           CAST(len(list_filter(names, lambda n, i: n != written[i])) AS INTEGER) AS renamed_count,
           {_join_matching_names_sql("expected", "NOT list_contains(names, n)")} AS missing_columns,
           {_join_matching_names_sql("names", "NOT list_contains(expected, n)")} AS extra_columns,
           {_join_matching_names_sql("names", "len(list_filter(names, lambda m: m = n)) > 1")} AS colliding_columns
    FROM (SELECT *, CASE feed {_EXPECTED_COLUMNS_CASES} ELSE [] END AS expected FROM headers)"""

MALFORMED_LINES = f"""
    WITH {LINES_CTE}
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no, raw_line, reason
    FROM lines WHERE reason IS NOT NULL"""

REDELIVERED_FILES = """
    SELECT file_id, file_path, feed, first_value(file_id) OVER copies AS original_file_id,
           row_number() OVER copies AS copy_no
    FROM landing_files
    WINDOW copies AS (PARTITION BY feed, content ORDER BY landed_at, file_id)
    QUALIFY copy_no > 1"""

UNION_ANALYST_FILES = f"""
    WITH {LINES_CTE}
    SELECT 'file' AS origin, file_path AS source_file, id AS company_id, {AS_DECIMALS}
    FROM {feed_records_sql("ratios")}
    UNION ALL
    SELECT 'table', source_file, id, {AS_DECIMALS} FROM ratios"""
