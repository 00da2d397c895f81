"""DuckDB SQL equivalents of the queries in ``modelling`` that have exact results."""

from goingconcern.plans.shared_sql import COMPANIES_CTE, expand_template
from goingconcern.schema import RATIOS

ASSEMBLED_FEATURES = f"""
    WITH {COMPANIES_CTE}
    SELECT company_id, bankrupt, [{expand_template("coalesce(@, median(@) OVER (), 0)", RATIOS)}] AS features,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY bankrupt)) AS weight
    FROM labelled"""
