"""Exploratory report comparing bankrupt and healthy companies."""

from pyspark.sql import DataFrame

from goingconcern.operators.cohorts import compute_risk_factor_lift
from goingconcern.operators.statistics import compute_dispersion, rank_indicators
from goingconcern.session import run_concurrently
from goingconcern.sources.tables import Lake


def write_report(companies: DataFrame, lake: Lake) -> DataFrame:
    """Write the risk factor findings, indicator ranking and class dispersion; return the findings.

    The labelled companies are read several times; materialize or checkpoint them first.
    """
    findings, *_ = run_concurrently(
        lake.spark,
        [
            lambda: lake.snapshot("reports", "findings").replace(
                compute_risk_factor_lift(companies)
            ),
            lambda: lake.snapshot("reports", "indicators").replace(
                rank_indicators(companies)
            ),
            lambda: lake.snapshot("reports", "spread_by_class").replace(
                compute_dispersion(companies)
            ),
        ],
    )
    return findings
