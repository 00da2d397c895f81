"""Queries that map the sources and load them into the lake and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from goingconcern.jobs import load, zones
from goingconcern.jobs.catalog import SqlCatalog
from goingconcern.operators.mapping import (
    ANALYST_MAPPING,
    ColumnMapping,
    apply_mapping,
    audit_decimal_types,
)
from goingconcern.operators.replies import build_recommendations
from goingconcern.plans.shared import load_labelled_companies, get_output_lake
from goingconcern.schema import ANALYST_RATIOS, RATIO_DECIMAL
from goingconcern.sources.inputs import (
    read_labelled_sources,
    read_ratio_sources,
    read_source,
)

# Common defaults for an unparameterized DECIMAL, plus the type that the warehouse declares.
CANDIDATE_DECIMALS = ("decimal(10,0)", "decimal(10,2)", RATIO_DECIMAL)

_COMPANY_OVERVIEW_SQL = """
    SELECT company_id, unified.debt_ratio_percentage AS debt_text,
           features.working_capital_to_total_assets AS liquidity,
           features.net_income_to_total_assets AS profitability,
           bankrupt, probability, risk, recommendation
    FROM unified JOIN features USING (company_id) JOIN labels USING (company_id)
    LEFT JOIN scored USING (company_id)"""


def mapped_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every analyst row to the warehouse column names and types."""
    key_mappings = [
        ColumnMapping("row_id", "row_id", "bigint"),
        ColumnMapping("ID", "company_id"),
    ]
    return apply_mapping(
        read_source(spark, data_dir, "ratios"), [*key_mappings, *ANALYST_MAPPING]
    )


def decimal_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit analyst ratios for overflow, rounding and value collisions per candidate decimal type."""
    ratios_df = read_source(spark, data_dir, "ratios")
    return audit_decimal_types(ratios_df, ANALYST_RATIOS, CANDIDATE_DECIMALS)


def staged_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the joined rows into a Parquet target via staging and return its control totals."""
    lake = get_output_lake(spark, out_dir)
    joined_df = load.join_sources(*read_ratio_sources(spark, data_dir))
    target_options = {"path": lake.path("warehouse", "unified")}
    loaded_df = load.run_staged_load(
        joined_df, "parquet", target_options, lake.path("staging", "unified")
    )
    return load.control_totals(loaded_df)


def publish_lake_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the raw, cleaned and training zones and return an inventory of their datasets."""
    lake = get_output_lake(spark, out_dir)
    zones.publish_zones(*read_labelled_sources(spark, data_dir), lake)
    return zones.zone_inventory(lake)


def build_labelled_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "labelled_companies",
) -> DataFrame:
    """Write the labelled table for exploration and training, registered in the catalog as ``name``."""
    table = get_output_lake(spark, out_dir).snapshot(
        "warehouse", "labelled_companies", name
    )
    return table.replace(load_labelled_companies(spark, data_dir))


def publish_sql_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist four catalog entries and join them in a new session given only the catalog path."""
    catalog = SqlCatalog(
        spark, get_output_lake(spark, out_dir).path("warehouse", "catalog")
    )
    catalog.publish_companies(*read_labelled_sources(spark, data_dir))
    catalog.publish_scores(
        build_recommendations(read_source(spark, data_dir, "endpoint_log"))
    )
    return SqlCatalog(spark.newSession(), catalog.folder).sql(_COMPANY_OVERVIEW_SQL)
