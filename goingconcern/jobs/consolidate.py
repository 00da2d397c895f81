"""Consolidate landed files from three feeds into one cleaned, labelled row per company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.operators.companies import (
    merge_company_sources,
    union_company_sources,
    cast_features,
)
from goingconcern.session import checkpoint, run_concurrently, new_scratch_folder
from goingconcern.sources import feeds, landing
from goingconcern.sources.tables import SnapshotTable

_FEEDS = ("financials", "ratios", "bankruptcies")


def run_consolidation(
    spark: SparkSession,
    landing_dir: str,
    target: SnapshotTable,
    quarantine: SnapshotTable,
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the target table from all files under ``landing_dir`` and return its rows.

    Malformed lines, records without an id and unreadable files are quarantined. See
    ``landing.list_landed_files`` for the folder layout and manifest format.
    """
    files_df = landing.list_landed_files(spark, landing_dir, manifest_df).filter(
        F.col("feed") != "profiles"
    )
    unknown_feed_reason = F.when(~F.col("feed").isin(*_FEEDS), "unknown_feed")
    files_df = checkpoint(
        files_df.withColumn("skipped", F.coalesce("skipped", unknown_feed_reason))
    )
    parsed_df = landing.append_skipped_files(landing.parse_listed(files_df), files_df)
    missing_id_reason = F.when(F.isnull(F.get("values", 0)), "missing_id")
    validated_df = parsed_df.withColumn(
        "reason", F.coalesce("reason", missing_id_reason)
    )
    lines_df = landing.stage_lines(
        validated_df, SnapshotTable(spark, new_scratch_folder(spark))
    )
    sources_df = union_company_sources(
        landing.select_valid_records(lines_df, "financials", landing.ARRIVAL_ORDER),
        landing.select_valid_records(lines_df, "ratios", landing.ARRIVAL_ORDER),
        order=landing.ARRIVAL_ORDER,
    )
    companies_df = cast_features(
        merge_company_sources(sources_df, feeds.parse_filings(lines_df))
    )
    rejected_df = landing.select_rejected_lines(
        lines_df, ["feed", "file_id", "file_path"]
    )
    result_df, _ = run_concurrently(
        spark,
        [lambda: target.replace(companies_df), lambda: quarantine.replace(rejected_df)],
    )
    return result_df
