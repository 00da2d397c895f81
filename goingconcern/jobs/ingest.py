"""Ingest each landed file into the raw zone exactly once. Intended to be run by a scheduler.

Writes ``raw/<feed>_records``, ``raw/other_lines`` for feeds without a declared schema,
``quarantine/landed_lines`` and the ingest log ``ledger/ingested_files``, with one row per file.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.schema import FEED_COLUMNS
from goingconcern.session import run_concurrently
from goingconcern.sources import landing
from goingconcern.sources.bookmark import Bookmark, Run
from goingconcern.sources.tables import AppendTable, Lake


def ingest_log_table(lake: Lake) -> AppendTable:
    """Return the log of each file's run, loaded and rejected counts, and ``skipped`` reason."""
    return lake.log("ledger", "ingested_files")


def raw_records_table(lake: Lake, feed: str) -> AppendTable:
    """Return a feed's raw table of valid records, stored as strings with their file and line.

    Each run appends one batch.
    """
    return lake.log("raw", f"{feed}_records")


def ingest_bookmark(lake: Lake) -> Bookmark:
    """Return the bookmark that tracks ingest runs for the lake's raw zone."""
    return Bookmark(lake.spark, lake.path("ledger", "ingest_runs"))


def ingest_folder(
    landing_dir: str, lake: Lake, manifest_df: DataFrame | None = None
) -> int:
    """Ingest all currently pending files under ``landing_dir`` and return the run number.

    An interrupted run is completed first, using its original files. See
    ``landing.list_landed_files`` for the folder layout and manifest format.
    """
    files_df = landing.list_landed_files(lake.spark, landing_dir, manifest_df)
    if ingest_bookmark(lake).was_stopped():
        _ingest_pending_files(files_df, lake)
    return _ingest_pending_files(files_df, lake)


def _ingest_pending_files(files_df: DataFrame, lake: Lake) -> int:
    bookmark = ingest_bookmark(lake)
    run = bookmark.begin(files_df, landing.parse_listed)
    outputs = {
        raw_records_table(lake, feed): landing.select_valid_records(
            run.lines, feed, landing.ARRIVAL_ORDER
        )
        for feed in FEED_COLUMNS
    }
    outputs[lake.log("raw", "other_lines")] = landing.select_unknown_feed_lines(
        run.lines, landing.FILE_COLUMNS
    )
    outputs[lake.log("quarantine", "landed_lines")] = landing.select_rejected_lines(
        run.lines, landing.FILE_COLUMNS
    )
    outputs[ingest_log_table(lake)] = _build_ingest_log_entries(run)
    append_tasks = (
        partial(table.create_and_append, df, run.label) for table, df in outputs.items()
    )
    run_concurrently(lake.spark, append_tasks)
    return bookmark.commit(run, {}).number


def _build_ingest_log_entries(run: Run) -> DataFrame:
    return (
        run.lines.filter(F.isnotnull("line_no"))
        .select(*landing.FILE_COLUMNS, F.isnull("reason").alias("is_loaded"))
        .unionByName(
            run.files.select(*landing.FILE_COLUMNS, "skipped"), allowMissingColumns=True
        )
        .groupBy(*landing.FILE_COLUMNS)
        .agg(
            F.lit(run.number).alias("run_no"),
            F.count_if("is_loaded").alias("loaded_records"),
            F.count_if(~F.col("is_loaded")).alias("rejected_records"),
            F.max("skipped").alias("skipped"),
        )
    )
