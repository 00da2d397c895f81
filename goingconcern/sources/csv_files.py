"""Read a folder of CSV exports with strict header and record validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.fields import CsvDialect
from goingconcern.session import checkpoint, new_scratch_folder
from goingconcern.sources import landing
from goingconcern.sources.tables import SnapshotTable

_FEED = "export"


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    quarantine: SnapshotTable | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from all files under a folder. Empty fields become null.

    Columns are resolved against each file's header, which must contain each of them exactly once.
    Malformed lines and unusable files are written to ``quarantine`` if given. Otherwise they raise
    ``ValueError``, except for empty files, which are ignored.
    """
    feeds = {_FEED: columns}
    files_df = checkpoint(
        landing.list_landed_files(spark, folder).withColumn("feed", F.lit(_FEED))
    )
    parsed_df = landing.append_skipped_files(
        landing.parse_listed(files_df, dialect, feeds, strict=True), files_df
    )
    lines_df = landing.stage_lines(
        parsed_df, SnapshotTable(spark, new_scratch_folder(spark))
    )
    rejected_df = landing.select_rejected_lines(lines_df, ["file_path"])
    if quarantine is not None:
        quarantine.replace(rejected_df)
    elif rejected_row := rejected_df.filter("reason != 'empty_file'").first():
        location = rejected_row.file_path + (
            f", line {rejected_row.line_no}" if rejected_row.line_no else ""
        )
        raise ValueError(f"Can't read {location}: {rejected_row.reason}")
    return landing.select_valid_records(lines_df, _FEED, [], feeds)
