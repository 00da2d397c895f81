"""Parse landed CSV and TXT files using each file's own header and separator.

A file has an optional BOM, a header, then one record per non-empty LF or CRLF line. Input is either
a DataFrame with ``feed`` and ``content`` columns, or a folder. Both produce a DataFrame of *parsed
lines* with the file metadata columns, plus:

* ``line_no`` (1-based, counting the header and empty lines) and ``raw_line``;
* ``reason``, the rejection reason, or null for a valid record;
* ``values``, the values of the feed's expected columns, in ``FEED_COLUMNS`` order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions import fields
from goingconcern.functions.barrier import with_pushdown_barrier
from goingconcern.functions.fields import CsvDialect
from goingconcern.functions.names import quoted, snake_case, snake_case_column
from goingconcern.schema import FEED_COLUMNS
from goingconcern.session import checkpoint
from goingconcern.sources.blocks import BLOCK_BYTES, COMPRESSIONS, read_lines
from goingconcern.sources.listing import list_files
from goingconcern.sources.tables import SnapshotTable

MAX_SINGLE_TASK_BYTES = 4 * 1024 * 1024
FILE_COLUMNS = ("file_id", "file_path", "feed", "landed_at")

# Sort key for deduplicating a company's records: the record with the highest key is kept.
ARRIVAL_ORDER = ("landed_at", "file_id", "file_path", "line_no")

Feeds = Mapping[str, Sequence[str]]

_FIRST_LINE_PATTERN = r"\A([^\n]*?)(?:\r?\n|\z)"
_DELIMITED_FILE_PATTERN = rf"(?i)\.(csv|tsv|txt)(\.({'|'.join(COMPRESSIONS)}))?\z"
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS|\.[^/]*\.crc)\z"
_TEMPORARY_DIR_PATTERN = r"(\A|/)_temporary/"


def list_landed_files(
    spark: SparkSession, folder: str, manifest_df: DataFrame | None = None
) -> DataFrame:
    """List all files under a folder, with ``FILE_COLUMNS``, ``path``, ``size`` and ``skipped``.

    Files are listed regardless of name. ``skipped`` holds the reason a file won't be read, or null.
    The optional manifest supplies ``FILE_COLUMNS`` and is joined on the relative ``file_path``.
    Without it, ``feed`` is the top-level folder name and ``landed_at`` is the modification time.
    """
    files_df = list_files(spark, folder)
    file_path = F.col("file_path")
    metadata_exprs = {
        "file_id": F.lit(None).cast("bigint"),
        "feed": F.when(
            file_path.contains("/"), F.substring_index(file_path, "/", 1)
        ).otherwise("unsorted"),
        "landed_at": F.col("modified_at").cast("timestamp_ntz"),
    }
    if manifest_df is not None:
        files_df = files_df.join(manifest_df.select(*FILE_COLUMNS), "file_path", "left")
        metadata_exprs = {
            column: F.coalesce(column, fallback)
            for column, fallback in metadata_exprs.items()
        }
    skip_reason = (
        F.when(file_path.rlike(_METADATA_FILE_PATTERN), "bookkeeping")
        .when(file_path.rlike(_TEMPORARY_DIR_PATTERN), "unfinished_write")
        .when(~file_path.rlike(_DELIMITED_FILE_PATTERN), "unsupported_type")
        .when(F.col("size") == 0, "empty_file")
    )
    return files_df.withColumns(metadata_exprs).select(
        *FILE_COLUMNS, "path", "size", skip_reason.alias("skipped")
    )


def parse_listed(
    files: DataFrame,
    dialect: CsvDialect = CsvDialect(),
    feeds: Feeds = FEED_COLUMNS,
    strict: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse the files in a materialized ``list_landed_files`` result without shuffling their content.

    Missing columns are null, and duplicate column names resolve to the first occurrence. With
    ``strict``, either case rejects the file's header and all its lines instead.
    """
    readable_df = files.filter(F.isnull("skipped")).drop("skipped")
    chunks_df = read_lines(
        readable_df, dialect.quote if dialect.multi_line else None, block_bytes
    )
    return _parse_lines(
        _explode_lines(_with_layout(chunks_df, dialect, feeds, strict)), dialect
    )


def parse_folder(
    spark: SparkSession,
    folder: str,
    manifest_df: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse all files under a folder, reporting skipped files as rejected rows."""
    files_df = checkpoint(list_landed_files(spark, folder, manifest_df))
    return append_skipped_files(
        parse_listed(files_df, block_bytes=block_bytes), files_df
    )


def append_skipped_files(lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Append a row with a ``reason`` but no line for each skipped file, excluding metadata files."""
    skipped_df = files.filter("skipped != 'bookkeeping'").selectExpr(
        *FILE_COLUMNS, "skipped AS reason"
    )
    return lines_df.unionByName(skipped_df, allowMissingColumns=True)


def parse_files(
    files: DataFrame, one_task_bytes: int = MAX_SINGLE_TASK_BYTES
) -> DataFrame:
    """Parse files supplied as rows with a ``content`` column.

    Lines from files larger than ``one_task_bytes`` are repartitioned before parsing. Smaller files
    are parsed in their input partition, without a shuffle.
    """

    def split_into_lines(df: DataFrame) -> DataFrame:
        line_exprs = {
            "header": F.regexp_extract("content", _FIRST_LINE_PATTERN, 1),
            "first_line_no": F.lit(1).cast("bigint"),
            "lines": F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n"),
        }
        return _explode_lines(_with_layout(df.withColumns(line_exprs).drop("content")))

    is_large = F.octet_length("content") > one_task_bytes
    repartitioned_df = split_into_lines(files.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    return _parse_lines(
        split_into_lines(files.filter(~is_large)).union(repartitioned_df), CsvDialect()
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``separator``, ``written_names``, snake-case ``names`` and ``expected``."""
    header_df = files.withColumn(
        "header", F.regexp_extract("content", _FIRST_LINE_PATTERN, 1)
    )
    return _with_column_names(header_df, CsvDialect(), FEED_COLUMNS)


def stage_lines(
    lines_df: DataFrame, table: SnapshotTable, label: str | None = None
) -> DataFrame:
    """Stage parsed lines, partitioned by ``feed`` and ``reason`` to allow partition pruning.

    ``raw_line`` is set to null where ``values`` makes it redundant, which halves the row size.
    """
    needs_raw_line = F.isnotnull("reason") | (F.size("values") == 0)
    compact_df = lines_df.withColumn(
        "raw_line", F.when(needs_raw_line, F.col("raw_line"))
    )
    return table.replace(compact_df, label, partition_by=["feed", "reason"])


def select_valid_records(
    lines_df: DataFrame,
    feed: str,
    metadata_columns: Sequence[str] = ("file_id",),
    feeds: Feeds = FEED_COLUMNS,
) -> DataFrame:
    """Return a feed's valid records as its expected string columns. Missing columns are null."""
    value_exprs = [
        f"values[{index}] AS {quoted(name)}" for index, name in enumerate(feeds[feed])
    ]
    return lines_df.filter((F.col("feed") == feed) & F.isnull("reason")).selectExpr(
        *metadata_columns, *value_exprs
    )


def select_rejected_lines(
    lines_df: DataFrame, metadata_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return rejected lines with their line number and rejection reason."""
    return lines_df.filter(F.isnotnull("reason")).select(
        *metadata_columns, "line_no", "raw_line", "reason"
    )


def select_unknown_feed_lines(
    lines_df: DataFrame, metadata_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the valid raw lines of feeds that have no declared columns."""
    is_unknown = ~F.col("feed").isin(*FEED_COLUMNS)
    return lines_df.filter(is_unknown & F.isnull("reason")).select(
        *metadata_columns, "line_no", "raw_line"
    )


def _with_column_names(
    files: DataFrame, dialect: CsvDialect, feeds: Feeds
) -> DataFrame:
    feed_columns_sql = ", ".join(
        f"'{feed}', array({', '.join(repr(snake_case(name)) for name in names)})"
        for feed, names in feeds.items()
    )
    header = F.col("header")
    header_fields = fields.split_fields(header, F.col("separator"), dialect)
    original_names = F.transform(
        header_fields, lambda name: fields.unquote(name, dialect)
    )
    return (
        files.withColumn("header", F.regexp_replace(header, r"\A\x{FEFF}", ""))
        .withColumn("separator", fields.detect_separator(header, dialect))
        .withColumn(
            "written_names", F.when(header != "", original_names).otherwise(F.array())
        )
        .withColumn("names", F.transform("written_names", snake_case_column))
        .withColumn(
            "expected",
            F.expr(f"coalesce(try_element_at(map({feed_columns_sql}), feed), array())"),
        )
        .drop("header")
    )


def _with_layout(
    files: DataFrame,
    dialect: CsvDialect = CsvDialect(),
    feeds: Feeds = FEED_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Derive the column layout from the header once per row, before its lines are exploded."""
    missing_sql = "get(array_except(expected, names), 0)"
    duplicate_sql = (
        "get(filter(expected, one -> size(filter(names, name -> name = one)) > 1), 0)"
    )
    header_error_sql = f"coalesce('absent_column ' || {missing_sql}, 'ambiguous_column ' || {duplicate_sql})"
    layout_exprs = {
        "width": F.size("names"),
        "positions": F.expr(
            "transform(expected, name -> int(array_position(names, name)))"
        ),
        "flaw": F.expr(header_error_sql if strict else "string(NULL)"),
    }
    header_df = _with_column_names(files, dialect, feeds)
    return header_df.withColumns(layout_exprs).drop(
        "written_names", "names", "expected"
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    return (
        files.select("*", F.posexplode_outer("lines").alias("line_no", "raw_line"))
        .withColumn("line_no", F.col("first_line_no") + F.col("line_no"))
        .drop("lines", "first_line_no")
    )


def _parse_lines(lines_df: DataFrame, dialect: CsvDialect) -> DataFrame:
    line = F.col("raw_line")
    separator = F.col("separator")
    reason = (
        F.when(F.isnotnull("flaw"), F.col("flaw"))
        .when(fields.has_malformed_quotes(line, separator, dialect), "broken_quoting")
        .when(F.size("fields") < F.col("width"), "too_few_fields")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
    )

    def extract_value(position: Column) -> Column:
        field = F.get("fields", position - 1)
        is_empty = field.isin("", 2 * dialect.quote)
        return F.when(~is_empty, fields.unquote(field, dialect))

    fields_expr = with_pushdown_barrier(
        fields.split_fields(line, separator, dialect)
    ).alias("fields")
    return (
        lines_df.filter(((F.col("line_no") > 1) | F.isnotnull("flaw")) & (line != ""))
        .select("*", fields_expr)
        .withColumns(
            {"reason": reason, "values": F.transform("positions", extract_value)}
        )
        .drop("fields", "separator", "width", "positions", "flaw")
    )
