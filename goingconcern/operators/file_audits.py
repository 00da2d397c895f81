"""File-level checks that run on landed files before their records are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.operators.ordered import OrderedGroups, preceding_min, preceding_sum


def audit_headers(headers_df: DataFrame) -> DataFrame:
    """Report the renamed, missing, unexpected and duplicate columns of each file.

    The input must have the columns added by ``sources.landing.with_header``.
    """

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    renamed = F.filter("names", lambda name, i: name != F.get("written_names", i))
    duplicates = F.filter("names", lambda name, i: F.array_position("names", name) <= i)
    return headers_df.select(
        "file_id",
        "feed",
        F.size("names").alias("column_count"),
        F.size(renamed).alias("renamed_count"),
        format_names(F.array_except("expected", "names")).alias("missing_columns"),
        format_names(F.array_except("names", "expected")).alias("extra_columns"),
        format_names(duplicates).alias("colliding_columns"),
    )


def find_redeliveries(files_df: DataFrame) -> DataFrame:
    """Find duplicates of earlier files in the same feed, with the original id and copy number.

    Contents are compared by SHA-256, so only the digests are shuffled.
    """
    digests_df = files_df.withColumn("digest", F.sha2("content", 256)).drop("content")
    arrival_order = ["landed_at", "file_id"]
    ranked_df = OrderedGroups.of(digests_df, ["feed", "digest"], arrival_order).measure(
        original=preceding_min(F.struct(*arrival_order)),
        earlier=preceding_sum(F.lit(1)),
    )
    return ranked_df.filter("earlier > 0").select(
        "file_id",
        "file_path",
        "feed",
        F.col("original.file_id").alias("original_file_id"),
        (F.col("earlier") + 1).alias("copy_no"),
    )
