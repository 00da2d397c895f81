"""Skew-aware full outer join of the two ratio sources, and join key diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.names import normalize_id, quoted
from goingconcern.schema import ANALYST_RATIOS, STATEMENT_RATIOS
from goingconcern.session import checkpoint, get_parallelism, create_local_df

# A key is salted when its output exceeds 1 / _SPLITS_PER_TASK of the average rows per task.
_SPLITS_PER_TASK = 8

COVERAGE_KINDS = (
    "matched",
    "financials_only",
    "ratios_only",
    "financials_null_id",
    "ratios_null_id",
)


def count_join_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Count the input rows and full outer join output rows for each join key.

    Returns ``key``, ``left_rows``, ``right_rows``, ``matched`` and ``joined_rows``. Null keys never
    match, so each side's nulls are counted in a separate row.
    """
    keys_df = left.select(
        F.col(left_key).alias("key"), F.lit(True).alias("is_left")
    ).union(right.select(right_key, F.lit(False)))
    is_left = F.col("is_left")
    counts_df = keys_df.groupBy(
        "key", F.when(F.isnull("key"), is_left).alias("null_side")
    ).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    matched = F.least(left_rows, right_rows) > 0
    joined_rows = F.when(matched, left_rows * right_rows).otherwise(
        left_rows + right_rows
    )
    return counts_df.drop("null_side").withColumns(
        {"matched": matched, "joined_rows": joined_rows}
    )


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Perform a full outer join, salting hot keys (including nulls) to spread them across tasks.

    The result equals that of an unsalted join. Spark can neither broadcast a side of a full outer
    join nor split its skewed partitions, so each hot key gets a two-dimensional salt grid: a left
    row goes to one grid row and a right row to one grid column, and each pair matches in exactly
    one cell. The two sides must have no column names in common. Pass ``counts_df`` to reuse the
    result of ``count_join_keys`` for the same inputs.
    """
    factors_df = _compute_salt_factors(
        counts_df or checkpoint(count_join_keys(left, right, left_key, right_key))
    )
    salted_left = _salt_and_replicate(left, left_key, factors_df, "left", "right")
    salted_right = _salt_and_replicate(right, right_key, factors_df, "right", "left")
    join_condition = [
        F.col(left_key) == F.col(right_key),
        F.col("_left_salt") == F.col("_right_copy"),
        F.col("_left_copy") == F.col("_right_salt"),
    ]
    # Drop replicas in cells that have no rows from the other side; their key matches elsewhere.
    is_orphan = F.expr(
        "coalesce(_left_matched, false) != coalesce(_right_matched, false)"
    )
    joined_df = salted_left.join(salted_right, join_condition, "full_outer").filter(
        ~is_orphan
    )
    return joined_df.selectExpr(*map(quoted, left.columns + right.columns))


def _compute_salt_factors(counts_df: DataFrame) -> DataFrame:
    """Compute the number of salt buckets per side for each hot key; 0 if the side lacks the key.

    The keys' shares of the output sum to 1, so fewer than ``num_splits`` keys are hot. That bound
    depends on cluster size rather than data size, which makes the result safe to broadcast.
    """
    num_splits = _SPLITS_PER_TASK * get_parallelism(counts_df.sparkSession)
    total = counts_df.agg(F.sum("joined_rows")).scalar()
    hot_keys_df = counts_df.withColumn(
        "cells", F.col("joined_rows") / total * num_splits
    ).filter("cells > 1")
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    cells = F.col("cells")

    def salt_factor(side_rows: Column, other_rows: Column) -> Column:
        balanced_factor = F.when(
            F.col("matched"), F.ceil(F.sqrt(cells * side_rows / other_rows))
        )
        return F.least(balanced_factor, F.ceil(cells), side_rows)

    grid = F.struct(
        salt_factor(left_rows, right_rows).alias("left"),
        salt_factor(right_rows, left_rows).alias("right"),
        "matched",
    )
    return hot_keys_df.select(F.col("key").alias("_key"), grid.alias("_grid"))


def _salt_and_replicate(
    df: DataFrame, key: str, factors_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt rows with hot keys and replicate them once per salt bucket of the other side."""
    # The salt doesn't depend on row order, so a retried task sends every row to the same cell.
    # Hashing the partition id as well spreads out exact duplicates.
    row_hash = F.expr(
        f"xxhash64(spark_partition_id(), {', '.join(map(quoted, df.columns))})"
    )
    grid = F.col("_grid")
    salt = F.when(grid[side] > 1, F.pmod(row_hash, grid[side])).otherwise(0)
    num_replicas = F.when(grid["matched"], grid[other_side]).otherwise(1)
    side_factors_df = F.broadcast(factors_df.filter(grid[side] > 0))
    return (
        df.join(side_factors_df, F.col(key).eqNullSafe(F.col("_key")), "left")
        .withColumns({f"_{side}_salt": salt, f"_{side}_matched": grid["matched"]})
        .withColumn(f"_{side}_copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .drop("_key", "_grid")
    )


def compute_join_coverage(financials_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Count companies and rows with matched, unmatched or null ids, without running the join."""
    side = F.when(F.col("left_rows") > 0, "financials").otherwise("ratios")
    suffix = F.when(F.isnull("key"), "null_id").otherwise("only")
    kind = F.when(F.col("matched"), "matched").otherwise(F.concat_ws("_", side, suffix))
    totals_df = (
        count_join_keys(financials_df, ratios_df, "company_id", "id")
        .groupBy(kind.alias("coverage"))
        .agg(
            F.count("key").alias("companies"),
            F.sum("left_rows").alias("financial_rows"),
            F.sum("right_rows").alias("ratio_rows"),
            F.sum("joined_rows").alias("joined_rows"),
        )
    )
    kinds_df = create_local_df(
        financials_df.sparkSession, zip(COVERAGE_KINDS), "coverage string"
    )
    # Broadcast the totals (at most five rows); the left join adds coverage kinds with no rows.
    return kinds_df.join(F.broadcast(totals_df), "coverage", "left").fillna(0)


def compute_key_fanout(financials_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Count the input rows, distinct versions and join output rows for each duplicated id."""

    def count_by_version(
        df: DataFrame, key: str, columns: tuple[str, ...], side: str
    ) -> DataFrame:
        versions_df = df.filter(F.isnotnull(key)).groupBy(key, *columns).count()
        return versions_df.select(
            F.col(key).alias("company_id"), F.col("count").alias(side)
        )

    financial_versions_df = count_by_version(
        financials_df, "company_id", STATEMENT_RATIOS, "financial"
    )
    ratio_versions_df = count_by_version(ratios_df, "id", ANALYST_RATIOS, "ratio")
    counts_df = (
        financial_versions_df.unionByName(ratio_versions_df, allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            F.sum("financial").alias("financial_rows"),
            F.sum("ratio").alias("ratio_rows"),
            F.count("financial").alias("financial_versions"),
            F.count("ratio").alias("ratio_versions"),
        )
        .fillna(0)
    )
    joined_rows = F.greatest("financial_rows", F.lit(1)) * F.greatest(
        "ratio_rows", F.lit(1)
    )
    return counts_df.withColumn("joined_rows", joined_rows).filter("joined_rows > 1")


def find_near_miss_ids(financials_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Find ids that differ between the two sources only in case or surrounding spaces.

    Rows are aggregated by raw id before the join, so duplicate rows don't cause fan-out.
    """

    def count_by_raw_id(df: DataFrame, key: str, side: str) -> DataFrame:
        counts_df = df.groupBy(F.col(key).alias(f"{side}_id")).agg(
            F.count("*").alias(f"{side}_rows")
        )
        return counts_df.withColumn(
            "plain_id", normalize_id(F.col(f"{side}_id"))
        ).filter("plain_id != ''")

    return (
        count_by_raw_id(financials_df, "company_id", "financial")
        .join(count_by_raw_id(ratios_df, "id", "ratio"), "plain_id")
        .filter("financial_id != ratio_id")
        .select("financial_id", "ratio_id", "plain_id", "financial_rows", "ratio_rows")
    )
