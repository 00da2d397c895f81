"""Exact quantiles without a global sort or collecting a whole group in one task.

Spark's exact ``percentile`` holds all of a group's values in one task. Here a sketch first bounds
each quantile to a narrow interval (a bracket). A second pass aggregates values outside the brackets
into range counts and keeps distinct values only inside them, so about 0.4% of the values per
quantile are shuffled and ranked.

The input has the ``group_cols`` columns and a double ``value``; nulls are ignored. Group cardinality
must be low (e.g. features or classes) because the brackets are broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.operators.long_form import unpivot_features
from goingconcern.operators.ordered import OrderedGroups, preceding_sum, group_sum

# A KLL sketch of this size takes about 200 KB, and its ranks have a standard error of 0.014%.
_SKETCH_SIZE = 8_192
_SPLITS_PER_MERGER = 1_000

# Fourteen standard errors. If a quantile still falls outside its bracket, the job fails rather than
# returning an incorrect result.
_MARGIN = 0.002

# Smaller groups are fully sorted, since the margin might not cover both interpolation points.
_FULL_SORT_THRESHOLD = 2_000


def sketch_quantiles(
    values: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute each group's exact ``value_count`` and array of quantile ``estimates`` in one pass.

    KLL sketches are randomised, so estimates vary slightly between runs. ``percentile_approx`` is
    unsuitable because merging its partial results takes time quadratic in the number of tasks.
    """
    # Sketches are built per input partition and merged in two stages, so no single task has to
    # merge a sketch from every partition.
    merge_group = F.floor(F.spark_partition_id() / _SPLITS_PER_MERGER).alias("merger")
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(map(float, probabilities)))
    )
    return (
        values.filter(F.isnotnull("value"))
        .select(*group_cols, "value", merge_group)
        .groupBy(*group_cols, "merger")
        .agg(
            F.count("*").alias("count"),
            F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("value_count"), estimates.alias("estimates"))
    )


def exact_quantiles(
    values: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute each group's ``quantiles`` array, interpolating at position probability * (n - 1)."""

    def get_adjacent_ranks(total: Column) -> list[Column]:
        return [
            round_fn(p * (total - 1))
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(index: int) -> Column:
        low = F.col("picked")[2 * index]
        high = F.col("picked")[2 * index + 1]
        position = probabilities[index] * (F.col("total") - 1)
        return low + (position - F.floor(position)) * (high - low)

    quantiles = F.array(*map(interpolate, range(len(probabilities)))).alias("quantiles")
    return _select_values_at_ranks(
        values, group_cols, probabilities, get_adjacent_ranks
    ).select(*group_cols, quantiles)


def compute_decile_edges(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute nine ``edges`` per group; edge k is the smallest value with empirical CDF >= k / 10."""
    deciles = range(1, 10)

    def get_decile_ranks(total: Column) -> list[Column]:
        return [F.ceil(decile * total / 10) - 1 for decile in deciles]

    edges_df = _select_values_at_ranks(
        values, group_cols, [decile / 10 for decile in deciles], get_decile_ranks
    )
    return edges_df.select(*group_cols, F.col("picked").alias("edges"))


def with_decile(values: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``decile`` column (1 to 10) using each group's edges; null if the group has no edges."""
    group_cols = [name for name in edges_df.columns if name != "edges"]
    edges_exceeded_sql = " + ".join(f"int(value > edges[{i}])" for i in range(9))
    joined_df = values.join(F.broadcast(edges_df), group_cols, "left")
    return joined_df.withColumn("decile", F.expr(f"1 + {edges_exceeded_sql}")).drop(
        "edges"
    )


def exact_medians(rows: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Return each double column's exact median, or None if it has no values. Scans the input twice."""
    median_rows = exact_quantiles(
        unpivot_features(rows, features), ["feature_no"], [0.5]
    ).collect()
    return dict.fromkeys(features) | {
        features[row.feature_no]: row.quantiles[0] for row in median_rows
    }


def _select_values_at_ranks(
    values: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    get_ranks: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return each group's count (``total``) and its values at the given 0-based ranks (``picked``).

    The ranks must be adjacent to the quantile positions for ``probabilities``.
    """
    buckets_df = _bucket_by_brackets(
        values.filter(F.isnotnull("value")), group_cols, probabilities
    )
    ranked_df = OrderedGroups.of(buckets_df, group_cols, ["lowest"]).measure(
        before=preceding_sum(F.col("size")), total=group_sum(F.col("size"))
    )
    bucket_min = F.col("lowest")
    first_rank = F.col("before")
    sketch_error = F.raise_error(F.lit("A quantile sketch exceeded its error bound"))
    value = F.when(bucket_min == F.col("highest"), bucket_min).otherwise(sketch_error)
    last_rank = first_rank + F.col("size") - 1
    rank_values = [
        F.max(F.when(rank.between(first_rank, last_rank), value))
        for rank in get_ranks(F.col("total"))
    ]
    return ranked_df.groupBy(*group_cols).agg(
        F.max("total").alias("total"), F.array(*rank_values).alias("picked")
    )


def _bucket_by_brackets(
    values: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Aggregate to one row per distinct value inside a bracket and one per range between brackets."""
    bounds = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-_MARGIN, _MARGIN)
    ]
    brackets_df = sketch_quantiles(values, group_cols, bounds)
    lower_count_sql = " + ".join(
        f"int(value >= estimates[{i}])" for i in range(0, len(bounds), 2)
    )
    upper_count_sql = " + ".join(
        f"int(value > estimates[{i}])" for i in range(1, len(bounds), 2)
    )
    needs_exact_rank = F.expr(
        f"{lower_count_sql} > stretch OR value_count < {_FULL_SORT_THRESHOLD}"
    )
    return (
        values.join(F.broadcast(brackets_df), list(group_cols))
        .withColumn("stretch", F.expr(upper_count_sql))
        .groupBy(
            *group_cols,
            "stretch",
            F.when(needs_exact_rank, F.col("value")).alias("near_value"),
        )
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.count("*").alias("size"),
        )
        .drop("stretch", "near_value")
    )
