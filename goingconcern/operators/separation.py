"""Exact univariate class separation metrics for each ratio, using one shuffle of the values.

A quantile sketch splits each feature into range buckets. Each bucket is sorted and aggregated to
one row, and these rows are then combined in order using cumulative sums.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goingconcern.operators.long_form import (
    reindex_by_feature,
    unpivot_non_null_features,
)
from goingconcern.operators.ordered import SLICES_PER_TASK, with_range_bucket
from goingconcern.operators.quantiles import sketch_quantiles
from goingconcern.schema import RATIOS
from goingconcern.session import get_parallelism


def compute_class_separation(
    companies_df: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute each feature's exact ROC AUC and Kolmogorov-Smirnov statistic (``max_gap``).

    The labelled input is scanned three times, so persist or checkpoint it first.
    """
    values_df = unpivot_non_null_features(companies_df, features, ["bankrupt"])
    num_boundaries = math.ceil(
        SLICES_PER_TASK * get_parallelism(companies_df.sparkSession) / len(features)
    )
    buckets_df = _summarise_buckets(
        _with_salted_range_bucket(values_df, num_boundaries), _class_sizes(values_df)
    )

    cumulative_window = Window.partitionBy("feature_no").orderBy("slice")
    bankrupt_count = F.col("failed")
    healthy_count = F.col("healthy")
    cumulative_df = buckets_df.withColumns(
        {
            "failed_below": F.sum(bankrupt_count).over(cumulative_window)
            - bankrupt_count,
            "healthy_below": F.sum(healthy_count).over(cumulative_window)
            - healthy_count,
        }
    )
    concordant_pairs = (
        bankrupt_count * (F.col("healthy_below") + healthy_count / 2)
        + F.col("lead") / 2
    )
    start_gap = _cdf_difference(F.col("failed_below"), F.col("healthy_below"))
    bucket_gaps = (
        F.col("least_gap"),
        F.col("greatest_gap"),
        _cdf_difference(bankrupt_count, healthy_count),
    )
    summary_df = cumulative_df.groupBy("feature_no").agg(
        F.sum(bankrupt_count).alias("bankrupt_companies"),
        F.sum(healthy_count).alias("healthy_companies"),
        F.try_divide(
            F.sum(concordant_pairs),
            F.sum(bankrupt_count).cast("double") * F.sum(healthy_count),
        ).alias("auc"),
        F.max(F.greatest(*(F.abs(start_gap + gap) for gap in bucket_gaps))).alias(
            "max_gap"
        ),
    )
    return reindex_by_feature(summary_df, features).fillna(
        0, ["bankrupt_companies", "healthy_companies"]
    )


def _cdf_difference(bankrupt_count: Column, healthy_count: Column) -> Column:
    return F.try_divide(bankrupt_count, "positives") - F.try_divide(
        healthy_count, "negatives"
    )


def _class_sizes(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("feature_no").agg(
        F.sum("bankrupt").alias("positives"),
        F.sum(1 - F.col("bankrupt")).alias("negatives"),
    )


def _with_salted_range_bucket(values_df: DataFrame, num_boundaries: int) -> DataFrame:
    """Add a range bucket (``slice``). Each boundary value gets its own bucket, salted by ``part``.

    Any very frequent value becomes a boundary. Equal values need no sorting, so they can be spread
    across partitions to avoid skew.
    """
    probabilities = [(i + 1) / (num_boundaries + 1) for i in range(num_boundaries)]
    boundaries_df = sketch_quantiles(
        values_df, ["feature_no"], probabilities
    ).selectExpr(
        "feature_no",
        "transform(estimates, edge -> named_struct('value', edge)) AS _cuts",
    )
    joined_df = values_df.join(F.broadcast(boundaries_df), "feature_no").withColumn(
        "edges", F.col("_cuts")
    )
    is_boundary = F.expr("get(edges, _slice - 1).value <=> value")
    return with_range_bucket(joined_df, ["value"], num_boundaries).select(
        *values_df.columns,
        (2 * F.col("_slice") - is_boundary.cast("int")).alias("slice"),
        F.when(is_boundary, F.spark_partition_id()).alias("part"),
    )


def _summarise_buckets(values_df: DataFrame, class_sizes_df: DataFrame) -> DataFrame:
    """Compute each bucket's class counts, min/max CDF gap, and concordant minus discordant pairs."""
    cumulative_window = Window.partitionBy("feature_no", "slice", "part").orderBy(
        "value"
    )
    label = F.col("bankrupt")
    bankrupt_count = F.col("failed")
    healthy_count = F.col("healthy")
    running_counts = {
        "failed": F.sum(label).over(cumulative_window),
        "healthy": F.sum(1 - label).over(cumulative_window),
    }
    cdf_gap = F.when(F.isnull("part"), _cdf_difference(bankrupt_count, healthy_count))
    return (
        values_df.withColumns(running_counts)
        .join(F.broadcast(class_sizes_df), "feature_no")
        .groupBy(*class_sizes_df.columns, "slice")
        .agg(
            F.sum(label).alias("failed"),
            F.sum(1 - label).alias("healthy"),
            F.sum(
                F.when(label == 1, healthy_count)
                .otherwise(-bankrupt_count)
                .cast("double")
            ).alias("lead"),
            F.min(cdf_gap).alias("least_gap"),
            F.max(cdf_gap).alias("greatest_gap"),
        )
    )
