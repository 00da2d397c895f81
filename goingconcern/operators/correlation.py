"""Compute feature correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goingconcern.schema import RATIOS
from goingconcern.session import create_local_df

_MOMENTS_SCHEMA = (
    "pair int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"
)


def correlate_features(
    companies: DataFrame,
    features: Sequence[str] = RATIOS,
    redundancy_threshold: float = 0.95,
) -> DataFrame:
    """Compute the Pearson correlation per feature pair; null if either is constant over their shared rows.

    MLlib's correlation matrix can't skip missing values, and one aggregate per pair would need
    hundreds of columns. Instead, each partition is reduced to one set of central moments per pair,
    and these are merged. Centring keeps the result numerically stable with outliers in the billions.
    """
    features = sorted(features)
    a_indices, b_indices = (
        index.tolist() for index in np.triu_indices(len(features), 1)
    )
    moments = companies.select(*features).mapInArrow(
        _make_moments_aggregator(a_indices, b_indices), _MOMENTS_SCHEMA
    )

    # Offsets are relative to one partition's means, so they are exactly 0 for a constant feature.
    pair_window = Window.partitionBy("pair")
    n = F.col("n")
    offset_a, offset_b = (
        F.col(mean) - F.max_by(mean, n).over(pair_window)
        for mean in ("mean_a", "mean_b")
    )
    merged_moments = (
        moments.withColumns({"a": offset_a, "b": offset_b})
        .groupBy("pair")
        .agg(
            F.sum(n).alias("companies"),
            *(
                F.expr(
                    f"sum({x}{y} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n) {x}{y}"
                )
                for x, y in ("aa", "bb", "ab")
            ),
        )
    )
    pairs = create_local_df(
        companies.sparkSession,
        [
            (pair, features[a], features[b])
            for pair, (a, b) in enumerate(zip(a_indices, b_indices))
        ],
        "pair int, feature_a string, feature_b string",
    )
    correlation = F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb"))
    # Broadcast the merged moments (one row per pair); the left join keeps pairs with no observations.
    return pairs.join(F.broadcast(merged_moments), "pair", "left").select(
        "feature_a",
        "feature_b",
        F.zeroifnull("companies").alias("companies"),
        correlation.alias("correlation"),
        F.coalesce(F.abs(correlation) >= redundancy_threshold, F.lit(False)).alias(
            "redundant"
        ),
    )


def _make_moments_aggregator(a_indices: Sequence[int], b_indices: Sequence[int]):
    """Return a function that aggregates a partition's Arrow batches into one row of moments per pair."""

    def demean(values: np.ndarray) -> tuple[float, np.ndarray]:
        shifted = values - values[0]
        return values[0] + shifted.mean(), shifted - shifted.mean()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(a_indices), np.int64)
        means = np.zeros((len(a_indices), 2))
        sums = np.zeros((len(a_indices), 3))
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            valid_masks = [~np.isnan(column) for column in columns]
            for pair, (a_index, b_index) in enumerate(zip(a_indices, b_indices)):
                both_valid = valid_masks[a_index] & valid_masks[b_index]
                if not both_valid.any():
                    continue
                (mean_a, a), (mean_b, b) = (
                    demean(columns[i][both_valid]) for i in (a_index, b_index)
                )
                da, db = delta = np.array([mean_a, mean_b]) - means[pair]
                batch_weight = len(a) / (counts[pair] + len(a))
                correction = (
                    counts[pair] * batch_weight * np.array([da * da, db * db, da * db])
                )
                sums[pair] += correction + [(a * a).sum(), (b * b).sum(), (a * b).sum()]
                means[pair] += batch_weight * delta
                counts[pair] += len(a)
        observed = np.flatnonzero(counts).astype(np.int32)
        names = ["pair", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        yield pa.record_batch(
            [observed, counts[observed], *means[observed].T, *sums[observed].T], names
        )

    return aggregate_partition
