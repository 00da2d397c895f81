"""Compare new companies with a baseline of known companies, and monitor source coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.operators.long_form import (
    reindex_by_feature,
    unpivot_features,
    unpivot_non_null_features,
)
from goingconcern.operators.ordered import OrderedGroups, preceding_sum, group_sum
from goingconcern.operators.quantiles import compute_decile_edges, with_decile
from goingconcern.schema import INDICATORS, RATIOS

# 2**14 HyperLogLog registers give a standard error of 0.8% at 8 KB per sketch.
_SKETCH_BITS = 14


def compute_peer_percentiles(
    profiles_df: DataFrame,
    baseline_df: DataFrame,
    indicators: Mapping[str, str] = INDICATORS,
) -> DataFrame:
    """Compute the exact fraction of baseline companies at or below each profile's values.

    Profiles are sorted together with the baseline values and ranked by a running count, which
    avoids pairwise comparisons. Profile ids must be unique and non-null.
    """
    ratios = list(indicators.values())
    peers_df = (
        unpivot_non_null_features(baseline_df, ratios)
        .groupBy("feature_no", "value")
        .count()
    )
    values_df = unpivot_features(profiles_df, ratios, ["company_id", "company"])
    # Peers have a null id and nulls sort first, so a profile sorts after peers with the same value.
    ranked_df = OrderedGroups.of(
        values_df.unionByName(peers_df, allowMissingColumns=True),
        ["feature_no"],
        ["value", "company_id"],
    ).measure(reached=preceding_sum(F.col("count")), peers=group_sum(F.col("count")))
    percentile = F.when(F.isnotnull("value"), F.try_divide("reached", "peers"))
    percentile_exprs = (
        F.max(F.when(F.col("feature_no") == i, percentile)).alias(f"{name}_percentile")
        for i, name in enumerate(indicators)
    )
    ranked_profiles_df = ranked_df.filter(F.isnotnull("company_id"))
    return ranked_profiles_df.groupBy("company_id", "company").agg(*percentile_exprs)


def compute_input_drift(
    profiles_df: DataFrame, baseline_df: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute the profiles' population stability index (PSI) per feature over baseline deciles.

    A pseudocount of 0.5 is added to every bin to keep the PSI finite when bins are empty.
    ``baseline_df`` is read several times; persist or checkpoint it first.
    """
    baseline_values_df = unpivot_non_null_features(baseline_df, features)
    values_df = baseline_values_df.withColumn("is_known", F.lit(True)).union(
        unpivot_non_null_features(profiles_df, features).withColumn(
            "is_known", F.lit(False)
        )
    )
    is_known = F.col("is_known")
    # The collected list is bounded at ten bins per feature.
    bins_df = (
        with_decile(values_df, compute_decile_edges(baseline_values_df, ["feature_no"]))
        .groupBy("feature_no", "decile")
        .agg(
            F.count_if(is_known).alias("known"), F.count_if(~is_known).alias("profile")
        )
        .groupBy("feature_no")
        .agg(
            F.sum("known").alias("known_count"),
            F.sum("profile").alias("profile_count"),
            F.collect_list(F.struct("known", "profile")).alias("bins"),
        )
    )

    def add_psi_term(acc: Column, i: Column) -> Column:
        expected, actual = (
            (F.coalesce(F.get("bins", i)[side], F.lit(0)) + 0.5)
            / (F.col(f"{side}_count") + 5)
            for side in ("known", "profile")
        )
        return acc + (expected - actual) * F.log(expected / actual)

    psi = F.aggregate(F.sequence(F.lit(0), F.lit(9)), F.lit(0.0), add_psi_term)
    has_both_samples = F.least("known_count", "profile_count") > 0
    summary_df = bins_df.withColumn(
        "stability_index", F.when(has_both_samples, psi)
    ).drop("bins")
    return reindex_by_feature(summary_df, features).fillna(
        0, ["known_count", "profile_count"]
    )


def estimate_reporting_companies(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct ``company_id`` values per source and ``landed_at`` month.

    The totals (source 'either' and period 'all') merge monthly sketches instead of rescanning rows.
    """
    combined_df = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("source"), "company_id", "landed_at")
            for name, df in sources.items()
        ),
    )
    # Hash the ids because HLL sketches skip empty strings, which are valid ids here.
    id_hash = F.when(F.isnotnull("company_id"), F.xxhash64("company_id"))
    month = F.trunc(F.col("landed_at").cast("date"), "month").alias("month")
    return (
        combined_df.groupBy("source", month)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(id_hash, _SKETCH_BITS).alias("sketch"),
        )
        .cube("source", "month")
        .agg(
            F.sum("rows").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
        )
        .select(
            F.coalesce("source", F.lit("either")).alias("source_table"),
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
            "row_count",
            F.hll_sketch_estimate("sketch").alias("approx_companies"),
        )
    )
