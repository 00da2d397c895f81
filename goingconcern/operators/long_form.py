"""Unpivot feature columns to long format, so that one aggregation covers every feature.

Features are identified by list index, which is far cheaper to hash and shuffle than the name.
Names are restored after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted
from goingconcern.session import create_local_df


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into rows of ``id_cols``, ``feature_no`` and ``value``, keeping nulls."""
    unpivot_sql = (
        f"posexplode(array({', '.join(map(quoted, features))})) AS (feature_no, value)"
    )
    return df.selectExpr(*id_cols, unpivot_sql)


def unpivot_non_null_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_features`` and drop rows with a null value."""
    return unpivot_features(df, features, id_cols).filter(F.isnotnull("value"))


def feature_name(features: Sequence[str], alias: str = "feature") -> Column:
    """Look up the feature name for the index in ``feature_no``."""
    return F.lit(list(features))[F.col("feature_no")].alias(alias)


def reindex_by_feature(
    summary_df: DataFrame, features: Sequence[str], alias: str = "feature"
) -> DataFrame:
    """Replace ``feature_no`` with names in a per-feature summary; missing features get nulls."""
    names_df = create_local_df(
        summary_df.sparkSession, enumerate(features), f"feature_no int, {alias} string"
    )
    return names_df.join(F.broadcast(summary_df), "feature_no", "left").drop(
        "feature_no"
    )


def rank_features(summary_df: DataFrame, score: Column, alias: str) -> DataFrame:
    """Rank a per-feature summary by descending score, nulls last, breaking ties by ``feature``."""
    entry = F.struct(score.isNull(), -score, "feature", F.struct("*").alias("row"))
    ranking_df = summary_df.agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    return ranking_df.select(F.posexplode("ranking")).select(
        "col.row.*", (F.col("pos") + 1).alias(alias)
    )
