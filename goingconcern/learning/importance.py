"""Feature importance for fitted models."""

from pyspark.sql import DataFrame, SparkSession

from goingconcern.learning.models import Classifier
from goingconcern.session import create_local_df


def split_gain_importance(spark: SparkSession, tree_model: Classifier) -> DataFrame:
    """Rank features by their share of a tree model's total split gain, breaking ties by name."""
    importances = zip(
        tree_model.inputs,
        tree_model.fitted.featureImportances.toArray().tolist(),
        strict=True,
    )
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
    return create_local_df(
        spark,
        [(*entry, rank) for rank, entry in enumerate(ranked, 1)],
        "feature string, importance double, importance_rank int",
    )
