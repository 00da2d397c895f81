"""Supported model families and their MLlib estimators."""

import warnings
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.classification import ProbabilisticClassifier

VECTOR_COLUMN = "_features"
OUTPUT_COLUMN = "_class_probabilities"

# Bins per feature. MLlib's default of 32 is too coarse to isolate a ratio's most extreme 1%.
_SPLIT_CANDIDATES = 200

# Maps each family to the model type abbreviations that refer to it in exclusion lists.
MODEL_TYPES = {
    "boosted_trees": ("XGB", "GBM", "CAT"),
    "random_forest": ("RF", "XT"),
    "logistic": ("LR",),
    "neural_net": ("FASTAI", "NN_TORCH"),
}

MODEL_CLASSES = {
    "boosted_trees": classification.GBTClassificationModel,
    "random_forest": classification.RandomForestClassificationModel,
    "logistic": classification.LogisticRegressionModel,
    "neural_net": classification.MultilayerPerceptronClassificationModel,
}


def remaining_families(excluded: Iterable[str]) -> list[str]:
    """Return the families not excluded, either by name or through all of their model types."""
    exclusions = {name.strip().upper() for name in excluded} - {""}
    known = {
        name.upper()
        for family, types in MODEL_TYPES.items()
        for name in (family, *types)
    }
    if exclusions - known:
        warnings.warn(
            f"Ignoring unknown model types: {sorted(exclusions - known)}", stacklevel=2
        )
    remaining = [
        family
        for family, types in MODEL_TYPES.items()
        if family.upper() not in exclusions and not exclusions.issuperset(types)
    ]
    if not remaining:
        raise ValueError(
            f"The exclusion list leaves none of the families {list(MODEL_TYPES)}"
        )
    return remaining


@dataclass(frozen=True)
class Candidate:
    """A model configuration. Tree count, depth and step size apply only to boosted trees."""

    family: str = "boosted_trees"
    trees: int = 12
    max_depth: int = 3
    step_size: float = 0.4
    seed: int = 0

    @property
    def name(self) -> str:
        """The model name used in the leaderboard and the model store."""
        if self.family != "boosted_trees":
            return self.family
        return (
            f"boosted_trees_n{self.trees}_d{self.max_depth}_s{self.step_size}".replace(
                ".", "_"
            )
        )

    def estimator(self, num_features: int) -> ProbabilisticClassifier:
        """Build the MLlib estimator for feature vectors of size ``num_features``."""
        column_params = {
            "featuresCol": VECTOR_COLUMN,
            "labelCol": "bankrupt",
            "predictionCol": "",
        }
        if self.family == "boosted_trees":
            estimator = classification.GBTClassifier(
                maxIter=self.trees,
                maxDepth=self.max_depth,
                stepSize=self.step_size,
                minInstancesPerNode=10,
                maxBins=_SPLIT_CANDIDATES,
                seed=self.seed,
                **column_params,
            )
        elif self.family == "random_forest":
            estimator = classification.RandomForestClassifier(
                numTrees=40,
                maxDepth=7,
                minInstancesPerNode=5,
                maxBins=_SPLIT_CANDIDATES,
                seed=self.seed,
                **column_params,
            )
        elif self.family == "logistic":
            estimator = classification.LogisticRegression(
                regParam=1e-3, maxIter=50, **column_params
            )
        elif self.family == "neural_net":
            estimator = classification.MultilayerPerceptronClassifier(
                layers=[num_features, 8, 2], maxIter=25, seed=self.seed, **column_params
            )
        else:
            raise ValueError(
                f"Unknown family {self.family!r}; choose from {list(MODEL_TYPES)}"
            )
        return estimator.setRawPredictionCol("").setProbabilityCol(OUTPUT_COLUMN)
