"""Impute, scale and assemble ratio columns into MLlib feature vectors."""

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted
from goingconcern.learning.families import VECTOR_COLUMN
from goingconcern.learning.split import assign_fold
from goingconcern.operators.long_form import unpivot_features
from goingconcern.operators.missing import fill_missing
from goingconcern.operators.quantiles import exact_quantiles, exact_medians
from goingconcern.operators.statistics import compute_class_balance
from goingconcern.schema import RATIOS
from goingconcern.session import checkpoint

T = TypeVar("T")

# A fit runs one job per tree level or solver step, so partition count and size should grow together.
_TASKS_PER_ROOT_OF_COMPANIES = 0.025

_CLASS_COUNT_EXPRS = ("count(*) AS companies", "count_if(bankrupt = 1) AS failed")


@dataclass(frozen=True)
class Feature:
    """A model input with its training median (``fill``) and p1-p99 range (``width``)."""

    name: str
    fill: float = 0.0
    width: float = 1.0

    def prepared(self) -> str:
        """Return SQL that imputes nulls and applies a signed log transform around the median.

        The transform is approximately linear near the median, strictly increasing and unclipped.
        Trees can still split on any outlier, while a single ratio in the billions can't dominate
        the fit for the other model families.
        """
        # Halve the operands so that no finite ratio overflows.
        half_offset = (
            f"(coalesce({quoted(self.name)}, {self.fill!r}D) / 2 - {self.fill / 2!r}D)"
        )
        half_width = f"{self.width / 2!r}D"
        return f"4 * signum({half_offset}) * (ln(abs({half_offset}) + {half_width}) - ln({half_width}))"


def fit_features(
    df: DataFrame, feature_cols: Sequence[str] = RATIOS
) -> tuple[Feature, ...]:
    """Fit imputation and scaling parameters for each double column, without using labels.

    Percentiles are exact, so the result is deterministic for a given set of rows.
    """
    long_df = unpivot_features(df, feature_cols)
    quantiles = dict(
        exact_quantiles(long_df, ["feature_no"], [0.01, 0.5, 0.99]).collect()
    )
    scales = {
        i: (median, (p99 - p1) or 1.0) for i, (p1, median, p99) in quantiles.items()
    }
    return tuple(
        Feature(name, *scales.get(i, ())) for i, name in enumerate(feature_cols)
    )


def count_classes(companies: DataFrame) -> tuple[int, int]:
    """Return the total and bankrupt company counts."""
    return tuple(companies.selectExpr(*_CLASS_COUNT_EXPRS).first())


def feature_vector(features: Sequence[Feature]) -> Column:
    """Assemble the imputed and scaled features into an MLlib vector column."""
    return array_to_vector(
        F.expr(f"array({', '.join(f.prepared() for f in features)})")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, checkpointed once and reused across folds and candidates.

    ``vectors`` holds ``company_id``, ``bankrupt`` and the feature vector. ``companies`` is its row
    count and ``failed`` is the number of bankrupt companies.
    """

    features: tuple[Feature, ...]
    vectors: DataFrame
    companies: int
    failed: int
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def __post_init__(self):
        if self.failed in (0, self.companies):
            raise ValueError(
                f"Training needs both classes, but {self.failed} of {self.companies} companies "
                "are bankrupt"
            )

    @classmethod
    def of(cls, df: DataFrame, feature_cols: Sequence[str] = RATIOS) -> "TrainingSet":
        """Build a training set, fitting preprocessing on ``df`` only. Scans ``df`` four times.

        MLlib samples per partition, so the vectors are partitioned and sorted deterministically,
        based on id and row count. The same companies then produce the same model regardless of
        the cluster or input partitioning.
        """
        features, (num_companies, num_bankrupt) = fit_features(
            df, feature_cols
        ), count_classes(df)
        num_partitions = 1 + int(
            _TASKS_PER_ROOT_OF_COMPANIES * math.sqrt(num_companies)
        )
        sort_cols = ["company_id", "bankrupt", *map(quoted, feature_cols)]
        # Salt null ids with a hash of the features to avoid partition skew.
        salt = F.when(F.isnull("company_id"), F.xxhash64(*sort_cols[2:]))
        partitioned_df = df.repartition(
            num_partitions, "company_id", salt
        ).sortWithinPartitions(sort_cols)
        vector = feature_vector(features).alias(VECTOR_COLUMN)
        vectors = checkpoint(partitioned_df.select("company_id", "bankrupt", vector))
        return cls(features, vectors, num_companies, num_bankrupt)

    def derived(self, func: Callable[..., T], *args: Hashable) -> T:
        """Return ``func(self, *args)``, computed once and cached for all fits. Thread-safe."""
        key = (func, *args)
        with self._lock:
            if key not in self._derived:
                self._derived[key] = func(self, *args)
            return self._derived[key]

    def without_each_fold(self, folds: int, seed: int) -> list["TrainingSet"]:
        """Return one training set per fold, in order, with that fold held out."""
        fold = assign_fold(folds, seed)
        count_rows = (
            self.vectors.groupBy(fold).agg(*map(F.expr, _CLASS_COUNT_EXPRS)).collect()
        )
        fold_counts = dict.fromkeys(range(folds), (0, 0)) | {
            row[0]: row[1:] for row in count_rows
        }
        return [
            replace(
                self,
                vectors=self.vectors.filter(fold != fold_index),
                companies=self.companies - num_companies,
                failed=self.failed - num_bankrupt,
            )
            for fold_index, (num_companies, num_bankrupt) in fold_counts.items()
        ]


def assemble_training_set(
    companies: DataFrame, feature_cols: Sequence[str] = RATIOS
) -> DataFrame:
    """Build a model-agnostic training set: id, label, unscaled ``features`` and class ``weight``.

    Missing values are imputed with the exact median, or 0 if there is none. ``companies`` is
    scanned several times; persist or checkpoint it first.
    """
    fill_values = {
        name: median or 0.0
        for name, median in exact_medians(companies, feature_cols).items()
    }
    weights = compute_class_balance(companies).select(
        "bankrupt", F.col("class_weight").alias("weight")
    )
    # Broadcast the class weights, which have only two rows.
    return (
        fill_missing(companies, fill_values)
        .join(F.broadcast(weights), "bankrupt")
        .select(
            "company_id", "bankrupt", F.array(*feature_cols).alias("features"), "weight"
        )
    )
