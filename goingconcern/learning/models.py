"""Fitted models: single classifiers, k-fold bagged ensembles and stacked ensembles.

Each model adds a probability column to a batch or streaming DataFrame, resolving features by column
name. Scoring is row-wise and requires no shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_doubles
from goingconcern.functions.risk import from_log_odds, to_log_odds
from goingconcern.learning.boosting import fit_boosted_trees
from goingconcern.learning.families import OUTPUT_COLUMN, VECTOR_COLUMN, Candidate
from goingconcern.learning.features import Feature, TrainingSet, feature_vector
from goingconcern.learning.split import assign_fold
from goingconcern.session import checkpoint, run_concurrently

# Below this row count, the overhead of packing rows into blocks outweighs the speedup.
PACKED_FROM = 100_000


class Model(ABC):
    """Base class for models that predict bankruptcy probability from preprocessed ``features``."""

    features: tuple[Feature, ...]

    @abstractmethod
    def predict(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Add a probability column to a DataFrame that already has the feature vector."""

    @abstractmethod
    def refit(self, data: TrainingSet) -> "Model":
        """Fit a new model with the same hyperparameters on ``data``."""

    @abstractmethod
    def classifiers(self) -> list["Classifier"]:
        """Return the model's underlying classifiers."""

    @property
    def inputs(self) -> list[str]:
        """The feature column names, in training order."""
        return [feature.name for feature in self.features]

    def vectorise(self, rows: DataFrame) -> DataFrame:
        """Add the feature vector used by ``predict``. The ``inputs`` columns must be doubles."""
        require_columns(rows, self.inputs)
        return rows.withColumn(VECTOR_COLUMN, feature_vector(self.features))

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a probability column. The ``inputs`` columns must be doubles."""
        return score_all(rows, {output_col: self})


@dataclass(frozen=True, eq=False)
class Classifier(Model):
    """A fitted MLlib model and its training row count (``companies``)."""

    candidate: Candidate
    features: tuple[Feature, ...]
    fitted: ProbabilisticClassificationModel
    companies: int

    @classmethod
    def fit(cls, data: TrainingSet, candidate: Candidate = Candidate()) -> "Classifier":
        estimator = candidate.estimator(len(data.features))
        use_packing = (
            candidate.family == "boosted_trees" and data.companies >= PACKED_FROM
        )
        fitted = (
            fit_boosted_trees(data, estimator)
            if use_packing
            else estimator.fit(data.vectors)
        )
        return cls(candidate, data.features, fitted, data.companies)

    def refit(self, data: TrainingSet) -> "Classifier":
        return Classifier.fit(data, self.candidate)

    def classifiers(self) -> list["Classifier"]:
        return [self]

    def predict(self, vectors: DataFrame, output_col: str) -> DataFrame:
        probability = vector_to_array(F.col(OUTPUT_COLUMN))[1]
        return (
            self.fitted.transform(vectors)
            .withColumn(output_col, probability)
            .drop(OUTPUT_COLUMN)
        )


@dataclass(frozen=True)
class Bag(Model):
    """A bagged ensemble of one classifier per fold, each fitted with that fold held out."""

    members: Sequence[Classifier]

    @classmethod
    def fit(
        cls, data: TrainingSet, candidate: Candidate = Candidate(), folds: int = 5
    ) -> "Bag":
        training_sets = data.derived(
            TrainingSet.without_each_fold, folds, candidate.seed
        )
        fits = (
            partial(Classifier.fit, training_set, candidate)
            for training_set in training_sets
        )
        return cls(run_concurrently(data.vectors.sparkSession, fits))

    @property
    def features(self) -> tuple[Feature, ...]:
        return self.members[0].features

    @property
    def fold(self) -> Column:
        """Each company's fold index, which identifies the member not trained on it."""
        return assign_fold(len(self.members), self.members[0].candidate.seed)

    def refit(self, data: TrainingSet) -> Classifier:
        """Fit a single classifier with the members' hyperparameters."""
        return self.members[0].refit(data)

    def classifiers(self) -> list[Classifier]:
        return list(self.members)

    def predict(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Add the mean of the members' probabilities."""
        return self._predict_each(vectors, output_col).withColumn(
            output_col, self._mean(output_col)
        )

    def predict_out_of_fold(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Add each company's out-of-fold probability, avoiding leakage from its own label."""
        return self._predict_each(vectors, output_col).withColumn(
            output_col, F.get(output_col, self.fold)
        )

    def score_by_fold(self, rows: DataFrame) -> DataFrame:
        """Add ``fold`` and the per-fold, out-of-fold and mean probabilities for known companies."""
        probabilities_col = "fold_probabilities"
        return (
            self._predict_each(
                self.vectorise(rows).withColumn("fold", self.fold), probabilities_col
            )
            .withColumn("out_of_fold_probability", F.get(probabilities_col, "fold"))
            .withColumn("bagged_probability", self._mean(probabilities_col))
            .drop(VECTOR_COLUMN)
        )

    def _predict_each(self, vectors: DataFrame, output_col: str) -> DataFrame:
        members = {f"_fold_{i}": member for i, member in enumerate(self.members)}
        return (
            _predict_all(vectors, members)
            .withColumn(output_col, F.array(*members))
            .drop(*members)
        )

    def _mean(self, probabilities_col: str) -> Column:
        num_members = len(self.members)
        return (
            sum(F.col(probabilities_col)[i] for i in range(num_members)) / num_members
        )


@dataclass(frozen=True)
class Stack(Model):
    """A stacked ensemble with a logistic regression meta-model over the base models' log odds."""

    bases: Sequence[Model]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, data: TrainingSet, bags: Sequence[Bag]) -> "Stack":
        """Fit the meta-model on the same training set as ``bags``.

        Uses only out-of-fold probabilities to avoid favouring the base model that overfits most.
        """
        vectors = data.vectors
        base_cols = _base_columns(bags)
        for name, bag in zip(base_cols, bags, strict=True):
            vectors = bag.predict_out_of_fold(vectors, name)
        log_odds = array_to_vector(
            F.array(*(to_log_odds(F.col(name)) for name in base_cols))
        )
        meta_features_df = checkpoint(
            vectors.select("bankrupt", log_odds.alias("features"))
        )
        meta_model = LogisticRegression(labelCol="bankrupt", regParam=1e-3).fit(
            meta_features_df
        )
        return cls(
            bags, meta_model.coefficients.toArray().tolist(), meta_model.intercept
        )

    @property
    def features(self) -> tuple[Feature, ...]:
        return self.bases[0].features

    def refit(self, data: TrainingSet) -> "Stack":
        """Refit the base models, keeping the meta-model unchanged."""
        refits = (partial(base.refit, data) for base in self.bases)
        return Stack(
            run_concurrently(data.vectors.sparkSession, refits),
            self.weights,
            self.intercept,
        )

    def classifiers(self) -> list[Classifier]:
        return distinct_classifiers(self.bases)

    def predict(self, vectors: DataFrame, output_col: str) -> DataFrame:
        base_cols = _base_columns(self.bases)
        base_scores = _predict_all(
            vectors, dict(zip(base_cols, self.bases, strict=True))
        )
        return base_scores.withColumn(output_col, self.combine(base_cols)).drop(
            *base_cols
        )

    def combine(self, probability_cols: Sequence[str]) -> Column:
        """Apply the meta-model to the base probability columns, given in ``bases`` order."""
        weighted_cols = zip(self.weights, probability_cols, strict=True)
        terms = (weight * to_log_odds(F.col(name)) for weight, name in weighted_cols)
        return from_log_odds(sum(terms, F.lit(self.intercept)))


def distinct_classifiers(models: Iterable[Model]) -> list[Classifier]:
    """Return the models' classifiers, deduplicating any shared between a stack and its bags."""
    return list(
        dict.fromkeys(
            classifier for model in models for classifier in model.classifiers()
        )
    )


def score_all(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one probability column per model, named by its key.

    Consecutive models with identical features share one feature vector.
    """
    for _, entries in groupby(models.items(), lambda entry: entry[1].features):
        model_group = dict(entries)
        rows = _predict_all(
            next(iter(model_group.values())).vectorise(rows), model_group
        )
    return rows.drop(VECTOR_COLUMN)


def score_profiles(model: Model, profiles: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score profiles with string-typed ratios, returning the ``keep`` columns and probability."""
    require_columns(profiles, model.inputs)
    parsed_df = profiles.select(*keep, *parse_doubles(model.inputs))
    return model.score(parsed_df).select(*keep, "probability")


def require_columns(rows: DataFrame, feature_cols: Sequence[str]) -> None:
    """Raise if a feature column is missing, rather than silently scoring on imputed values."""
    available_cols = {name.lower() for name in rows.columns}
    if missing_cols := [
        name for name in feature_cols if name.lower() not in available_cols
    ]:
        raise ValueError(
            f"The model needs these absent feature columns: {missing_cols}"
        )


def _predict_all(vectors: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    for output_col, model in models.items():
        vectors = model.predict(vectors, output_col)
    return vectors


def _base_columns(bases: Sequence[Model]) -> list[str]:
    return [f"_base_{i}" for i in range(len(bases))]
