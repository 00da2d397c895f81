"""Fit candidate models under a time limit and select the best by F1 on the bankrupt class."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.learning.deadline import run_with_time_limit
from goingconcern.learning.families import Candidate
from goingconcern.learning.features import TrainingSet
from goingconcern.learning.models import (
    Bag,
    Classifier,
    Model,
    Stack,
    distinct_classifiers,
    score_all,
)
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import VALIDATION, assign_fold, get_training_split
from goingconcern.operators.evaluation import (
    precision_recall_f1_columns,
    sweep_thresholds,
    with_metrics,
)
from goingconcern.session import checkpoint, run_concurrently, create_local_df

STACK = "stack"
REFIT_SUFFIX = "_full"
SCORED_COMPANY_COLUMNS = ("company_id", "bankrupt", "split")

_THRESHOLD_STEPS = 500
_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_LEADERBOARD_SCHEMA = (
    "model string, family string, threshold double, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, precision_score double, recall_score double, f1 double, base_rate double, "
    "place int"
)


@dataclass(frozen=True)
class Validation:
    """A model's validation metrics, treating probabilities >= ``threshold`` as positive."""

    model: str
    family: str
    threshold: float
    tp: int
    fp: int
    fn: int
    tn: int
    accuracy: float | None
    precision_score: float | None
    recall_score: float | None
    f1: float | None
    base_rate: float | None


@dataclass(frozen=True)
class Training:
    """The models from a training run and their validation results, best first in ``ranking``.

    A refitted model is also trained on the validation split, so has no metrics or threshold.
    """

    models: Mapping[str, Model]
    ranking: Sequence[Validation]
    default: str

    @property
    def best(self) -> Validation:
        """The validation result with the highest F1."""
        return self.ranking[0]

    def model(self, name: str | None = None) -> Model:
        """Return the named model, or the default if no name is given."""
        return self.models[name or self.default]

    def tuned_threshold(self) -> float:
        """Return the best model's decision threshold."""
        if not self.ranking:
            raise ValueError(
                "This model was never validated, so it has no tuned threshold"
            )
        return self.best.threshold

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return the ranking as a DataFrame, with each model's rank in ``place``."""
        rows = [(*astuple(entry), rank) for rank, entry in enumerate(self.ranking, 1)]
        return create_local_df(spark, rows, _LEADERBOARD_SCHEMA)

    def trees_fitted(self) -> int:
        """Count the boosted trees in all models, a cluster-independent measure of training cost."""
        candidates = (
            classifier.candidate
            for classifier in distinct_classifiers(self.models.values())
        )
        return sum(c.trees for c in candidates if c.family == "boosted_trees")

    def trimmed(self) -> "Training":
        """Return a copy containing only the default model, for deployment."""
        return replace(self, models={self.default: self.model()})


def train(
    companies: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    data: TrainingSet | None = None,
) -> tuple[Training, DataFrame]:
    """Fit candidates on the 'train' split, rank on 'validation', and optionally refit the best.

    Returns the training run and a DataFrame of all companies with one probability column per
    validated model; an open-ended search keeps only its best model. ``companies`` must have a
    ``split`` column and is scanned several times; persist or checkpoint it first. Pass ``data`` to
    reuse a training set already built from its 'train' split.
    """
    deadline = time.monotonic() + settings.time_limit
    data = data or TrainingSet.of(get_training_split(companies))

    def fit_and_validate(candidate: Candidate) -> tuple[Model, Validation]:
        model = Classifier.fit(data, candidate)
        metrics = _validate(model.score(companies), settings.threshold_split)
        return model, Validation(candidate.name, candidate.family, **metrics)

    run_trial = (
        partial(Bag.fit, data, folds=settings.folds)
        if settings.auto_stack
        else fit_and_validate
    )
    trials = (
        (candidate.name, partial(run_trial, candidate))
        for candidate in settings.candidates()
    )
    results = run_with_time_limit(
        companies.sparkSession, trials, deadline - time.monotonic()
    )
    if settings.auto_stack:
        results = _stack_and_validate(
            results, data, companies, settings.threshold_split
        )
    ranking = sorted(
        (entry for _, entry in results.values()), key=lambda entry: -(entry.f1 or 0)
    )
    selected_names = [ranking[0].model] if settings.open_ended else results
    models = {name: results[name][0] for name in selected_names}
    scores = score_all(companies, models).select(*SCORED_COMPANY_COLUMNS, *models)

    best_name = ranking[0].model
    if settings.refit_full:
        models[best_name + REFIT_SUFFIX] = models[best_name].refit(
            TrainingSet.of(companies)
        )
    default_name = (
        best_name + REFIT_SUFFIX if settings.set_best_to_refit_full else best_name
    )
    return Training(models, ranking, default_name), scores


def out_of_fold_by_depth(
    data: TrainingSet,
    depths: Sequence[int],
    folds: int = 3,
    candidate: Candidate = Candidate(),
) -> DataFrame:
    """Return out-of-fold probabilities per company and boosted tree depth, using shared folds."""
    fits = (
        partial(Bag.fit, data, replace(candidate, max_depth=depth), folds)
        for depth in depths
    )
    vectors, score_structs = data.vectors, []
    for depth, bag in zip(
        depths, run_concurrently(vectors.sparkSession, fits), strict=True
    ):
        vectors = bag.predict_out_of_fold(vectors, f"depth_{depth}")
        score_structs.append(
            F.expr(f"struct({depth} AS max_depth, depth_{depth} AS probability)")
        )
    fold = assign_fold(folds, candidate.seed).alias("fold")
    return vectors.select(
        "company_id", "bankrupt", fold, F.inline(F.array(*score_structs))
    )


def _stack_and_validate(
    bags: Mapping[str, Bag], data: TrainingSet, companies: DataFrame, tuning_split: str
) -> dict[str, tuple[Model, Validation]]:
    """Fit a stack on ``bags``, then validate the stack and each bag from a single scoring pass."""
    stack = Stack.fit(data, list(bags.values()))
    scores = checkpoint(score_all(companies, bags).select("bankrupt", "split", *bags))
    scores = scores.withColumn(STACK, stack.combine(list(bags)))
    models = {**bags, STACK: stack}

    def validate_model(name: str) -> tuple[Model, Validation]:
        family = bags[name].members[0].candidate.family if name in bags else STACK
        metrics = _validate(scores.withColumn("probability", F.col(name)), tuning_split)
        return models[name], Validation(name, family, **metrics)

    results = run_concurrently(
        companies.sparkSession, (partial(validate_model, name) for name in models)
    )
    return dict(zip(models, results, strict=True))


def _validate(scores: DataFrame, tuning_split: str) -> dict[str, float]:
    """Return the threshold that maximises F1 on ``tuning_split`` and its validation metrics."""
    split = F.col("split")
    threshold_metrics = (
        sweep_thresholds(scores, ["split"], _THRESHOLD_STEPS)
        .select("*", *precision_recall_f1_columns())
        .groupBy((F.col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.max(F.when(split == tuning_split, F.col("f1"))).alias("tuning_f1"),
            *(
                F.sum(F.when(split == VALIDATION, F.col(c)).otherwise(0)).alias(c)
                for c in _CONFUSION_COLUMNS
            ),
        )
    )
    sort_key = F.struct(
        F.zeroifnull("tuning_f1"), -F.abs(F.col("threshold") - 0.5), "threshold"
    )
    best = F.max_by(F.struct("threshold", *_CONFUSION_COLUMNS), sort_key).alias(
        "chosen"
    )
    return with_metrics(threshold_metrics.agg(best).select("chosen.*")).first().asDict()
