"""Train, validate and save models, and compare training settings."""

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.numbers import count_nulls
from goingconcern.functions.risk import HIGH_RISK_THRESHOLD
from goingconcern.learning.families import Candidate
from goingconcern.learning.features import TrainingSet
from goingconcern.learning.search import (
    SCORED_COMPANY_COLUMNS,
    Training,
    Validation,
    out_of_fold_by_depth,
    train,
)
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import get_training_split, with_split
from goingconcern.learning.store import ModelStore
from goingconcern.operators.evaluation import compute_confusion_metrics
from goingconcern.schema import RATIOS
from goingconcern.session import checkpoint, run_concurrently, create_local_df
from goingconcern.sources.labelled import import_labelled
from goingconcern.sources.tables import Lake


def run_training(
    labelled: DataFrame,
    settings: TrainingSettings,
    model_dir: str,
    run_id: str = "models",
) -> Training:
    """Train on a materialized labelled table and save the results to ``model_dir``.

    The models are committed together with the tables ``leaderboard`` (validation metrics) and
    ``predictions`` (from each family's best validated model, never from a refit).
    """
    spark = labelled.sparkSession
    companies = with_split(labelled, settings.validation_share, settings.seed)
    training, scores = train(companies, settings)
    ModelStore(spark, model_dir).save(
        training.trimmed() if settings.saves_only_default else training,
        run_id,
        predictions=_best_model_predictions(scores, training.ranking),
        leaderboard=training.leaderboard(spark).coalesce(1),
    )
    return training


def train_on_table(
    spark: SparkSession,
    source: str,
    target: str,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on a table given by name or path; return a prediction for every company.

    See ``import_labelled`` for the supported table formats. The source is not modified.
    """
    labelled = checkpoint(import_labelled(spark, source, target))
    training = run_training(labelled, settings, model_dir)
    companies = with_split(labelled, settings.validation_share, settings.seed)
    scored = training.model().score(companies)
    return scored.select(
        "company_id",
        "bankrupt",
        count_nulls(RATIOS).alias("missing_ratios"),
        "split",
        "probability",
        (F.col("probability") >= training.tuned_threshold())
        .cast("int")
        .alias("prediction"),
    )


def tune_max_depth(
    companies: DataFrame, lake: Lake, depths: Sequence[int] = (2, 4, 6), folds: int = 3
) -> DataFrame:
    """Cross-validate boosted trees at each depth and return pooled confusion counts and F1.

    Writes ``models/out_of_fold`` and ``models/chosen_settings`` to the lake. Ties go to the smaller
    depth. The labelled companies are read several times; materialize or checkpoint them first.
    """
    prediction = (F.col("probability") >= HIGH_RISK_THRESHOLD).cast("int")
    out_of_fold = out_of_fold_by_depth(TrainingSet.of(companies), depths, folds)
    scores = lake.snapshot("models", "out_of_fold").replace(
        out_of_fold.withColumn("prediction", prediction)
    )
    metrics = compute_confusion_metrics(scores, ["max_depth"])
    best_depth = metrics.orderBy(F.desc("f1"), "max_depth").first().max_depth
    lake.snapshot("models", "chosen_settings").replace(
        create_local_df(
            lake.spark,
            [astuple(Candidate(max_depth=best_depth))],
            "family string, trees int, max_depth int, step_size double, seed int",
        )
    )
    return metrics.selectExpr(
        "max_depth",
        "tp + fp + fn + tn AS companies",
        "tp + fn AS bankrupt_companies",
        *("tp", "fp", "fn", "tn", "f1"),
        f"max_depth = {best_depth} AS chosen",
    )


def compare_presets(
    companies: DataFrame, presets: Sequence[str], model_dir: str
) -> DataFrame:
    """Train with each quality preset and report its validation metrics and cost.

    Each preset's models are saved twice under ``model_dir``: in full, and trimmed for deployment.
    ``companies`` must have a ``split`` column; materialize or checkpoint it first.
    """
    spark = companies.sparkSession
    data = TrainingSet.of(get_training_split(companies))

    def evaluate_preset(preset: str) -> tuple:
        training, _ = train(companies, TrainingSettings.from_presets([preset]), data)
        full_store = ModelStore(spark, f"{model_dir}/{preset}/whole")
        deployment_store = ModelStore(spark, f"{model_dir}/{preset}/deployment")
        save_tasks = [
            partial(full_store.save, training),
            partial(deployment_store.save, training.trimmed()),
        ]
        run_concurrently(spark, save_tasks)
        best = training.best
        metrics = (best.threshold, best.precision_score, best.recall_score, best.f1)
        cost = (
            len(training.models),
            training.trees_fitted(),
            full_store.size(),
            deployment_store.size(),
        )
        return (preset, training.default, *metrics, *cost)

    return create_local_df(
        spark,
        run_concurrently(
            spark, (partial(evaluate_preset, preset) for preset in presets)
        ),
        "preset string, default_model string, threshold double, precision_score double, "
        "recall_score double, validation_f1 double, models int, trees_fitted int, "
        "saved_bytes bigint, deployed_bytes bigint",
    )


def _best_model_predictions(
    scores: DataFrame, ranking: Sequence[Validation]
) -> DataFrame:
    """Return one row per company and family, using the family's best model and its threshold."""
    best_by_family = {entry.family: entry for entry in reversed(ranking)}
    prediction_structs = (
        F.struct(
            F.lit(entry.family).alias("family"),
            F.col(entry.model).alias("probability"),
            (F.col(entry.model) >= entry.threshold).cast("int").alias("prediction"),
        )
        for entry in best_by_family.values()
    )
    return scores.select(
        *SCORED_COMPANY_COLUMNS, F.inline(F.array(*prediction_structs))
    )
