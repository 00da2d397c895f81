"""Queries that prepare training data, fit and compare models, and score new companies."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_doubles
from goingconcern.jobs.backtest import run_backtest
from goingconcern.jobs.end_to_end import run_end_to_end
from goingconcern.jobs.training import tune_max_depth, compare_presets, run_training
from goingconcern.learning.baseline import LogisticBaseline
from goingconcern.learning.families import Candidate
from goingconcern.learning.features import TrainingSet, assemble_training_set
from goingconcern.learning.importance import split_gain_importance
from goingconcern.learning.models import Bag, Classifier, Stack, score_all
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import (
    get_training_split,
    with_split,
    with_training_folds,
)
from goingconcern.learning.store import ModelStore
from goingconcern.operators.companies import build_company_labels
from goingconcern.plans.shared import (
    load_labelled_companies,
    get_output_lake,
    load_training_set,
)
from goingconcern.schema import RATIOS
from goingconcern.session import checkpoint, run_concurrently
from goingconcern.sources.inputs import read_labelled_sources, read_source
from goingconcern.sources.tables import Lake

QUALITY_PRESETS = ("medium_quality", "good_quality", "high_quality", "best_quality")
DECISION_DATES = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1))


def sources_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline, from raw sources to one recommendation per new company."""
    return run_end_to_end(
        spark, data_dir, get_output_lake(spark, out_dir), run_id or uuid.uuid4().hex
    )


def train_validation_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each company a split and training fold, and write the result partitioned by split."""
    splits_df = with_training_folds(
        with_split(build_company_labels(*read_labelled_sources(spark, data_dir)))
    )
    table = get_output_lake(spark, out_dir).snapshot("training", "splits")
    return table.replace(splits_df, partition_by=["split"]).select(splits_df.columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's imputed feature vector and class weight."""
    return assemble_training_set(checkpoint(load_labelled_companies(spark, data_dir)))


def train_bankruptcy_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, validate and save boosted trees; return every company's probability and prediction."""
    settings = TrainingSettings.from_presets(
        ["good_quality", "optimize_for_deployment"]
    )
    store = _train(
        spark, data_dir, get_output_lake(spark, out_dir), "bankruptcy", settings
    )
    return store.table("predictions").drop("family")


def train_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train each model family except the neural net on the same split and score every company."""
    settings = TrainingSettings(excluded_model_types=("neural_net", "KNN", "custom"))
    store = _train(
        spark, data_dir, get_output_lake(spark, out_dir), "candidates", settings
    )
    predictions_df = store.table("predictions")
    return predictions_df.select(
        "company_id", "family", "bankrupt", "split", "probability"
    )


def family_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the validation accuracy of all four model families.

    Includes F1 and the base rate, since accuracy alone can be misleading.
    """
    settings = TrainingSettings(excluded_model_types=())
    store = _train(
        spark, data_dir, get_output_lake(spark, out_dir), "families", settings
    )
    return store.table("leaderboard")


def refit_full_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the validated model on all companies and make the refit model the default.

    Returns each company's probability from the original, refit and saved default models.
    """
    settings = TrainingSettings(refit_full=True, set_best_to_refit_full=True)
    lake = get_output_lake(spark, out_dir)
    companies_df = _write_labelled_table(spark, data_dir, lake)
    model_dir = lake.path("models", "bankruptcy")
    training_run = run_training(companies_df, settings, model_dir)
    models = {
        "first_probability": training_run.model(training_run.best.model),
        "refit_probability": training_run.model(),
        "default_probability": ModelStore(spark, model_dir).load_model(),
    }
    refit_count = (
        F.lit(training_run.model().companies).cast("bigint").alias("refit_companies")
    )
    scored_df = score_all(
        with_split(companies_df, settings.validation_share, settings.seed), models
    )
    return scored_df.select("company_id", "bankrupt", "split", *models, refit_count)


def time_limited_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_limit: float = 300,
) -> DataFrame:
    """Train progressively larger boosted tree models until the time limit and save the best.

    Returns the leaderboard of completed trials; the top-ranked model is the saved one.
    """
    settings = TrainingSettings(trees=(5,), time_limit=time_limit, open_ended=True)
    store = _train(spark, data_dir, get_output_lake(spark, out_dir), "search", settings)
    return store.table("leaderboard")


def preset_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare quality presets by validation metrics, training cost and trimmed model size."""
    companies_df = with_split(checkpoint(load_labelled_companies(spark, data_dir)))
    return compare_presets(
        companies_df, QUALITY_PRESETS, _model_dir(spark, out_dir, "presets")
    )


def select_model_by_f1(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the boosted trees' maximum depth by cross-validated F1 on the bankrupt class."""
    return tune_max_depth(
        checkpoint(load_labelled_companies(spark, data_dir)),
        get_output_lake(spark, out_dir),
    )


def bagged_fold_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save five fold models; return each company's out-of-fold and mean probabilities."""
    companies_df = checkpoint(load_labelled_companies(spark, data_dir))
    bagged_model = Bag.fit(TrainingSet.of(companies_df), folds=5)
    ModelStore(spark, _model_dir(spark, out_dir, "bagged")).save_model(bagged_model)
    return bagged_model.score_by_fold(companies_df).drop(*RATIOS)


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every company with boosted trees, logistic regression and their stacked ensemble."""
    companies_df = with_split(checkpoint(load_labelled_companies(spark, data_dir)))
    training_set = TrainingSet.of(get_training_split(companies_df))
    base_learners = {
        "tree_probability": Candidate(),
        "logistic_probability": Candidate("logistic"),
    }
    bagged_models = run_concurrently(
        spark,
        (
            partial(Bag.fit, training_set, learner, folds=3)
            for learner in base_learners.values()
        ),
    )
    scored_df = score_all(
        companies_df, dict(zip(base_learners, bagged_models, strict=True))
    ).drop(*RATIOS)
    return scored_df.withColumn(
        "stacked_probability",
        Stack.fit(training_set, bagged_models).combine(list(base_learners)),
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a ridge logistic regression, save its coefficients and score each company."""
    companies_df = checkpoint(load_labelled_companies(spark, data_dir))
    coefficients_df = LogisticBaseline.fit(companies_df).table(spark).coalesce(1)
    table = get_output_lake(spark, out_dir).snapshot("models", "logistic_baseline")
    model = LogisticBaseline.from_table(table.replace(coefficients_df))
    probability = model.probability(at_least=0.0001).alias("probability")
    return companies_df.select("company_id", "bankrupt", probability)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's share of the split gain in boosted trees fitted on all companies."""
    return split_gain_importance(
        spark, Classifier.fit(load_training_set(spark, data_dir))
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each profile with a fitted model and with its saved and reloaded copy."""
    fitted_model = Classifier.fit(load_training_set(spark, data_dir))
    store = ModelStore(spark, _model_dir(spark, out_dir, "all_companies"))
    store.save_model(fitted_model)
    models = {
        "fitted_probability": fitted_model,
        "loaded_probability": store.load_model(),
    }
    profiles_df = read_source(spark, data_dir, "company_profiles")
    deduplicated_df = profiles_df.select(
        "row_id", "company_id", *parse_doubles(RATIOS)
    ).distinct()
    return score_all(deduplicated_df, models).drop(*RATIOS)


def backtest_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest quarterly point-in-time recommendations against subsequent bankruptcies."""
    lake = get_output_lake(spark, out_dir)
    tables = lake.snapshot("reports", "backtest"), lake.snapshot(
        "reports", "backtest_summary"
    )
    return run_backtest(
        *read_labelled_sources(spark, data_dir), DECISION_DATES, *tables
    )


def _model_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return get_output_lake(spark, out_dir).path("models", name)


def _write_labelled_table(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    return lake.snapshot("warehouse", "labelled_companies").replace(
        load_labelled_companies(spark, data_dir)
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    name: str,
    settings: TrainingSettings,
) -> ModelStore:
    """Run the training job, writing to ``models/<name>`` to avoid overwriting other models."""
    model_dir = lake.path("models", name)
    run_training(_write_labelled_table(spark, data_dir, lake), settings, model_dir)
    return ModelStore(spark, model_dir)
