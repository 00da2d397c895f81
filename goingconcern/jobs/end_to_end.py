"""End-to-end pipeline: load the lake and warehouse, train a model, and score each new company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.risk import recommendation_columns
from goingconcern.jobs.training import run_training
from goingconcern.jobs.zones import publish_zones
from goingconcern.learning.models import score_profiles
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import VALIDATION
from goingconcern.learning.store import ModelStore
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.session import run_concurrently
from goingconcern.sources.inputs import read_labelled_sources, read_source
from goingconcern.sources.tables import Lake


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    run_id: str,
    settings: TrainingSettings = TrainingSettings(threshold_split=VALIDATION),
) -> DataFrame:
    """Run every stage and return the stored recommendations.

    Each stage commits under the ``run_id``. Rerunning with the same id skips completed stages and
    resumes from that run's tables and model, regardless of what other runs have written since.
    A run with a new id replaces every dataset.
    """
    companies_df, profiles_df = run_concurrently(
        spark,
        [
            lambda: publish_zones(
                *read_labelled_sources(spark, data_dir), lake, run_id
            ),
            lambda: lake.snapshot("raw", "company_profiles").replace(
                read_source(spark, data_dir, "company_profiles"), run_id
            ),
        ],
    )
    labelled_df = lake.snapshot("warehouse", "labelled_companies").replace(
        companies_df, run_id
    )

    model_dir = lake.path("models", "bankruptcy")
    store = ModelStore(spark, model_dir)
    if store.has(run_id):
        training = store.load(label=run_id)
    else:
        training = run_training(labelled_df, settings, model_dir, run_id)

    model = training.model()
    threshold = training.tuned_threshold()
    latest_profiles_df = get_latest_per_company(profiles_df, ["company", *model.inputs])
    recommendations_df = score_profiles(
        model, latest_profiles_df, ["company_id", "company"]
    ).select(
        "*",
        F.lit(threshold).alias("threshold"),
        F.lit(training.best.f1).cast("double").alias("validation_f1"),
        *recommendation_columns(F.col("probability"), threshold),
    )
    return lake.snapshot("warehouse", "recommendations").replace(
        recommendations_df, run_id
    )
