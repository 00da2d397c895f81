"""Retrain and promote the new model only if it outperforms the deployed one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.learning.models import score_all
from goingconcern.learning.search import SCORED_COMPANY_COLUMNS, Training, train
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import VALIDATION, with_split
from goingconcern.learning.store import ModelStore
from goingconcern.operators.evaluation import compute_confusion_metrics
from goingconcern.session import checkpoint, create_local_df

INCUMBENT, CHALLENGER = "incumbent", "challenger"


def run_promotion(
    labelled: DataFrame, model_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a challenger on materialized labelled data and deploy it if its F1 is strictly higher.

    Both models are evaluated on the validation split, with probability >= 0.5 as positive. Keep the
    seed and validation share fixed across runs so validation data never leaks into training. Both
    models, the ``decision`` table and the default model selection are committed atomically, so a
    failed run changes nothing. Returns each company's probability from both models and which model
    is ``deployed``.
    """
    spark = labelled.sparkSession
    store = ModelStore(spark, model_dir)
    companies = with_split(labelled, settings.validation_share, settings.seed)
    runs = {INCUMBENT: store.load()} if store.has() else {}
    runs[CHALLENGER], _ = train(companies, settings)
    models = {role: run.model() for role, run in runs.items()}

    scores = checkpoint(
        score_all(companies, models).select(*SCORED_COMPANY_COLUMNS, *models)
    )
    validation_scores = scores.filter(F.col("split") == VALIDATION)
    unpivoted = validation_scores.unpivot(
        "bankrupt", list(models), "model", "probability"
    )
    f1_by_role = dict(
        compute_confusion_metrics(unpivoted, ["model"]).select("model", "f1").collect()
    )
    deployed = max(models, key=lambda role: f1_by_role.get(role) or 0)
    decision = create_local_df(
        spark,
        [(role, f1_by_role.get(role), role == deployed) for role in models],
        "model string, validation_f1 double, deployed boolean",
    )
    store.save(
        Training(models, runs[deployed].ranking, deployed),
        "promotion",
        decision=decision,
    )
    renamed_scores = scores.withColumnsRenamed(
        {role: f"{role}_probability" for role in models}
    )
    return renamed_scores.withColumn("deployed", F.lit(deployed))
