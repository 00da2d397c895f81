"""Score files of unlabelled company profiles with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.fields import CsvDialect
from goingconcern.functions.risk import HIGH_RISK_THRESHOLD, recommendation_columns
from goingconcern.learning.models import score_profiles
from goingconcern.learning.store import ModelStore
from goingconcern.operators.mapping import ColumnMapping, apply_mapping
from goingconcern.sources.csv_files import read_csv
from goingconcern.sources.tables import SnapshotTable

PROFILE_ID_MAPPINGS = (
    ColumnMapping("company_id", "company_id"),
    ColumnMapping("company", "company"),
)


def run_scoring(
    spark: SparkSession,
    model_dir: str,
    profiles_dir: str,
    target: SnapshotTable,
    keep: Sequence[ColumnMapping] = PROFILE_ID_MAPPINGS,
    threshold: float | None = HIGH_RISK_THRESHOLD,
    dialect: CsvDialect = CsvDialect(),
    quarantine: SnapshotTable | None = None,
) -> DataFrame:
    """Write each profile's probability, risk tier and recommendation; return the stored table.

    CSV columns may be in any order, but each file must contain the ``keep`` columns and all of the
    model's features. Missing values are imputed with the model's fill values. If ``threshold`` is
    None, the threshold tuned during training is used. A malformed line or invalid file fails the
    job unless a ``quarantine`` table is provided.
    """
    training = ModelStore(spark, model_dir).load()
    threshold = training.tuned_threshold() if threshold is None else threshold
    model = training.model()
    passthrough_columns = [mapping.source for mapping in keep]
    profiles = read_csv(
        spark, profiles_dir, [*passthrough_columns, *model.inputs], dialect, quarantine
    )
    scored = apply_mapping(
        score_profiles(model, profiles, passthrough_columns), keep, ["probability"]
    )
    return target.replace(
        scored.select("*", *recommendation_columns(F.col("probability"), threshold))
    )
