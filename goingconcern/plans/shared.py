"""Input and output helpers shared by the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goingconcern.learning.features import TrainingSet
from goingconcern.operators.companies import build_company_table
from goingconcern.schema import RATIOS
from goingconcern.session import checkpoint, new_scratch_folder
from goingconcern.sources.inputs import read_labelled_sources, read_ratio_sources
from goingconcern.sources.tables import Lake


def companies(
    spark: SparkSession, data_dir: str, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Return one row per known company, with the requested ratios as doubles."""
    return build_company_table(*read_ratio_sources(spark, data_dir), features=features)


def load_labelled_companies(
    spark: SparkSession, data_dir: str, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Return one row per known company, with its label and the requested ratios as doubles."""
    return build_company_table(
        *read_labelled_sources(spark, data_dir), features=features
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a training set from all known companies."""
    return TrainingSet.of(checkpoint(load_labelled_companies(spark, data_dir)))


def get_output_lake(spark: SparkSession, out_dir: str | None) -> Lake:
    """Return the lake at ``out_dir``, or a new one in the cluster's shared scratch directory."""
    return Lake(spark, out_dir or new_scratch_folder(spark))
