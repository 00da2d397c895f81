"""Assign companies to splits and folds deterministically by hashing their id.

Unlike ``randomSplit``, this doesn't depend on partitioning or on other rows, so assignments are
stable across reruns, task retries and the addition of new companies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION = "train", "validation"


def _uniform_hash(salt: str, seed: int) -> Column:
    """Hash ``company_id`` to a uniform value in [0, 1), independent across salts and seeds."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), "company_id"), 11)
        / 2.0**53
    )


def assign_fold(folds: int, seed: int = 0) -> Column:
    """Return each company's zero-based fold index."""
    return F.floor(_uniform_hash("fold", seed) * folds).cast("int")


def with_split(
    companies: DataFrame, validation_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column containing 'train' or 'validation'."""
    is_validation = _uniform_hash("split", seed) < validation_share
    return companies.withColumn(
        "split", F.when(is_validation, VALIDATION).otherwise(TRAIN)
    )


def with_training_folds(
    companies: DataFrame, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``fold`` column, null for validation rows. Requires a ``split`` column."""
    return companies.withColumn(
        "fold", F.when(F.col("split") == TRAIN, assign_fold(folds, seed))
    )


def get_training_split(companies: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return companies.filter(F.col("split") == TRAIN)
