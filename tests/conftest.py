"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from goingconcern.learning.families import Candidate
from goingconcern.learning.models import Classifier
from goingconcern.learning.store import ModelStore
from goingconcern.operators import ordered
from goingconcern.plans.shared import load_training_set
from goingconcern.session import build_session
from goingconcern.sources.tables import Lake
from tests.made_up_tables import (
    make_edge_case_tables,
    make_labelled_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test inputs are tiny, so the JVM's optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force ordered groups to be split into slices, even for small test inputs."""
    monkeypatch.setattr(ordered, "MAX_UNSLICED_ROWS", 0)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough bankrupt companies to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("planted"), make_labelled_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def model_dir(
    spark: SparkSession, planted_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the directory of a saved model trained on the synthetic bankruptcy rule."""
    folder = str(tmp_path_factory.mktemp("model"))
    model = Classifier.fit(load_training_set(spark, planted_dir), Candidate(trees=3))
    ModelStore(spark, folder).save_model(model)
    return folder
