"""Save fitted models, and load them without any training data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from goingconcern.learning.families import MODEL_CLASSES, Candidate
from goingconcern.learning.features import Feature
from goingconcern.learning.models import (
    Bag,
    Classifier,
    Model,
    Stack,
    distinct_classifiers,
)
from goingconcern.learning.search import Training, Validation
from goingconcern.session import run_concurrently
from goingconcern.sources.folders import Folder, VersionStore, escape_glob

_METADATA_FILE = "models.json"


class ModelStore:
    """A versioned model directory. Each save atomically replaces the previous one.

    ``models.json`` holds feature order, fill values, thresholds, validation metrics and the name of
    the default model. The MLlib models and the run's tables are stored alongside it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(Folder(spark, path))

    def save(
        self, training: Training, label: str = "models", **tables: DataFrame
    ) -> None:
        """Save a training run's models and any associated tables under ``label``."""
        classifiers = distinct_classifiers(training.models.values())
        folders = {
            classifier: f"classifier-{i}" for i, classifier in enumerate(classifiers)
        }
        writers = {
            folder: classifier.fitted.save for classifier, folder in folders.items()
        }
        writers |= {name: df.write.parquet for name, df in tables.items()}
        metadata = {
            "default": training.default,
            "ranking": [asdict(entry) for entry in training.ranking],
            "models": {
                name: _build_model_metadata(model, folders)
                for name, model in training.models.items()
            },
        }
        with self.versions.new(label) as version:
            writes = (
                partial(write, (version.folder / subdir).path)
                for subdir, write in writers.items()
            )
            run_concurrently(self.spark, writes)
            version.folder.write_json(_METADATA_FILE, metadata)

    def has(self, label: str | None = None) -> bool:
        """Return whether a saved run exists, optionally filtered by ``label``."""
        return self.versions.has(label)

    def save_model(self, model: Model, label: str = "models") -> None:
        """Save a single unvalidated model as the default."""
        self.save(Training({"model": model}, [], "model"), label)

    def load(self, *names: str, label: str | None = None) -> Training:
        """Load the latest or labelled run with the named models, or else only the default model."""
        folder = self.versions.latest(label).folder
        metadata = folder.read_json(_METADATA_FILE)
        if unknown := [name for name in names if name not in metadata["models"]]:
            raise ValueError(
                f"No saved models {unknown}; there are {list(metadata['models'])}"
            )
        names = names or (metadata["default"],)
        models = _load_models([metadata["models"][name] for name in names], folder)
        ranking = [Validation(**entry) for entry in metadata["ranking"]]
        return Training(
            dict(zip(names, models, strict=True)), ranking, metadata["default"]
        )

    def load_model(self) -> Model:
        """Load the default model."""
        return self.load().model()

    def names(self) -> list[str]:
        """Return the names of the saved models."""
        return list(self.versions.latest().folder.read_json(_METADATA_FILE)["models"])

    def size(self) -> int:
        """Return the size of the latest saved run in bytes."""
        return self.versions.latest().folder.size()

    def table(self, name: str) -> DataFrame:
        """Read a table saved with the models, such as their predictions or metrics."""
        return self.spark.read.parquet(
            escape_glob((self.versions.latest().folder / name).path)
        )


def _build_model_metadata(
    model: Model, folders: Mapping[Classifier, str]
) -> dict[str, Any]:
    """Build the model's metadata entry, given the folder where each classifier is saved."""
    if isinstance(model, Bag):
        return {
            "members": [
                _build_model_metadata(member, folders) for member in model.members
            ]
        }
    if isinstance(model, Stack):
        bases = [_build_model_metadata(base, folders) for base in model.bases]
        return {"bases": bases, "weights": model.weights, "intercept": model.intercept}
    return {
        "folder": folders[model],
        "candidate": asdict(model.candidate),
        "companies": model.companies,
        "features": [asdict(feature) for feature in model.features],
    }


def _load_models(entries: Sequence[Mapping[str, Any]], root: Folder) -> list[Model]:
    return run_concurrently(
        root.spark, (partial(_load_model, entry, root) for entry in entries)
    )


def _load_model(entry: Mapping[str, Any], root: Folder) -> Model:
    if "members" in entry:
        return Bag(_load_models(entry["members"], root))
    if "bases" in entry:
        return Stack(
            _load_models(entry["bases"], root), entry["weights"], entry["intercept"]
        )
    candidate = Candidate(**entry["candidate"])
    features = tuple(Feature(**feature) for feature in entry["features"])
    fitted = MODEL_CLASSES[candidate.family].load(
        escape_glob((root / entry["folder"]).path)
    )
    return Classifier(candidate, features, fitted, entry["companies"])
