"""Tests comparing boosted trees trained on packed blocks with MLlib's, using synthetic companies."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from goingconcern.learning import binning, boosting, models
from goingconcern.learning.families import Candidate
from goingconcern.learning.features import TrainingSet
from goingconcern.learning.models import Bag, Classifier, score_all
from goingconcern.learning.search import train
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import with_split
from goingconcern.learning.store import ModelStore
from goingconcern.session import run_concurrently

FEATURE_NAMES = ["constant", "smooth", "coarse", "gappy"]


def make_companies(
    spark, count, label_expr="smooth - coarse / 20 + coalesce(gappy, 0) + luck > 1.7"
):
    noise_exprs = [
        f"xxhash64(id, '{name}') / pow(2, 64) + 0.5 AS {name}"
        for name in [*FEATURE_NAMES, "luck"]
    ]
    feature_exprs = ["1D AS constant", "smooth", "rint(coarse * 9) AS coarse", "luck"]
    return (
        spark.range(count)
        .selectExpr("id", *noise_exprs)
        .selectExpr(
            "string(id) AS company_id",
            *feature_exprs,
            "if(id % 3 > 0, gappy, NULL) AS gappy",
        )
        .selectExpr("*", f"int({label_expr}) AS bankrupt")
    )


def assert_fit_matches_mllib(companies, candidate, folder):
    training_set = TrainingSet.of(companies, FEATURE_NAMES)
    mllib_model = candidate.estimator(len(FEATURE_NAMES)).fit(training_set.vectors)
    store = ModelStore(companies.sparkSession, str(folder))
    with patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("fitted row by row")
    ):
        store.save_model(Classifier.fit(training_set, candidate))
    packed_model = store.load_model()

    classifiers = {
        "packed": packed_model,
        "mllib": Classifier(candidate, training_set.features, mllib_model, 0),
    }
    assert (
        score_all(companies, classifiers).filter("abs(packed - mllib) > 1e-9").isEmpty()
    )
    importances = (
        model.featureImportances.toArray()
        for model in (packed_model.fitted, mllib_model)
    )
    assert np.allclose(*importances, rtol=0, atol=1e-9)


def test_large_dataset_uses_packed_blocks_and_matches_mllib(spark, tmp_path):
    assert_fit_matches_mllib(
        make_companies(spark, 110_000), Candidate(trees=3, seed=7), tmp_path
    )


def test_partitioning_aggregation_and_caching_do_not_affect_trees(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "PACKED_FROM", 0)
    monkeypatch.setattr(binning, "_COMPANIES_PER_TASK", 2_500)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "_NODES_PER_JOB", 1)
    monkeypatch.setattr(boosting, "_SUMS_TO_DRIVER", 0)
    assert_fit_matches_mllib(
        make_companies(spark, 15_000), Candidate(trees=3), tmp_path
    )


@pytest.mark.parametrize("count", [15, 150], ids=["no_split", "pure_leaves"])
def test_trees_stop_growing_when_no_valid_split_exists(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(models, "PACKED_FROM", 0)
    assert_fit_matches_mllib(
        make_companies(spark, count, "smooth > 0.5"), Candidate(trees=2), tmp_path
    )


def test_bagged_models_sharing_folds_pack_each_fold_once(spark, monkeypatch):
    monkeypatch.setattr(models, "PACKED_FROM", 0)
    training_set = TrainingSet.of(make_companies(spark, 1_000), FEATURE_NAMES)
    candidates = [Candidate(trees=1, max_depth=depth) for depth in (1, 2)]
    with patch.object(boosting, "binned", wraps=binning.binned) as binned_spy:
        run_concurrently(
            spark,
            (
                partial(Bag.fit, training_set, candidate, folds=2)
                for candidate in candidates
            ),
        )
    assert binned_spy.call_count == 2


def test_bagged_and_stacked_models_share_one_validation_scoring_pass(spark):
    companies = with_split(make_companies(spark, 1_000))
    training_set = TrainingSet.of(companies.filter("split = 'train'"), FEATURE_NAMES)
    with patch.object(
        Bag, "predict", autospec=True, side_effect=Bag.predict
    ) as predict_spy:
        train(
            companies,
            TrainingSettings(trees=[1], folds=2, auto_stack=True),
            training_set,
        )
    # One call is for validation; the other two only build the returned bagged and stacked score columns.
    assert predict_spy.call_count == 3
