import numpy as np
import pandas as pd
import pytest

from goingconcern.operators import evaluation
from goingconcern.session import create_local_df
from tests.support import f1, roc_area, collect_sorted_tuples

MODEL_KEYS = ["model"]


def make_scores_df(spark, score_label_pairs):
    rows = [("m", probability, bankrupt) for probability, bankrupt in score_label_pairs]
    return create_local_df(
        spark, rows, "model string, probability double, bankrupt int"
    )


@pytest.fixture(scope="module")
def tied():
    rng = np.random.default_rng(2)
    probability = rng.integers(0, 101, 400) / 100
    bankrupt = (rng.random(400) < probability**2).astype(int)
    return pd.DataFrame({"probability": probability, "bankrupt": bankrupt})


def test_imbalanced_classes_can_have_high_accuracy_and_low_f1(spark):
    scores_df = make_scores_df(spark, [(0.9, 1)] + [(0.1, 1)] * 3 + [(0.1, 0)] * 96)
    metrics_df = evaluation.compute_confusion_metrics(scores_df, MODEL_KEYS)
    assert collect_sorted_tuples(metrics_df, "accuracy", "f1", "base_rate") == [
        (0.97, 0.4, 0.04)
    ]


def test_ranking_metrics_match_pairwise_reference(spark, tied, small_slices):
    metrics = evaluation.compute_ranking_metrics(
        make_scores_df(spark, tied.itertuples(False)), MODEL_KEYS
    ).first()
    positive_scores = tied.probability[tied.bankrupt == 1]
    precisions = [
        tied.bankrupt[tied.probability >= threshold].mean()
        for threshold in positive_scores
    ]
    assert metrics.roc_area == pytest.approx(roc_area(tied.bankrupt, tied.probability))
    assert metrics.average_precision == pytest.approx(np.mean(precisions))


def test_best_threshold_matches_exhaustive_search(spark, tied, small_slices):
    best_df = evaluation.find_best_threshold(
        make_scores_df(spark, tied.itertuples(False)), MODEL_KEYS
    )
    candidates = (
        (f1(tied.bankrupt, tied.probability >= threshold), threshold)
        for threshold in tied.probability
    )
    assert collect_sorted_tuples(best_df, "f1", "threshold") == [max(candidates)]


def test_sweep_thresholds_are_inclusive(spark, tied):
    sweep_df = evaluation.sweep_thresholds(
        make_scores_df(spark, tied.itertuples(False)), MODEL_KEYS
    )
    expected_counts = [
        (step, (tied.probability >= step / 100).sum()) for step in range(101)
    ]
    assert (
        collect_sorted_tuples(sweep_df.selectExpr("step", "tp + fp")) == expected_counts
    )


def test_roc_auc_is_null_for_single_class(spark):
    metrics_df = evaluation.compute_ranking_metrics(
        make_scores_df(spark, [(0.2, 0), (0.7, 0)]), MODEL_KEYS
    )
    assert collect_sorted_tuples(metrics_df) == [("m", 2, 0, None, None)]
