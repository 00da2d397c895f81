"""Test the modelling queries on the supplied tables, evaluating them on held-out companies."""

import time

import numpy as np
import pytest

from goingconcern.learning.store import ModelStore
from goingconcern.plans import modelling
from goingconcern.plans.loading_sql import LABELLED_TABLE
from goingconcern.schema import LIQUIDITY, PROFITABILITY, RATIOS
from tests.made_up_tables import make_labelled_tables, write_tables
from tests.support import f1, roc_area, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def labels(medium_dir):
    return (
        run_sql(LABELLED_TABLE, medium_dir).set_index("company_id").bankrupt.to_dict()
    )


def assert_one_row_per_company(pdf, labels):
    assert len(pdf) == len(labels)
    assert dict(zip(pdf.company_id, pdf.bankrupt)) == labels


def compute_holdout_auc(scores, score_col):
    holdout = scores[scores.split == "validation"]
    return roc_area(holdout.bankrupt, holdout[score_col])


def test_training_job_reports_f1_matching_its_predictions(
    spark, medium_dir, lake, labels
):
    scores = modelling.train_bankruptcy_model(spark, medium_dir, lake.root).toPandas()
    assert_one_row_per_company(scores, labels)
    assert compute_holdout_auc(scores, "probability") >= 0.8

    store = ModelStore(spark, lake.path("models", "bankruptcy"))
    metrics = store.table("leaderboard").first()
    holdout = scores[scores.split == "validation"]
    assert (scores.prediction == (scores.probability >= metrics.threshold)).all()
    assert metrics.f1 == f1(holdout.bankrupt, holdout.prediction) >= 0.35
    assert metrics.accuracy == pytest.approx(
        (holdout.bankrupt == holdout.prediction).mean()
    )


def test_candidate_families_use_same_split(spark, medium_dir, labels):
    with pytest.warns(UserWarning, match="KNN"):
        scores = modelling.train_candidates(spark, medium_dir).toPandas()
    assert set(scores.family) == {"boosted_trees", "random_forest", "logistic"}
    assert (scores.groupby("company_id").split.nunique() == 1).all()
    for _, family_scores in scores.groupby("family"):
        assert_one_row_per_company(family_scores, labels)
        assert compute_holdout_auc(family_scores, "probability") >= 0.8


def test_every_leaderboard_family_beats_random_baseline(spark, planted_dir):
    leaderboard = (
        modelling.family_leaderboard(spark, planted_dir).toPandas().sort_values("place")
    )
    assert leaderboard.family.nunique() == 4
    assert leaderboard.f1.is_monotonic_decreasing
    assert (leaderboard.f1 > 2 * leaderboard.base_rate).all()


def test_selected_depth_has_best_cross_validated_f1(spark, medium_dir, lake, labels):
    cv_results = modelling.select_model_by_f1(spark, medium_dir, lake.root).toPandas()
    predictions = lake.snapshot("models", "out_of_fold").read().toPandas()
    for candidate in cv_results.itertuples():
        candidate_predictions = predictions[
            predictions.max_depth == candidate.max_depth
        ]
        assert_one_row_per_company(candidate_predictions, labels)
        assert candidate.f1 == f1(
            candidate_predictions.bankrupt, candidate_predictions.prediction
        )
    (selected,) = cv_results[cv_results.chosen].itertuples()
    assert selected.f1 == cv_results.f1.max() >= 0.4
    assert (
        lake.snapshot("models", "chosen_settings").read().first().max_depth
        == selected.max_depth
    )


def test_bagged_scores_average_fold_probabilities(spark, medium_dir, lake, labels):
    scores = modelling.bagged_fold_scores(spark, medium_dir, lake.root).toPandas()
    assert_one_row_per_company(scores, labels)
    fold_probabilities = np.stack(scores.fold_probabilities)
    assert (
        scores.out_of_fold_probability == fold_probabilities[scores.index, scores.fold]
    ).all()
    assert np.allclose(scores.bagged_probability, fold_probabilities.mean(axis=1))
    assert roc_area(scores.bankrupt, scores.out_of_fold_probability) >= 0.85
    assert (
        len(ModelStore(spark, lake.path("models", "bagged")).load_model().members) == 5
    )


def test_stacked_ensemble_auc_is_comparable_to_best_base_model(
    spark, medium_dir, labels
):
    scores = modelling.stacked_ensemble(spark, medium_dir).toPandas()
    assert_one_row_per_company(scores, labels)
    tree_auc, logistic_auc, stacked_auc = (
        compute_holdout_auc(scores, f"{model}_probability")
        for model in ("tree", "logistic", "stacked")
    )
    assert stacked_auc >= max(0.8, tree_auc - 0.05, logistic_auc - 0.05)


def test_refit_model_trains_on_all_companies_and_is_default(spark, medium_dir, labels):
    scores = modelling.refit_full_model(spark, medium_dir).toPandas()
    assert_one_row_per_company(scores, labels)
    assert set(scores.refit_companies) == {len(labels)}
    assert scores.default_probability.equals(scores.refit_probability)
    assert not scores.first_probability.equals(scores.refit_probability)
    assert compute_holdout_auc(scores, "first_probability") >= 0.8


def test_liquidity_and_profitability_are_top_five_features(spark, medium_dir):
    importances = modelling.feature_importance(spark, medium_dir).toPandas()
    assert sorted(importances.feature) == sorted(RATIOS)
    assert importances.importance.sum() == pytest.approx(1)
    assert {LIQUIDITY, PROFITABILITY} <= set(
        importances.feature[importances.importance_rank <= 5]
    )


def test_end_to_end_pipeline_has_plausible_high_risk_rate(spark, medium_dir):
    results = modelling.sources_to_recommendations(spark, medium_dir).toPandas()
    assert results.company_id.is_unique and results.company_id.notna().all()
    assert results.validation_f1.min() >= 0.35
    assert (
        (results.risk == "High Risk") == (results.probability >= results.threshold)
    ).all()
    assert 0.02 <= (results.recommendation == "Avoid").mean() <= 0.3


def test_reloaded_model_reproduces_scores_on_edge_case_profiles(spark, odd_dir):
    scores = modelling.model_roundtrip(spark, odd_dir).toPandas()
    expected_ids = run_sql("SELECT DISTINCT row_id FROM company_profiles", odd_dir)
    assert sorted(scores.row_id) == sorted(expected_ids.row_id)
    assert scores.fitted_probability.between(0, 1).all()
    assert scores.fitted_probability.equals(scores.loaded_probability)


def test_higher_presets_fit_more_trees_and_deployment_reduces_size(spark, planted_dir):
    presets = modelling.preset_training(spark, planted_dir).toPandas()
    assert tuple(presets.preset) == modelling.QUALITY_PRESETS
    assert (
        presets.trees_fitted.is_monotonic_increasing and presets.trees_fitted.is_unique
    )
    assert (presets.validation_f1 > 0.8).all()
    assert (
        (presets.deployed_bytes < presets.saved_bytes) | (presets.models == 1)
    ).all()


def test_search_saves_best_model_on_timeout(spark, planted_dir, lake):
    leaderboard = modelling.time_limited_training(
        spark, planted_dir, lake.root, time_limit=0
    ).toPandas()
    best = leaderboard[leaderboard.place == 1].squeeze()
    assert len(leaderboard) == 1
    assert best.f1 == leaderboard.f1.max() > 0.8
    assert ModelStore(spark, lake.path("models", "search")).names() == [best.model]


def test_search_runs_until_time_limit(spark, planted_dir):
    start_time = time.monotonic()
    leaderboard = modelling.time_limited_training(
        spark, planted_dir, time_limit=20
    ).toPandas()
    assert 20 <= time.monotonic() - start_time < 40
    assert len(leaderboard) > 1 and leaderboard.model.is_unique


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_logistic_baseline_matches_newtons_method(spark, request, lake, tables):
    data_dir = request.getfixturevalue(tables)
    companies = run_sql(LABELLED_TABLE, data_dir).set_index("company_id")
    ratios = companies[list(RATIOS)].loc[:, lambda pdf: pdf.nunique() > 1]
    x = (
        ((ratios - ratios.mean()) / ratios.std())
        .fillna(0)
        .assign(intercept=1)
        .to_numpy()
    )
    penalty = np.diag([0.01] * ratios.shape[1] + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - companies.bankrupt) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)

    scores = modelling.logistic_baseline(spark, data_dir, lake.root).toPandas()
    actual = scores.set_index("company_id").probability[companies.index]
    assert np.allclose(actual, np.maximum(p, 0.0001), rtol=1e-4, atol=0)
    assert lake.snapshot("models", "logistic_baseline").read().count() == 1 + len(
        RATIOS
    )


def test_logistic_baseline_probability_is_null_for_single_class(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_labelled_tables() | {"bankruptcies": []})
    assert set(
        collect_sorted_tuples(
            modelling.logistic_baseline(spark, data_dir), "probability"
        )
    ) == {(None,)}


def test_each_split_is_written_to_its_own_partition(spark, medium_dir, lake, labels):
    splits = modelling.train_validation_split(spark, medium_dir, lake.root).toPandas()
    assert_one_row_per_company(splits, labels)
    snapshot_dir = lake.snapshot("training", "splits").versions.latest().folder
    for split, split_rows in splits.groupby("split"):
        assert spark.read.parquet(
            (snapshot_dir / f"split={split}").path
        ).count() == len(split_rows)


def test_backtest_ranks_future_bankruptcies_high(spark, medium_dir):
    results = modelling.backtest_recommendations(spark, medium_dir).toPandas()
    assert set(results.cutoff) == set(modelling.DECISION_DATES)
    assert (
        (results.recommendation == "Avoid")
        == (results.probability >= results.threshold)
    ).all()
    latest = results[results.cutoff == results.cutoff.max()]
    assert (
        latest.company_id.is_unique
        and roc_area(latest.later_bankrupt, latest.probability) >= 0.75
    )
