"""Model tests on synthetic companies with a known bankruptcy signal that every model should learn."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from goingconcern.learning.families import MODEL_TYPES, Candidate
from goingconcern.learning.features import TrainingSet
from goingconcern.learning.importance import split_gain_importance
from goingconcern.learning.models import Bag, Classifier, score_all
from goingconcern.learning.search import STACK, train
from goingconcern.learning.settings import TrainingSettings
from goingconcern.learning.split import assign_fold, get_training_split, with_split
from goingconcern.learning.store import ModelStore
from goingconcern.plans.shared import load_labelled_companies
from goingconcern.schema import DEBT, LIQUIDITY, PROFITABILITY, RATIOS, columns_ddl
from goingconcern.session import checkpoint, create_local_df
from tests.support import f1, roc_area, collect_sorted_tuples

SMALL_CANDIDATE = Candidate(trees=3)


@pytest.fixture(scope="module")
def companies(spark, planted_dir):
    return checkpoint(with_split(load_labelled_companies(spark, planted_dir)))


@pytest.fixture(scope="module")
def data(companies):
    return TrainingSet.of(get_training_split(companies))


@pytest.mark.parametrize("family", MODEL_TYPES)
def test_each_family_learns_signal_and_round_trips_through_store(
    spark, companies, data, tmp_path, family
):
    fitted = Classifier.fit(data, Candidate(family, trees=3))
    ModelStore(spark, str(tmp_path)).save_model(fitted)
    models = {"fitted": fitted, "loaded": ModelStore(spark, str(tmp_path)).load_model()}

    edge_case_rows = [[value] * len(RATIOS) for value in (None, -1.7e308, 1.7e308)]
    edge_case_df = create_local_df(
        spark, edge_case_rows, columns_ddl(reversed(RATIOS), "double")
    )
    scored = score_all(
        companies.unionByName(edge_case_df, allowMissingColumns=True), models
    ).toPandas()
    held_out = scored[scored.split == "validation"]
    assert roc_area(held_out.bankrupt, held_out.fitted) > 0.9
    assert scored.fitted.between(0, 1).all()
    assert np.allclose(scored.fitted, scored.loaded, rtol=0, atol=1e-12)


def test_save_overwrites_existing_model(spark, data, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models [new]"))
    store.save_model(Classifier.fit(data, SMALL_CANDIDATE))
    store.save_model(Classifier.fit(data, Candidate("logistic")))
    assert store.load_model().candidate.family == "logistic"
    with pytest.raises(ValueError, match="No saved models"):
        store.load("another")


def test_feature_importance_ranks_informative_ratios_highest(spark, data):
    importance = split_gain_importance(
        spark, Classifier.fit(data, SMALL_CANDIDATE)
    ).toPandas()
    assert set(importance.feature[importance.importance_rank <= 2]) == {
        LIQUIDITY,
        PROFITABILITY,
    }


def make_random_companies(spark, count, columns):
    noise_exprs = [
        f"(xxhash64(id, '{name}') / pow(2, 64) + 0.5) AS {name}" for name in columns
    ]
    return spark.range(count).selectExpr("string(id) AS company_id", *noise_exprs)


@pytest.mark.parametrize("usual", ["0.5", DEBT])
def test_detects_rare_positives_and_ranks_their_predictor_first(spark, usual):
    companies = make_random_companies(spark, 5000, RATIOS)
    companies = companies.withColumn(
        "bankrupt", F.expr("int(bigint(company_id) % 125 = 0)")
    )
    companies = companies.withColumn(DEBT, F.expr(f"double({usual} + bankrupt)"))
    model = Classifier.fit(TrainingSet.of(companies))
    flagged_df = model.score(companies).where("probability >= 0.5")
    assert (
        collect_sorted_tuples(flagged_df.groupBy("bankrupt").count())[-1] == (1, 40)
        and flagged_df.count() <= 55
    )
    assert split_gain_importance(spark, model).first().feature == DEBT


@pytest.mark.parametrize("count", [25_000, 90_000])
def test_input_partitioning_does_not_affect_probabilities(spark, count):
    feature_names = [DEBT, LIQUIDITY, PROFITABILITY]
    label_expr = F.expr(f"int({DEBT} - {LIQUIDITY} + luck > 1.2)")
    companies = make_random_companies(
        spark, count, [*feature_names, "luck"]
    ).withColumn("bankrupt", label_expr)
    partitioned_dfs = {
        "two": companies.repartition(2),
        "eight": companies.repartitionByRange(8, DEBT),
    }
    training_sets = {
        name: TrainingSet.of(df, feature_names) for name, df in partitioned_dfs.items()
    }
    models = {
        name: Classifier.fit(training_set, SMALL_CANDIDATE)
        for name, training_set in training_sets.items()
    }
    assert score_all(companies, models).where("abs(two - eight) > 1e-9").isEmpty()


def test_training_requires_both_classes(companies):
    with pytest.raises(ValueError, match="needs both classes"):
        TrainingSet.of(companies.where("bankrupt = 0"))


def test_each_fold_model_requires_both_classes(companies):
    positives_in_one_fold = TrainingSet.of(
        companies.where((F.col("bankrupt") == 0) | (assign_fold(3) == 1))
    )
    with pytest.raises(ValueError, match="needs both classes"):
        Bag.fit(positives_in_one_fold, SMALL_CANDIDATE, folds=3)


def test_scoring_rejects_input_with_missing_feature_column(companies, data):
    with pytest.raises(ValueError, match=DEBT):
        Classifier.fit(data, Candidate("logistic")).score(companies.drop(DEBT))


def test_out_of_fold_probabilities_have_no_label_leakage(companies):
    in_fold = assign_fold(3) == 0
    flipped_df = companies.withColumn(
        "bankrupt", F.abs(F.col("bankrupt") - in_fold.cast("int"))
    )
    baseline_scores, flipped_scores = (
        Bag.fit(TrainingSet.of(df), SMALL_CANDIDATE, 3)
        .score_by_fold(companies.where(in_fold))
        .toPandas()
        for df in (companies, flipped_df)
    )
    assert np.allclose(
        baseline_scores.out_of_fold_probability, flipped_scores.out_of_fold_probability
    )
    assert not np.allclose(
        baseline_scores.bagged_probability, flipped_scores.bagged_probability
    )


def test_validation_data_does_not_leak_into_imputation_model_or_threshold(companies):
    is_validation = (F.col("split") == "validation").cast("int")
    corrupted_df = companies.withColumns(
        {
            "bankrupt": F.abs(F.col("bankrupt") - is_validation),
            DEBT: F.col(DEBT) + 1e6 * is_validation,
        }
    )
    (baseline_run, scores), (corrupted_run, corrupted_scores) = (
        train(df, TrainingSettings(trees=[3])) for df in (companies, corrupted_df)
    )
    assert baseline_run.model().features == corrupted_run.model().features
    assert baseline_run.best.threshold == corrupted_run.best.threshold
    assert collect_sorted_tuples(get_training_split(scores)) == collect_sorted_tuples(
        get_training_split(corrupted_scores)
    )
    assert corrupted_run.best.f1 < 0.2 < 0.8 < baseline_run.best.f1


def test_stacked_and_refitted_run_is_ranked_saved_and_loaded(
    spark, companies, data, tmp_path
):
    settings = TrainingSettings(
        excluded_model_types=["random_forest", "neural_net"],
        trees=[2],
        folds=2,
        auto_stack=True,
        refit_full=True,
        set_best_to_refit_full=True,
    )
    training_run, scores = train(companies, settings, data)

    held_out = scores.where("split = 'validation'").toPandas()
    f1_scores = [
        f1(held_out.bankrupt, held_out[e.model] >= e.threshold)
        for e in training_run.ranking
    ]
    assert (
        [entry.f1 for entry in training_run.ranking]
        == f1_scores
        == sorted(f1_scores, reverse=True)
    )
    assert {entry.family for entry in training_run.ranking} == {
        "boosted_trees",
        "logistic",
        STACK,
    }

    store = ModelStore(spark, str(tmp_path))
    store.save(training_run)
    loaded_run = store.load(STACK, training_run.default)
    assert loaded_run.ranking == training_run.ranking
    assert loaded_run.default == f"{training_run.best.model}_full"
    stacked_df = loaded_run.model(STACK).score(companies, STACK)
    assert collect_sorted_tuples(
        stacked_df, "company_id", STACK
    ) == collect_sorted_tuples(scores, "company_id", STACK)
    refit_scores = loaded_run.model(STACK).refit(data).score(companies).toPandas()
    assert roc_area(refit_scores.bankrupt, refit_scores.probability) > 0.9
