import math
from collections import Counter

from goingconcern.learning.split import with_split, with_training_folds
from tests.support import collect_sorted_tuples


def assign_splits_and_folds(spark, num_companies, num_partitions, seed=0):
    ids_df = spark.range(0, num_companies, 1, num_partitions).selectExpr(
        "'id_' || id AS company_id"
    )
    return collect_sorted_tuples(
        with_training_folds(with_split(ids_df, seed=seed), seed=seed)
    )


def test_assignment_depends_only_on_company_id_and_seed(spark):
    assert set(assign_splits_and_folds(spark, 500, 1)) < set(
        assign_splits_and_folds(spark, 2_000, 7)
    )
    assert assign_splits_and_folds(spark, 500, 1) != assign_splits_and_folds(
        spark, 500, 1, seed=1
    )


def test_validation_split_and_folds_have_expected_proportions(spark):
    num_companies = 20_000
    sizes = Counter(
        (split, fold)
        for _, split, fold in assign_splits_and_folds(spark, num_companies, 4)
    )
    expected_fractions = {("validation", None): 0.2} | {
        ("train", fold): 0.16 for fold in range(5)
    }
    assert sizes.keys() == expected_fractions.keys()
    for assignment, fraction in expected_fractions.items():
        std_dev = math.sqrt(num_companies * fraction * (1 - fraction))
        assert abs(sizes[assignment] - num_companies * fraction) < 4 * std_dev
