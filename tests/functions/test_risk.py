import pytest
from pyspark.sql import functions as F

from goingconcern.functions.risk import (
    from_log_odds,
    is_valid_probability,
    to_log_odds,
    recommendation_columns,
)
from goingconcern.session import create_local_df
from tests.support import collect_sorted_tuples


def create_probability_df(spark, *values):
    return create_local_df(spark, zip(values), "p double")


def test_recommendation_uses_inclusive_threshold_and_propagates_nulls(spark):
    assert collect_sorted_tuples(
        create_probability_df(spark, None, 0.4999, 0.5).select(
            "p", *recommendation_columns(F.col("p"))
        )
    ) == [
        (None, None, None),
        (0.4999, "Low Risk", "Invest"),
        (0.5, "High Risk", "Avoid"),
    ]


def test_null_nan_and_out_of_range_probabilities_are_invalid(spark):
    probabilities_df = create_probability_df(
        spark, None, float("nan"), -0.1, 0.0, 1.0, 1.1
    )
    assert collect_sorted_tuples(
        probabilities_df.filter(is_valid_probability(F.col("p")))
    ) == [(0.0,), (1.0,)]


def test_log_odds_round_trip_including_zero_and_one(spark):
    round_trip_df = create_probability_df(spark, 0.0, 0.3, 1.0).select(
        from_log_odds(to_log_odds(F.col("p")))
    )
    assert [p for (p,) in collect_sorted_tuples(round_trip_df)] == pytest.approx(
        [0, 0.3, 1], abs=1e-8
    )
