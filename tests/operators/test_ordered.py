import random

import pytest
from pyspark.sql import functions as F

from goingconcern.operators import ordered
from goingconcern.session import create_local_df
from tests.support import assert_same_rows, get_largest_partition_share


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            rng.choice(("hot", "hot", f"key_{rng.randrange(40)}")),
            position,
            rng.choice((None, position % 17)),
        )
        for position in rng.sample(range(5_000), 900)
    ]


def make_ordered_groups(spark, rows):
    df = create_local_df(spark, rows, "key string, at int, value int")
    return ordered.OrderedGroups.of(df, ["key"], ["at"])


@pytest.mark.parametrize(
    "unsliced_rows, slices_per_task", [(0, 60), (0, 1), (10_000, 1)]
)
def test_measures_match_reference_regardless_of_slice_boundaries(
    spark, rows, monkeypatch, unsliced_rows, slices_per_task
):
    def compute_expected_row(key, position, value):
        group = sorted((p, v) for k, p, v in rows if k == key and v is not None)
        preceding = [v for p, v in group if p < position]
        min_max = min(preceding, default=None), max(preceding, default=None)
        previous = preceding[-1] if preceding else None
        return (
            key,
            position,
            value,
            sum(preceding),
            *min_max,
            previous,
            sum(v for _, v in group),
        )

    monkeypatch.setattr(ordered, "MAX_UNSLICED_ROWS", unsliced_rows)
    monkeypatch.setattr(ordered, "SLICES_PER_TASK", slices_per_task)
    value_col = F.col("value")
    measures = {
        "total": ordered.preceding_sum(value_col),
        "least": ordered.preceding_min(value_col),
        "greatest": ordered.preceding_max(value_col),
        "previous": ordered.previous_value(value_col),
        "overall": ordered.group_sum(F.zeroifnull(value_col)),
    }
    result_df = (
        make_ordered_groups(spark, rows)
        .measure(**measures)
        .select("key", "at", "value", *measures)
    )
    assert_same_rows(result_df.collect(), [compute_expected_row(*row) for row in rows])


def test_skewed_group_is_spread_across_partitions(spark, rows, small_slices):
    result_df = make_ordered_groups(spark, rows).measure(
        total=ordered.preceding_sum(F.col("value"))
    )
    assert get_largest_partition_share(result_df) < 0.3
