import time

import numpy as np
import pyarrow as pa
import pytest

from goingconcern.operators import quantiles
from goingconcern.operators.quantiles import (
    compute_decile_edges,
    exact_quantiles,
    exact_medians,
    with_decile,
)
from goingconcern.session import checkpoint, create_local_df

_RNG = np.random.default_rng(5)
GROUPS = {
    "uniform": _RNG.random(30_001),
    "narrow_with_outliers": np.append(
        0.73 + 1e-9 * _RNG.normal(size=9_000), [-1e300, 9e9]
    ),
    "a_third_zeros": np.append(np.zeros(4_000), _RNG.random(8_000)),
    "two_values": np.repeat([0.2, 0.8], 3_000),
    "constant": np.full(5_000, 0.1),
    "just_large_enough_to_sketch": _RNG.normal(size=2_000),
    "few": np.array([3.0, 1.0, 2.0, 10.0]),
    "single": np.array([-4.0]),
}


@pytest.fixture(scope="module")
def values(spark):
    names = np.repeat(list(GROUPS), [len(group) for group in GROUPS.values()])
    table = pa.table({"name": names, "value": np.concatenate(list(GROUPS.values()))})
    nulls_df = create_local_df(
        spark, [("few", None), ("all_null", None)], "name string, value double"
    )
    return checkpoint(spark.createDataFrame(table).union(nulls_df).repartition(5))


def test_exact_quantiles_match_numpy(values, small_slices):
    probabilities = [0.0, 0.25, 0.5, 0.501, 0.75, 1.0]
    actual = dict(exact_quantiles(values, ["name"], probabilities).collect())
    assert actual.keys() == GROUPS.keys()
    for name, group in GROUPS.items():
        assert actual[name] == pytest.approx(
            np.quantile(group, probabilities), rel=1e-14, abs=0
        ), name


def test_decile_is_based_on_count_of_smaller_values(values, small_slices):
    deciles_pdf = (
        with_decile(values.dropna(), compute_decile_edges(values, ["name"]))
        .toArrow()
        .to_pandas()
    )
    for name, group in deciles_pdf.groupby("name"):
        smaller_counts = np.searchsorted(np.sort(GROUPS[name]), group.value)
        assert (
            group.decile == 1 + 10 * smaller_counts // len(GROUPS[name])
        ).all(), name


def test_quantiles_stay_exact_and_fast_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SPLITS_PER_MERGER", 50)
    sorted_df = spark.range(0, 3_000_001, 1, 500).selectExpr(
        "'all' AS name", "double(id) AS value"
    )
    start_time = time.monotonic()
    assert exact_quantiles(sorted_df, ["name"], [0.25, 0.5]).first().quantiles == [
        7.5e5,
        1.5e6,
    ]
    assert time.monotonic() - start_time < 90


def test_median_of_all_null_column_is_none(spark):
    df = create_local_df(
        spark, [(1.0, None), (None, None), (4.0, None)], "a double, b double"
    )
    assert exact_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}
