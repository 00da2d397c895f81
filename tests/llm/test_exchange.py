from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goingconcern.llm import exchange
from goingconcern.llm.exchange import Exchange
from goingconcern.session import distribute_package
from tests.llm.corpora import count_row_occurrences

PAYLOAD_SCHEMA = "number array<long>, text array<binary>"


def make_exchange_df(spark, shuffle, groups_by_sender):
    distribute_package(spark)
    batches = [
        shuffle.pack(
            groups,
            number=np.arange(len(groups)),
            text=pa.repeat(b"%d" % sender, len(groups)),
        )
        for sender, groups in enumerate(groups_by_sender)
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches), shuffle.schema)


@pytest.mark.parametrize(
    "groups, strides",
    [
        (1, (1,)),
        (1024, (1,)),
        (1025, (33, 1)),
        (1024**2, (1024, 1)),
        (10**9, (10**6, 1000, 1)),
    ],
)
def test_uses_minimum_hops_within_fan_out_limit(groups, strides):
    assert Exchange.to(groups, PAYLOAD_SCHEMA).strides == strides


@pytest.mark.parametrize("groups", [500, 50_000, 200_000_000])
def test_packed_row_count_is_bounded_by_max_fan_out(groups):
    target_groups = np.random.default_rng(0).integers(groups, size=200_000)
    packed = Exchange.to(groups, "number array<long>").pack(
        target_groups, number=target_groups
    )
    assert len(packed) <= exchange.MAX_FAN_OUT
    assert np.array_equal(np.sort(packed["number"].flatten()), np.sort(target_groups))


@pytest.mark.parametrize("fan_out, hops", [(1024, 1), (8, 2), (4, 3)])
def test_routes_each_record_to_its_group_exactly_once(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    shuffle = Exchange.to(60, PAYLOAD_SCHEMA)
    groups_by_sender = [
        rng.integers(60, size=size) << 33 for size in (0, 1, 300, 300, 700)
    ]
    routed_df = shuffle.relayed(make_exchange_df(spark, shuffle, groups_by_sender))
    assert len(shuffle.strides) == hops
    assert count_row_occurrences(
        routed_df, "group", F.inline(F.arrays_zip("number", "text"))
    ) == Counter(
        (group, number, b"%d" % sender)
        for sender, groups in enumerate(groups_by_sender)
        for number, group in enumerate(groups.tolist())
    )


def test_intermediate_group_size_is_comparable_to_target_group_size():
    rng = np.random.default_rng(0)
    shuffle = Exchange.to(2000, "number array<long>")
    record_counts = Counter()
    for _ in range(shuffle.groups):
        target_groups = rng.integers(shuffle.groups, size=1000)
        packed = shuffle.pack(target_groups, number=target_groups)
        sizes = packed["number"].value_lengths().to_pylist()
        record_counts.update(dict(zip(packed["group"].to_pylist(), sizes)))
    assert max(record_counts.values()) < 2500
