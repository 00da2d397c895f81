import pytest
from pyspark.sql import functions as F

from goingconcern.llm import hot_keys
from goingconcern.llm.hot_keys import HotKeys, estimate_key_bytes
from goingconcern.session import create_local_df, using_settings
from tests.llm.corpora import count_row_occurrences

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def sides(spark):
    keys = [7] * 3000 + [8] * 100 + [9] * 100 + [None] * 100 + list(range(10, 110))
    skewed_df = create_local_df(spark, enumerate(keys), "id long, key long")
    lookup_df = create_local_df(
        spark, [(key, -key) for key in (7, 8, 10, 500)], "key long, value long"
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_keys", [1, 100])
def test_salted_join_matches_unsalted_join(
    sides, small_salts, monkeypatch, how, most_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most_keys)
    skewed_df, lookup_df = sides
    joined_df = HotKeys.of(
        skewed_df.groupBy("key").agg(estimate_key_bytes()), "key"
    ).join(skewed_df, lookup_df, "id", how)
    assert joined_df.columns == ["key", "id", "value"]
    assert count_row_occurrences(joined_df) == count_row_occurrences(
        skewed_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions_without_aqe(spark, sides, small_salts):
    skewed_df, lookup_df = sides
    with using_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = HotKeys.of(
            skewed_df.groupBy("key").agg(estimate_key_bytes()), "key"
        ).join(skewed_df, lookup_df, "id")
        partition_counts = count_row_occurrences(joined_df, F.spark_partition_id())
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_keys_below_size_threshold_are_not_salted(sides):
    assert (
        HotKeys.of(sides[0].groupBy("key").agg(estimate_key_bytes()), "key").salts
        is None
    )
