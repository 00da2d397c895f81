import pytest

from goingconcern.operators.joins import full_outer_join
from goingconcern.session import create_local_df
from tests.support import assert_same_rows, get_largest_partition_share

_NON_SKEWED_KEYS = [f"id_{i}" for i in range(200)]

# Maps each test case to its (left, right) join keys.
SKEWED_KEYS = {
    "hot_on_the_left": (
        ["hot"] * 900 + _NON_SKEWED_KEYS[:150],
        ["hot"] * 2 + _NON_SKEWED_KEYS[50:],
    ),
    "hot_on_both_sides": (
        ["hot"] * 70 + _NON_SKEWED_KEYS[:150],
        ["hot"] * 60 + _NON_SKEWED_KEYS[50:],
    ),
    "hot_without_a_partner": (
        _NON_SKEWED_KEYS[:150],
        ["hot"] * 900 + _NON_SKEWED_KEYS[50:],
    ),
    "mostly_null": (
        [None] * 600 + _NON_SKEWED_KEYS[:150],
        [None] * 500 + _NON_SKEWED_KEYS[50:],
    ),
}


def join(spark, left_rows, right_rows):
    left_df = create_local_df(spark, left_rows, "left_no int, company_id string")
    right_df = create_local_df(spark, right_rows, "right_no int, id string")
    return full_outer_join(left_df, right_df, "company_id", "id")


def nested_loop_join(left_rows, right_rows):
    matched_keys = {key for _, key in left_rows} & {key for _, key in right_rows} - {
        None
    }
    return [
        *(
            (*left, *right)
            for left in left_rows
            for right in right_rows
            if left[1] == right[1] in matched_keys
        ),
        *((*left, None, None) for left in left_rows if left[1] not in matched_keys),
        *((None, None, *right) for right in right_rows if right[1] not in matched_keys),
    ]


@pytest.mark.parametrize("case", SKEWED_KEYS)
def test_skewed_join_returns_all_rows_in_balanced_partitions(spark, case):
    left_rows, right_rows = (list(enumerate(keys)) for keys in SKEWED_KEYS[case])
    joined_df = join(spark, left_rows, right_rows)
    assert_same_rows(joined_df.collect(), nested_loop_join(left_rows, right_rows))
    assert get_largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize(
    "lefts, rights",
    [
        ([(1, "a")] * 40 + [(2, "")], [(3, "a")] * 30 + [(4, ""), (5, "A")]),
        ([], [(1, "a"), (2, None)]),
        ([(None, None)], [(None, None)]),
    ],
    ids=["exact_copies", "one_side_empty", "nothing_but_nulls"],
)
def test_edge_cases_match_nested_loop_join(spark, lefts, rights):
    assert_same_rows(
        join(spark, lefts, rights).collect(), nested_loop_join(lefts, rights)
    )
