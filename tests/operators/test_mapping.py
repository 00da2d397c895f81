from decimal import Decimal

import pytest

from goingconcern.operators.mapping import (
    ColumnMapping,
    apply_mapping,
    audit_decimal_types,
)
from goingconcern.session import create_local_df
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return create_local_df(
        spark,
        [("a", "0.641804491", "7", "x"), ("b", "NaN", "seven", "y")],
        "ID string, `Net Income.` string, staff string, unlisted string",
    )


def test_mapping_selects_renames_and_casts_in_list_order(rows):
    mapped_df = apply_mapping(
        rows,
        [
            ColumnMapping("staff", "employees", "int"),
            ColumnMapping("net_income", "exact", "decimal(18,9)"),
            ColumnMapping("net_income", "rough", "double"),
            ColumnMapping("id", "company_id"),
        ],
    )
    assert mapped_df.columns == ["employees", "exact", "rough", "company_id"]
    assert collect_sorted_tuples(mapped_df) == [
        (None, None, None, "b"),
        (7, Decimal("0.641804491"), 0.641804491, "a"),
    ]


def test_rejects_missing_source_column(rows):
    with pytest.raises(ValueError, match="'turnover' is absent"):
        apply_mapping(rows, [ColumnMapping("turnover", "turnover")])


def test_rejects_ambiguous_source_column(rows):
    with pytest.raises(ValueError, match=r"ambiguous; it matches \['ID', 'Id'\]"):
        apply_mapping(
            rows.toDF("ID", "a", "b", "Id"), [ColumnMapping("id", "company_id")]
        )


def test_rejects_duplicate_target_columns(rows):
    with pytest.raises(ValueError, match="more than once"):
        apply_mapping(rows, [ColumnMapping("id", "key"), ColumnMapping("staff", "KEY")])


def test_audit_reports_precision_loss_for_default_decimal_type(spark):
    ratios_df = create_local_df(
        spark, zip(["0.64", "0.51", "1", "9e9", "n/a"]), "ratio string"
    )
    audit_df = audit_decimal_types(
        ratios_df, ["ratio"], ["decimal(10,0)", "decimal(18,9)"]
    )
    assert collect_sorted_tuples(
        audit_df, "target_type", "numbers", "overflows", "altered", "distinct_stored"
    ) == [
        ("decimal(10,0)", 4, 0, 2, 2),
        ("decimal(18,9)", 4, 1, 0, 3),
    ]
