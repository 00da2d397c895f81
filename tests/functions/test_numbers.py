import math
import random
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from goingconcern.functions.numbers import (
    parse_date,
    parse_decimal,
    parse_flag,
    parse_double,
    bin_index,
)
from goingconcern.session import create_local_df
from tests.made_up_tables import INVALID_NUMBERS, EDGE_CASE_NUMBERS


def read(spark, inputs, column):
    return dict(
        create_local_df(spark, zip(inputs), "text string")
        .select("text", column)
        .collect()
    )


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    def parse_in_python(text):
        is_numeric = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.A
        )
        return float(text) if is_numeric and math.isfinite(float(text)) else None

    rng = random.Random(0)
    fuzz_inputs = (
        "".join(rng.choices("0011299..eE+- \tdfx", k=rng.randint(1, 6)))
        for _ in range(3000)
    )
    invalid_literals = (
        "0x1p3",
        "Infinity",
        "-1e999",
        "1\n",
        "\t1",
        "\u22120.3",
        "\u0663",
        "1_0",
    )
    inputs = {
        *fuzz_inputs,
        *invalid_literals,
        *EDGE_CASE_NUMBERS,
        *INVALID_NUMBERS,
        "1.7e308",
        "5e-324",
        "1e-999",
    }
    assert read(spark, inputs, parse_double("text")) == {
        text: parse_in_python(text) for text in inputs
    }


def test_parse_decimal_rounds_exact_value_half_away_from_zero(spark):
    expected = {
        "0.641804491": Decimal("0.641804491"),
        "0.0000000005": Decimal("0.000000001"),
        "-0.0000000005": Decimal("-0.000000001"),
        "0.12345678949999999999999": Decimal("0.123456789"),
        " 1.2e-1 ": Decimal("0.12"),
        "999999999.9999999994": Decimal("999999999.999999999"),
        "999999999.9999999995": None,
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "1e999999999": None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert read(spark, expected, parse_decimal("text", "decimal(18,9)")) == expected


def test_parse_flag_requires_single_digit(spark):
    expected = {
        "1": 1,
        " 0 ": 0,
        "01": None,
        "1.0": None,
        "yes": None,
        "": None,
        None: None,
    }
    assert read(spark, expected, parse_flag("text")) == expected


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid_dates = (
        "2023-02-29",
        "2024-1-05",
        "2024-01-05T00",
        "2024",
        "0000-01-01",
        "5/1/2024",
        None,
    )
    expected = {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert read(spark, expected, parse_date("text")) == expected


def test_bin_index_clamps_out_of_range_values(spark):
    expected = {
        "-1e308": -1,
        "-0": 0,
        "0.29": 28,
        "0.999": 99,
        "1": 100,
        "1e308": 100,
        "": None,
    }
    assert (
        read(spark, expected, bin_index(F.col("text").try_cast("double"), 100))
        == expected
    )
