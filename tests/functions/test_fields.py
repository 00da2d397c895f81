import csv
import random

from pyspark.sql import functions as F

from goingconcern.functions.fields import (
    has_malformed_quotes,
    detect_separator,
    split_fields,
    unquote,
)
from goingconcern.session import create_local_df


def parse_field_cases(spark, cases):
    line = F.col("line")
    separator = F.col("separator")
    fields = F.transform(split_fields(line, separator), lambda field: unquote(field))
    df = create_local_df(spark, cases, "line string, separator string")
    parsed_df = df.select(
        line, separator, F.when(~has_malformed_quotes(line, separator), fields)
    )
    return {
        (line, separator): fields for line, separator, fields in parsed_df.collect()
    }


def test_split_fields_matches_strict_csv_parser(spark):
    def parse_with_csv_reader(line, separator):
        try:
            return next(csv.reader([line], delimiter=separator, strict=True))
        except csv.Error:
            return None

    rng = random.Random(0)
    cases = {
        (
            "".join(rng.choices('"""ab ,,|\t\\é', k=rng.randint(1, 9))),
            rng.choice(",\t|"),
        )
        for _ in range(4000)
    }
    assert parse_field_cases(spark, cases) == {
        case: parse_with_csv_reader(*case) for case in cases
    }


def test_long_quoted_field_is_preserved(spark):
    long_field = 'a "quote", ' * 20_000
    case = ('1,"' + long_field.replace('"', '""') + '",2', ",")
    assert parse_field_cases(spark, [case]) == {case: ["1", long_field, "2"]}


def test_detects_first_separator_in_header(spark):
    expected = {"a|b,c": "|", "a\tb|c": "\t", "a,b\tc": ",", "a": ",", "": ","}
    headers_df = create_local_df(spark, zip(expected), "header string")
    assert (
        dict(headers_df.select("header", detect_separator(F.col("header"))).collect())
        == expected
    )
