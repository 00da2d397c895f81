from pyspark.sql import functions as F

from goingconcern.functions.names import snake_case, snake_case_column, standard_name
from goingconcern.session import create_local_df

# Fictional company names.
STANDARD_NAMES = {
    "Oak&Ash Co., Ltd.": "oak and ash",
    "  OAK  and\tAsh\u00a0": "oak and ash",
    'The "Éclair" GmbH': "the éclair",
    "Co Op Mills": "co op mills",
    "Mills Inc East": "mills inc east",
    "Tobacco": "tobacco",
    "Inc. Corp.": "inc",
    "O'Neil-Ray": "o'neil-ray",
    ' ., " ': None,
    None: None,
}


def apply_to_names(spark, names, transform):
    df = create_local_df(spark, zip(names), "name string")
    return dict(df.select("name", transform(F.col("name"))).collect())


def test_standard_name_normalises_company_name_variants(spark):
    assert apply_to_names(spark, STANDARD_NAMES, standard_name) == STANDARD_NAMES


def test_standard_name_is_idempotent(spark):
    normalised_names = set(STANDARD_NAMES.values())
    assert apply_to_names(spark, normalised_names, standard_name) == {
        name: name for name in normalised_names
    }


def test_snake_case_python_and_column_versions_match(spark):
    expected = {
        "ID": "id",
        " Net-Income  (%)": "net_income",
        "_a__b_": "a_b",
        "é": "",
        "": "",
    }
    assert {name: snake_case(name) for name in expected} == expected
    assert apply_to_names(spark, expected, snake_case_column) == expected
