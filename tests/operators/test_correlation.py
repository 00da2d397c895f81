import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from goingconcern.operators.correlation import correlate_features


def test_correlations_drop_nulls_pairwise_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=25_000)
    features_pdf = pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 - base + rng.normal(size=len(base)),
            "twin_with_gaps": np.where(rng.random(len(base)) < 0.3, np.nan, 2 * base),
            "unchanging": 0.1,
            "void": np.nan,
        }
    )
    companies = spark.createDataFrame(pa.Table.from_pandas(features_pdf)).repartition(2)
    pairs = correlate_features(companies, list(features_pdf)).collect()

    assert len(pairs) == 10
    for feature_a, feature_b, companies, correlation, is_redundant in pairs:
        non_null_pdf = features_pdf[[feature_a, feature_b]].dropna()
        assert companies == len(non_null_pdf)
        assert is_redundant == ((feature_a, feature_b) == ("base", "twin_with_gaps"))
        if feature_b in ("unchanging", "void"):
            assert correlation is None
        else:
            assert correlation == pytest.approx(
                np.corrcoef(non_null_pdf.T)[0, 1], abs=1e-8
            )
