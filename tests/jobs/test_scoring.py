import pytest

from goingconcern.jobs.scoring import run_scoring
from goingconcern.schema import LIQUIDITY, RATIOS
from tests.support import collect_sorted_tuples, write_files


def build_profile_csv(ratio_cols, values_by_id):
    lines = [[*ratio_cols, "company", "company_id"]]
    lines += [
        [*[value] * len(ratio_cols), "", company_id]
        for company_id, value in values_by_id
    ]
    return "\ufeff" + "\r\n".join(map(",".join, lines))


def test_scores_all_profiles_regardless_of_column_order(
    spark, model_dir, lake, tmp_path
):
    contents = {
        "sorted.csv": build_profile_csv(
            sorted(RATIOS), [("weak", "0.1"), ("sound", "0.9"), ("", "?")]
        ),
        "nested/as_trained.csv": build_profile_csv(RATIOS, [("weak", " 1e-1")]),
    }
    target = lake.snapshot("warehouse", "scored")
    run_scoring(spark, model_dir, write_files(tmp_path / "profiles", contents), target)

    null_id_row, low_risk_row, high_risk_row, duplicate_row = collect_sorted_tuples(
        target.read()
    )
    assert null_id_row[:2] == (None, None) and 0 <= null_id_row[2] <= 1
    assert low_risk_row[3:] == ("Low Risk", "Invest")
    assert high_risk_row[3:] == ("High Risk", "Avoid")
    assert high_risk_row == duplicate_row


def test_rejects_file_with_missing_feature_column(spark, model_dir, lake, tmp_path):
    content = build_profile_csv(
        [name for name in RATIOS if name != LIQUIDITY], [("a", "0.5")]
    )
    folder = write_files(tmp_path / "profiles", {"a.csv": content})
    with pytest.raises(ValueError, match=f"absent_column {LIQUIDITY}"):
        run_scoring(spark, model_dir, folder, lake.snapshot("warehouse", "scored"))


def test_tuned_threshold_requires_validated_model(spark, model_dir, lake, tmp_path):
    with pytest.raises(ValueError, match="never validated"):
        run_scoring(
            spark, model_dir, str(tmp_path), lake.snapshot("a", "b"), threshold=None
        )
