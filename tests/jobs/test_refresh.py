"""Tests for scheduled refresh runs over synthetic landing files."""

from goingconcern.jobs import refresh
from goingconcern.schema import PROFITABILITY
from tests.stops import stopped_before_commit_of
from tests.support import collect_sorted_tuples, write_files


def test_refresh_handles_interruption_and_early_arriving_filing(lake, tmp_path):
    target = refresh.companies_table(lake)

    def land_and_run(contents):
        refresh.run_refresh(write_files(tmp_path / "in", contents), lake, target)

    land_and_run(
        {
            "financials/1.csv": "company_id,tax_rate\na,0.30\nb,0.1\nd,0.1\n,0.9\n",
            "bankruptcies/1.txt": "company_id|bankrupt\nc|1\n",
        }
    )
    with stopped_before_commit_of("refreshed_companies/v"):
        land_and_run(
            {"financials/2.csv": "company_id,tax_rate\na,3e-1\nb,0.2\nc,N/A\n"}
        )
    land_and_run({"bankruptcies/3.txt": "company_id|bankrupt\nd| 1\n"})

    columns = "company_id", "tax_rate", "bankrupt", "inserted_run", "changed_run"
    assert collect_sorted_tuples(target.read(), *columns) == [
        ("a", 0.3, 0, 1, 1),
        ("b", 0.2, 0, 1, 2),
        ("c", None, 1, 2, 2),
        ("d", 0.1, 1, 1, 3),
    ]
    missing_id_df = lake.log("quarantine", "records_without_id").read()
    assert collect_sorted_tuples(missing_id_df, "file_path", "line_no") == [
        ("financials/1.csv", 5)
    ]


def test_profile_recommendations_are_preserved_per_run(lake, tmp_path):
    def land_and_run(contents):
        refresh.run_cycle(write_files(tmp_path / "in", contents), lake)

    ratios = f"id,{PROFITABILITY}\n" + "".join(f"{n},{n}e-2\n" for n in range(100))
    filings = "company_id,bankrupt\n" + "".join(f"{n},1\n" for n in range(20))
    profiles = f"company_id,{PROFITABILITY}\nweak,0.05\nsound,0.9\n"
    land_and_run({"ratios/1.csv": ratios, "profiles/1.csv": profiles})
    with stopped_before_commit_of("warehouse/verdicts"):
        land_and_run({"bankruptcies/2.csv": filings, "profiles/2.csv": profiles})
    land_and_run({})

    columns = (
        "run_no",
        "company_id",
        "known_companies",
        "bankrupt_companies",
        "recommendation",
    )
    assert collect_sorted_tuples(
        refresh.recommendations_table(lake).read(), *columns
    ) == [
        (1, "sound", 100, 0, None),
        (1, "weak", 100, 0, None),
        (2, "sound", 100, 20, "Invest"),
        (2, "weak", 100, 20, "Avoid"),
    ]
