from goingconcern.jobs import zones
from goingconcern.plans.loading_sql import LABELLED_TABLE, LAKE_ZONE_INVENTORY
from goingconcern.schema import ANALYST_RATIOS
from goingconcern.sources.inputs import read_labelled_sources, read_source
from tests.stops import stopped_before_commit_of
from tests.support import assert_matches_sql, collect_sorted_tuples


def test_republishing_after_interruption_completes_all_zones(spark, odd_dir, lake):
    sources = read_labelled_sources(spark, odd_dir)
    with stopped_before_commit_of("cleaned/ratios"):
        zones.publish_zones(*sources, lake)
    assert not lake.snapshot("cleaned", "ratios").exists()

    assert_matches_sql(zones.publish_zones(*sources, lake), LABELLED_TABLE, odd_dir)
    assert_matches_sql(zones.zone_inventory(lake), LAKE_ZONE_INVENTORY, odd_dir)


def test_routes_each_row_unchanged_to_either_cleaned_or_quarantine(
    spark, odd_dir, lake
):
    source_df = read_source(spark, odd_dir, "ratios")
    violations_df = zones.validate_and_route_rows(
        source_df, "id", ANALYST_RATIOS, lake, "ratios"
    )
    valid_df = lake.snapshot("cleaned", "ratios_rows").read()
    rejected_df = lake.snapshot("quarantine", "ratios_rows").read()
    assert collect_sorted_tuples(valid_df.union(rejected_df)) == collect_sorted_tuples(
        source_df
    )
    assert set(collect_sorted_tuples(violations_df, "row_id")) == set(
        collect_sorted_tuples(rejected_df, "row_id")
    )
    assert not set(collect_sorted_tuples(violations_df, "row_id")) & set(
        collect_sorted_tuples(valid_df, "row_id")
    )
