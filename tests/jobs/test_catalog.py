from goingconcern.jobs.catalog import SqlCatalog
from goingconcern.session import create_local_df
from tests.support import collect_sorted_tuples

RECOMMENDATIONS_SCHEMA = (
    "company_id string, probability double, risk string, recommendation string"
)


def test_published_tables_and_later_loads_are_visible_across_sessions(spark, tmp_path):
    writer_catalog, reader_catalog = (
        SqlCatalog(session, str(tmp_path)) for session in (spark, spark.newSession())
    )
    low_risk_row = ("a", 0.1, "Low Risk", "Invest")
    high_risk_row = ("a", 0.9, "High Risk", "Avoid")
    writer_catalog.publish_scores(
        create_local_df(spark, [low_risk_row], RECOMMENDATIONS_SCHEMA)
    )
    assert collect_sorted_tuples(reader_catalog.sql("SELECT * FROM scored")) == [
        low_risk_row
    ]
    writer_catalog.publish_scores(
        create_local_df(
            spark,
            [low_risk_row, high_risk_row, (None, *low_risk_row[1:])],
            RECOMMENDATIONS_SCHEMA,
        )
    )
    assert collect_sorted_tuples(reader_catalog.sql("SELECT * FROM scored")) == [
        high_risk_row
    ]
