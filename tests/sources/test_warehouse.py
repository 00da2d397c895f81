import pytest

from goingconcern.session import create_local_df
from goingconcern.sources.warehouse import JdbcTable, open_target


class RecordingTable(JdbcTable):
    """Fake that records SQL instead of executing it; ``arrived`` is the staging table's row count."""

    def __init__(self, spark, arrived):
        super().__init__(spark, {"url": "jdbc:made-up", "dbtable": "unified"})
        self.arrived = arrived
        self.statements, self.entries = [], []

    def read(self):
        return create_local_df(self.spark, [], "id bigint")

    def _write(self, df, table, mode):
        assert table.startswith("unified_load_")

    def _count(self, table):
        return self.arrived

    def has(self, label):
        return bool(self.entries)

    def _execute(self, statement, *log_statements):
        self.statements.append(statement.rpartition("_")[0])
        self.entries += log_statements


def test_jdbc_append_inserts_staged_rows_in_one_statement(spark):
    table = RecordingTable(spark, arrived=3)
    table.append(spark.range(3))
    assert table.statements == [
        "INSERT INTO unified SELECT * FROM unified_load",
        "DROP TABLE unified_load",
    ]


def test_labelled_append_is_idempotent_and_logged_in_same_transaction(spark):
    table = RecordingTable(spark, arrived=3)
    for _ in range(2):
        table.append(spark.range(3), "nightly-run-1")
    (log_statement,) = table.entries
    assert (
        log_statement.startswith("INSERT INTO unified_loads VALUES")
        and len(table.statements) == 2
    )


def test_append_aborts_when_task_retry_duplicates_staged_rows(spark):
    table = RecordingTable(spark, arrived=4)
    with pytest.raises(RuntimeError, match="Sent 3 rows"):
        table.append(spark.range(3))
    assert table.statements == ["DROP TABLE unified_load"]


@pytest.mark.parametrize("kind, lacking", [("jdbc", "dbtable"), ("orc", "path")])
def test_open_target_reports_missing_options(spark, kind, lacking):
    with pytest.raises(ValueError, match=lacking):
        open_target(spark, kind, {})
