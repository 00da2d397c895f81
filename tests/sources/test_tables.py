import pytest

from goingconcern.session import create_local_df
from goingconcern.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.stops import (
    inject_failure,
    raises_injected_failure,
    stopped_before_commit_of,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "id string, note string")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "it's a [table] 100%")


def test_reading_table_without_commits_raises(spark, path):
    table = SnapshotTable(spark, path)
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="Nothing has been committed"):
        table.read()


def test_replace_updates_catalog_without_affecting_existing_readers(spark, path, rows):
    table = SnapshotTable(spark, path, "replaced")
    previous_df = table.replace(rows(("a", "old")))
    table.replace(rows(("b", "new")))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.table("replaced"))
        == [("b", "new")]
    )
    assert collect_sorted_tuples(previous_df) == [("a", "old")]


def test_replace_with_existing_label_returns_original_snapshot(spark, path, rows):
    table = SnapshotTable(spark, path)
    table.replace(rows(("a", "monday")), "monday")
    table.replace(rows(("b", "tuesday")), "tuesday")
    assert collect_sorted_tuples(table.replace(rows(), "monday")) == [("a", "monday")]


def test_uncommitted_replace_is_not_visible(spark, path, rows):
    table = SnapshotTable(spark, path)
    table.replace(rows(("a", "old")))
    with stopped_before_commit_of(path):
        table.replace(rows(("b", "lost")))
    assert collect_sorted_tuples(table.read()) == [("a", "old")]
    assert collect_sorted_tuples(table.replace(rows(("c", "new")))) == [("c", "new")]


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, path, rows):
    table = AppendTable(spark, path, "appended")
    table.create_and_append(rows(("a", "x")))
    table.create_and_append(rows(("a", "x")).selectExpr("note AS NOTE", "id"))
    catalog_rows = collect_sorted_tuples(spark.table("appended"), "id", "note")
    assert (
        collect_sorted_tuples(table.read()) == catalog_rows == [("a", "x"), ("a", "x")]
    )


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "note AS remark"], ["*", "1 AS extra"], ["id", "1 AS note"]],
)
def test_append_rejects_schema_mismatch(spark, path, rows, columns):
    table = AppendTable(spark, path).create_if_absent(rows().schema)
    with pytest.raises(ValueError, match="columns differ"):
        table.create_and_append(rows(("a", "x")).selectExpr(*columns))
    assert table.read().count() == 0


def test_labelled_append_is_idempotent_across_retries(spark, path, rows):
    table = AppendTable(spark, path, "retried")
    batch_df = rows(("a", "x"), ("b", "y"))
    with raises_injected_failure():
        table.create_and_append(
            inject_failure(batch_df.repartition(2), "id = 'b'"), "load-1"
        )
    with stopped_before_commit_of(path):
        table.create_and_append(batch_df, "load-1")
    assert table.read().count() == spark.table("retried").count() == 0

    table.create_and_append(batch_df, "load-1")
    table.create_and_append(batch_df, "load-1")
    assert table.read().count() == spark.table("retried").count() == 2


def test_catalog_includes_loads_committed_before_registration(spark, path, rows):
    AppendTable(spark, path).create_and_append(rows(("a", "x")))
    AppendTable(spark, path, "named_later").create_and_append(rows(("b", "y")))
    assert collect_sorted_tuples(spark.table("named_later"), "id") == [("a",), ("b",)]


def test_upsert_results_are_consistent_across_compaction(
    spark, path, rows, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_LAYERS", 2)
    table = KeyedTable(spark, path, ["id"], "upserted", buckets=2)
    expected = {}
    table.upsert(rows())
    assert table.read().count() == spark.table("upserted").count() == 0
    for batch_no, ids in enumerate(["abc", "bd", "de", "a", "ef"]):
        batch = dict.fromkeys(ids, f"load {batch_no}")
        table.upsert(rows(*batch.items()))
        expected |= batch
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(spark.table("upserted"))
            == sorted(expected.items())
        )
    keys_df = rows(("e", None), ("e", None), ("c", None), ("unknown", None))
    assert collect_sorted_tuples(table.lookup(keys_df)) == [
        ("c", "load 0"),
        ("e", "load 4"),
    ]


def test_small_upsert_does_not_rewrite_large_table(spark, path, rows):
    table = KeyedTable(spark, path, ["id"])
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS id", "sha1(string(id)) AS note")
    )
    table.upsert(rows(("7", "changed")))
    delta_version, base_version = table.versions.committed()
    assert delta_version.folder.size() < base_version.folder.size() / 50
    assert collect_sorted_tuples(table.read().filter("id = '7'")) == [("7", "changed")]


def test_small_batch_reads_and_compacts_only_affected_bucket(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_LAYERS", 1)
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=16)
    table.upsert(
        spark.range(2000).selectExpr("string(id) AS id", "'old' AS note"), "first"
    )
    (scanned_file,) = table.lookup(rows(("7", None))).inputFiles()
    table.upsert(rows(("7", "changed")), "second")

    written_buckets = {
        file.parent.name for file in tmp_path.glob("*.second/*/*/*.parquet")
    }
    assert written_buckets == {scanned_file.split("/")[-2]}
    assert collect_sorted_tuples(table.read().groupBy("note").count()) == [
        ("changed", 1),
        ("old", 1999),
    ]
    assert collect_sorted_tuples(table.read("first").filter("id = '7'")) == [
        ("7", "old")
    ]


def test_bucket_count_grows_when_size_limit_is_exceeded(spark, path, rows, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_BUCKET_BYTES", 40_000)
    table = KeyedTable(spark, path, ["id"], buckets=1)
    table.upsert(
        spark.range(2000).selectExpr("string(id) AS id", "sha1(string(id)) AS note")
    )
    table.upsert(rows(("7", "changed")))
    assert len(table.read().inputFiles()) > 5 and table.read().count() == 2000
    assert collect_sorted_tuples(table.lookup(rows(("7", None)))) == [("7", "changed")]
