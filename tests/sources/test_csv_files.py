import pytest

from goingconcern.functions.fields import CsvDialect
from goingconcern.session import checkpoint
from goingconcern.sources import landing
from goingconcern.sources.csv_files import read_csv
from tests.support import collect_sorted_tuples, write_files


def read(spark, folder, contents, dialect=CsvDialect()):
    return collect_sorted_tuples(
        read_csv(spark, write_files(folder, contents), ["id", "net_income"], dialect)
    )


def test_resolves_columns_by_each_file_header_in_nested_folders(spark, tmp_path):
    contents = {
        "first.csv": "\ufeffID,Net Income\r\na,0.1\r\n",
        "2024/desk [2]/50% + more.csv": "note,net_income,id\nx,0.2,b\n",
        "header_only.csv": "id,net_income\n",
        "empty.csv": "",
        "_desk/_late.Csv": "id,net_income\nc,0.3",
    }
    assert read(spark, tmp_path, contents) == [("a", "0.1"), ("b", "0.2"), ("c", "0.3")]


def test_text_is_unquoted_but_otherwise_unchanged(spark, tmp_path):
    contents = {"a.csv": 'id,net_income\n" a ","say ""0,3"" \\"\n b ,""\n#c,\n,null\n'}
    assert read(spark, tmp_path, contents) == [
        (None, "null"),
        (" a ", 'say "0,3" \\'),
        (" b ", None),
        ("#c", None),
    ]


def test_reads_custom_dialect(spark, tmp_path):
    dialect = CsvDialect(separators="|", quote="'", multi_line=True)
    contents = {"a.txt": "net_income|id\n'two\nlines'|'a|b'\n"}
    assert read(spark, tmp_path, contents, dialect) == [("a|b", "two\nlines")]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read(spark, tmp_path, {}) == []


@pytest.mark.parametrize(
    "header, complaint",
    [("id,other", "absent"), ("id,net_income,Net-Income", "ambiguous")],
)
def test_rejects_header_with_missing_or_ambiguous_column(
    spark, tmp_path, header, complaint
):
    with pytest.raises(
        ValueError, match=f"bad.csv, line 1: {complaint}_column net_income"
    ):
        read(
            spark,
            tmp_path,
            {"good.csv": "id,net_income\na,1\n", "bad.csv": f"{header}\n"},
        )


def test_malformed_line_raises_unless_quarantined(spark, tmp_path, lake):
    # The last line is intentionally truncated.
    folder = write_files(tmp_path / "in", {"a.csv": "id,net_income\na,0.1\nb\n"})
    with pytest.raises(ValueError, match="a.csv, line 3: too_few_fields"):
        read_csv(spark, folder, ["id"])
    quarantine = lake.snapshot("quarantine", "lines")
    assert collect_sorted_tuples(
        read_csv(spark, folder, ["id"], quarantine=quarantine)
    ) == [("a",)]
    assert collect_sorted_tuples(quarantine.read()) == [
        ("a.csv", 3, "b", "too_few_fields")
    ]


def test_block_reads_preserve_quoted_line_breaks(spark, tmp_path):
    ids = [f'{i}\r\n"' * (i % 7) + "end" for i in range(40)]
    content = "id\r\n" + "".join(
        '"' + text.replace('"', '""') + '"\r\n' for text in ids
    )
    files_df = landing.list_landed_files(
        spark, write_files(tmp_path, {"ratios/a.csv": content})
    )
    lines_df = landing.parse_listed(
        checkpoint(files_df), CsvDialect(multi_line=True), block_bytes=11
    )
    records_df = landing.select_valid_records(lines_df, "ratios", ["line_no"])
    assert collect_sorted_tuples(records_df, "line_no", "id") == list(enumerate(ids, 2))
