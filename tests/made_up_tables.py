"""Synthetic source tables for the tests. All IDs, names and corrupted values are fictional."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from goingconcern.schema import (
    DEBT,
    FEED_COLUMNS,
    LIQUIDITY,
    NET_WORTH,
    PROFITABILITY,
    RATIOS,
    SOURCE_SCHEMAS,
)

Row = Mapping[str, Any]

EDGE_CASE_NUMBERS = (
    " 0.25 ",
    "1.2e-1",
    "+0.3",
    ".3",
    "3.",
    "0",
    "-0",
    "-0.4",
    "1",
    "7.5",
    "9990000000",
)
INVALID_NUMBERS = (
    None,
    "",
    "  ",
    "N/A",
    "NaN",
    "inf",
    "1e999",
    "0,31",
    "31%",
    "1d",
    'see "a", b\\',
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_IDS = (None, None, "", " ", "ID_1", " id_2", "id_3 ", "Íd_ü", 'id,"7"')
_COMPANY_NAMES = (
    None,
    " ",
    "Oak&Ash Co., Ltd.",
    "ÉCLAIR\u00a0GmbH",
    "inc",
    'The\t"Co" co',
    "a, b | c",
)
_FEED_TABLES = {
    "financials": "financials",
    "ratios": "ratios",
    "profiles": "company_profiles",
}


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month)


def make_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow source table. By default, IDs increment from 1 and timestamps are 1 January."""
    columns = (column.split() for column in SOURCE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    defaults = {name: day(1) for name in schema.names if name.endswith("_at")}
    defaults |= {"source_file": "export.csv", "model_name": "trees"}
    records = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= {*schema.names, *defaults} for row in records)
    return pa.Table.from_pylist(records, schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Row]]) -> str:
    """Write all six source tables as Parquet. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def make_labelled_tables() -> dict[str, list[Row]]:
    """Generate 600 labelled and 100 unlabelled companies; bankrupt means low liquidity and profitability."""
    rng = random.Random(1)
    companies = [
        {"company_id": f"id_{n}", "id": f"id_{n}", "company": f"Firm {n}"}
        | {name: f"{rng.random():.9f}" for name in RATIOS}
        for n in range(700)
    ]
    labelled = companies[:600]
    unlabelled = companies[600:]
    tables = {
        table_name: [
            {name: company[name] for name in FEED_COLUMNS[feed]}
            for company in (unlabelled if feed == "profiles" else labelled)
        ]
        for feed, table_name in _FEED_TABLES.items()
    }
    filings = [
        {"company_id": c["id"], "bankrupt": 1}
        for c in labelled
        if meets_bankruptcy_rule(c)
    ]
    return tables | {"bankruptcies": filings}


def meets_bankruptcy_rule(company: Row) -> bool:
    return float(company[LIQUIDITY]) < 0.45 and float(company[PROFITABILITY]) < 0.45


def make_edge_case_tables() -> dict[str, list[Row]]:
    """Generate tables with a hot key, duplicates, tied timestamps, constant and empty columns, and dirty text."""
    rng = random.Random(7)
    tables = {
        table_name: [
            _random_record(rng, feed) | _random_delivery(rng, index)
            for index in range(240)
        ]
        for feed, table_name in _FEED_TABLES.items()
    }
    tables["bankruptcies"] = [_random_filing(rng, index) for index in range(70)]
    tables["endpoint_log"] = [_random_prediction(rng, index) for index in range(500)]
    for rows in tables.values():
        rows += [*rng.sample(rows, 20), *[rows[0]] * 30]
        rng.shuffle(rows)
    return tables | {"landing_files": _random_landing_files(rng)}


def _random_company_id(rng: random.Random) -> str | None:
    candidates = ("id_hot", rng.choice(_EDGE_CASE_IDS), f"id_{rng.randrange(70)}")
    return rng.choices(candidates, (3, 1, 5))[0]


def _random_timestamp(rng: random.Random) -> datetime:
    return day(1, rng.randint(1, 12)) + timedelta(hours=rng.choice((0, 0, 24, 25)))


def _random_record(rng: random.Random, feed: str) -> dict[str, str | None]:
    def random_ratio() -> str | None:
        candidates = (
            f"{rng.random():.9f}",
            rng.choice(EDGE_CASE_NUMBERS),
            rng.choice(INVALID_NUMBERS),
        )
        return rng.choices(candidates, (16, 3, 1))[0]

    debt_pct = rng.randrange(100)
    fields = {name: random_ratio() for name in RATIOS}
    fields |= dict.fromkeys(("company_id", "id"), _random_company_id(rng))
    fields |= rng.choice(
        ({}, {DEBT: f"{debt_pct}e-2", NET_WORTH: f"{100 - debt_pct}e-2"})
    )
    fields |= {
        "tax_rate": "0.1",
        "persistent_eps": rng.choice(INVALID_NUMBERS),
        "company": rng.choice(_COMPANY_NAMES),
        "bankrupt": rng.choice(("1", " 1 ", "0", "yes", "01", "")),
        "filed_on": rng.choice(
            ("2024-02-29", " 2023-11-05 ", "2023-02-29", "2024-1-5", "")
        ),
    }
    return {name: fields[name] for name in FEED_COLUMNS[feed]}


def _random_delivery(rng: random.Random, index: int) -> Row:
    exported_at = _random_timestamp(rng)
    return {
        "row_id": index - 100,
        "source_file": f"export-{rng.randrange(4)}.csv",
        "exported_at": exported_at,
        "landed_at": rng.choice(
            (exported_at + timedelta(hours=24), _random_timestamp(rng))
        ),
    }


def _random_filing(rng: random.Random, filing_id: int) -> Row:
    return {
        "filing_id": filing_id,
        "company_id": (
            _random_company_id(rng) if filing_id % 9 else f"stranger_{filing_id}"
        ),
        "bankrupt": rng.choice((1, 1, 1, 1, 0, 0, 2, None)),
        "filed_on": rng.choice(
            (None, date(2023, 12, 31), date(2024, rng.randint(1, 12), 1))
        ),
        "landed_at": _random_timestamp(rng),
    }


def _random_prediction(rng: random.Random, request_id: int) -> Row:
    invalid_score = rng.choice((None, float("nan"), -0.1, 1.5, float("inf")))
    boundary_score = rng.choice((0.0, 0.07, 0.29, 0.5, 0.58, 1.0))
    return {
        "request_id": request_id,
        "company_id": _random_company_id(rng),
        "model_name": rng.choices(("trees", "forest", "rare"), (60, 30, 1))[0],
        "probability": rng.choices(
            (round(rng.random(), 2), boundary_score, invalid_score), (7, 2, 1)
        )[0],
        "scored_at": _random_timestamp(rng),
        "landed_at": _random_timestamp(rng),
    }


def _random_landing_files(rng: random.Random) -> list[Row]:
    files = [
        (feed, _random_file_content(rng, feed))
        for feed in FEED_COLUMNS
        for _ in range(6)
    ]
    files += [
        ("ratios", ""),
        ("ratios", ""),
        ("financials", "\ufeff"),
        ("ratios", "id\r\n"),
    ]
    files += [("ratios", "\nid_1\n"), ("memos", "a,b\n1,2\n3\n"), *[files[0]] * 8]
    return [
        {
            "file_path": f"{feed}/{'old/' * (index % 3)}{index}.{rng.choice(('csv', 'txt'))}",
            "feed": feed,
            "landed_at": _random_timestamp(rng),
            "content": content,
        }
        for index, (feed, content) in enumerate(files)
    ]


def _random_file_content(rng: random.Random, feed: str) -> str:
    delimiter = rng.choice(",\t|")

    def format_line(fields: Iterable[str | None]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(fields)
        return buffer.getvalue()

    columns = [*FEED_COLUMNS[feed], "desk_note", rng.choice(FEED_COLUMNS[feed])]
    columns = rng.sample(columns, len(columns) - rng.randrange(2))
    lines = [
        format_line(
            rng.choice((c, c.upper(), f" {c.replace('_', '-')}")) for c in columns
        )
    ]
    for _ in range(14):
        valid_line = format_line(
            _random_record(rng, feed).get(name) for name in columns
        )
        malformed_lines = (
            "",
            " ",
            valid_line + delimiter,
            valid_line[:9],
            f'"{valid_line}',
            f'"a"b{delimiter}{valid_line}',
        )
        lines.append(rng.choices((valid_line, rng.choice(malformed_lines)), (3, 1))[0])
    line_ending = rng.choice(("\n", "\r\n"))
    return (
        rng.choice(("", "\ufeff"))
        + line_ending.join(lines)
        + rng.choice(("", line_ending))
    )
