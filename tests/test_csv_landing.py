"""CSV landing: Spark's line splitting, verdicts and loading against Python's csv module."""

from __future__ import annotations

import csv
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.functions.text import MISSING_TOKENS
from corridorlens.plans import landing
from corridorlens.sources import csv_lines
from tests.helpers import rows_of


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,,c", ["a", "", "c"]),
        ("a,", ["a", ""]),
        ("", [""]),
        ('"x,y",z', ["x,y", "z"]),
        ('"say ""hi""",2', ['say "hi"', "2"]),
        ('""', [""]),
        ("a,b\r", ["a", "b"]),
        (" a , b ", [" a ", " b "]),
        ('a,b"c,d', ["a", 'b"c', "d"]),
        ('a"b",c"', ['a"b"', 'c"']),
        ('"a"b,c', ["ab", "c"]),
        (',"",', ["", "", ""]),
        ('"' + "x" * 20000 + '",1', ["x" * 20000, "1"]),
    ],
)
def test_split(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_lines.split_csv_line(F.col("line"))).first()[0] == fields


def python_fields(line: str) -> list[str]:
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([text])) if text else [""]


def brute_force(lines, listing):
    """Verdicts and loaded rows computed with plain Python over collected rows."""
    by_file = defaultdict(dict)
    for r in lines:
        by_file[r.file_name][r.line_no] = r.line
    sizes = {r.file_name: r.byte_size for r in listing}
    verdicts, loaded = [], []
    for name in sorted(set(by_file) | set(sizes)):
        file_lines = by_file.get(name, {})
        header = python_fields(file_lines[1]) if 1 in file_lines else None
        data = {n: python_fields(t) for n, t in file_lines.items() if n >= 2}
        absent = sorted(set(RAW_TEXT_COLUMNS) - set(header)) if header is not None else []
        listed = name in sizes
        if listed and (sizes[name] is None or (sizes[name] > 0 and not file_lines)):
            verdict = "missing"
        elif not file_lines:
            verdict = "empty"
        elif not data:
            verdict = "header_only"
        elif absent:
            verdict = "missing_columns"
        elif any(len(f) > len(header) for f in data.values()):
            verdict = "ragged"
        else:
            verdict = "ok"
        verdicts.append((name, verdict, tuple(absent), len(data)))
        if verdict == "ok":
            for n, f in data.items():
                row = [name, n]
                for c in (*RAW_TEXT_COLUMNS, "channel"):
                    v = f[header.index(c)] if c in header and header.index(c) < len(f) else None
                    row.append(None if v is None or v in MISSING_TOKENS else v)
                loaded.append(tuple(row))
    return verdicts, loaded


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landing_matches_python_csv(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{base}/event_csv_lines.parquet").collect()
    listing = spark.read.parquet(f"{base}/landing_files.parquet").collect()
    verdicts, loaded = brute_force(lines, listing)
    assert rows_of(landing.validate_csv_files(spark, base).collect()) == rows_of(verdicts)
    assert rows_of(landing.ingest_csv_landing(spark, base).collect()) == rows_of(loaded)


SCHEMA_LINES = "file_name string, line_no bigint, line string"
SCHEMA_LIST = "file_name string, byte_size bigint, landed_at timestamp"
HEADER = ",".join(RAW_TEXT_COLUMNS)


def test_verdicts_of_odd_files(spark):
    # Made-up landing files, one per verdict.
    row = ",".join(["T9", "USA", "Mexico", "USD->MXN", "cash_pickup", "instant", "10.00", "completed"] + [""] * 4)
    lines = [
        ("ok.csv", 1, HEADER + ",channel"),
        ("ok.csv", 2, row + ",app"),
        ("short.csv", 1, HEADER),
        ("short.csv", 2, "T8,USA"),
        ("ragged.csv", 1, HEADER),
        ("ragged.csv", 2, row + ",extra"),
        ("header.csv", 1, HEADER),
        ("cols.csv", 1, "transaction_id,amount_usd"),
        ("cols.csv", 2, "T7,5"),
    ]
    listing = [("ok.csv", 100, None), ("gone.csv", None, None), ("zero.csv", 0, None), ("lost.csv", 50, None)]
    lines_df = spark.createDataFrame(lines, SCHEMA_LINES)
    list_df = spark.createDataFrame(listing, SCHEMA_LIST)
    got = {r.file_name: r for r in csv_lines.validate_csv_files(lines_df, list_df).collect()}
    assert {k: v.verdict for k, v in got.items()} == {
        "ok.csv": "ok",
        "short.csv": "ok",
        "ragged.csv": "ragged",
        "header.csv": "header_only",
        "cols.csv": "missing_columns",
        "gone.csv": "missing",
        "zero.csv": "empty",
        "lost.csv": "missing",
    }
    assert len(got["cols.csv"].missing_columns) == 10
    loaded = {r.file_name: r for r in csv_lines.ingest_csv_lines(lines_df, list_df).collect()}
    assert set(loaded) == {"ok.csv", "short.csv"}
    assert loaded["ok.csv"].channel == "app"
    assert loaded["short.csv"].send_country == "USA" and loaded["short.csv"].amount_usd is None
