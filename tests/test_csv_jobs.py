"""Cleaning plain CSV files to a CSV fact table, and merging into a versioned fact table."""

from __future__ import annotations

import os

import pytest

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.operators.clean import build_facts
from corridorlens.plans import history, landing
from corridorlens.sources import facts as stored_facts
from corridorlens.sources.tables import InputError
from tests.helpers import raw_frame, rows_of

HEADER = ",".join(RAW_TEXT_COLUMNS)


def line(transfer: str, amount: str = "10", payout: str = "bank") -> str:
    return f"{transfer},US,MX,USD-MXN,{payout},fast,{amount},completed,2026-01-01 00:00:00.000001,,,2026-01-01 02:00:00"


def test_folder_keeps_extra_columns_and_odd_names(spark, scratch):
    folder = os.path.join(scratch, "plain csv")
    os.makedirs(folder)
    # Made-up files: names with a space, a plus and a percent sign, quotes and white space in values.
    contents = {
        "a b.csv": f'{HEADER},note,channel\n{line("t1", "inf")},"say ""hi"", \\ ",app\n{line(" t2 ")}\n',
        "c+d.csv": f"{HEADER},amount_usd\n{line('t3', payout='NA')},77\n",
        "e%20f.csv": f"{HEADER}\n",
    }
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    out = os.path.join(scratch, "plain-facts")
    report = landing.clean_csv_folder_job(spark, folder, out)
    assert [(r.file_name, r.verdict) for r in report.rejected.collect()] == [("e%20f.csv", "header_only")]
    found = {r.transaction_id: r for r in report.facts.collect()}
    assert set(found) == {"t1", " t2 ", "t3"}
    assert [tuple(e) for e in found["t1"].extras] == [("note", 'say "hi", \\ '), ("channel", "app")]
    assert [tuple(e) for e in found[" t2 "].extras] == [("note", None), ("channel", None)]
    assert [tuple(e) for e in found["t3"].extras] == [("amount_usd", "77")]
    assert found["t1"].amount_usd == float("inf") and found["t3"].amount_usd == 10
    assert found["t1"].initiated_at.microsecond == 1

    single = landing.clean_csv_folder_job(spark, os.path.join(folder, "c+d.csv"), out)
    assert [r.transaction_id for r in single.facts.collect()] == ["t3"]


def test_csv_facts_equal_the_landing_job(spark, data_root):
    """Without vanished files, both jobs clean the same lines."""
    lines = spark.read.parquet(f"{data_root}/odd/event_csv_lines.parquet")
    unlisted = spark.createDataFrame([], "file_name string, byte_size bigint")
    expected = landing.csv_facts(landing.csv_lines.ingest_csv_lines(lines, unlisted)).drop("channel")
    assert rows_of(landing.clean_csv_folder(spark, f"{data_root}/odd").drop("extras").collect()) == rows_of(expected.collect())


def test_merge_can_die_and_run_again(spark, scratch, monkeypatch):
    def facts(**status):
        return build_facts(raw_frame(spark, [{"transaction_id": i, "status": s} for i, s in status.items()]))

    path = os.path.join(scratch, "versioned")
    history.upsert_job(spark, facts(a="initiated", b="completed"), path)
    with monkeypatch.context() as patch:
        # Stop after the merged rows are written, before they become current.
        patch.setattr(stored_facts, "_current_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored_facts.publish_facts(facts(a="failed"), path)
    assert stored_facts.published_facts(spark, path).count() == 2
    for _ in range(2):
        merged = history.upsert_job(spark, facts(a="failed", c="initiated"), path)
        assert {r.transaction_id: r.status for r in merged.collect()} == {"a": "failed", "b": "completed", "c": "initiated"}
    with pytest.raises(InputError):
        stored_facts.publish_facts(merged.where("false"), path)
    assert stored_facts.published_facts(spark, path).count() == 3
