"""The nightly refresh against plain Python, night by night and all at once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_COLUMNS, RAW_TEXT_COLUMNS
from corridorlens.functions.status import STATUS_RANKS
from corridorlens.operators import refresh
from corridorlens.operators.clean import clean_snapshots, has_id
from corridorlens.plans import history, nightly
from corridorlens.sources.parted_facts import PartedFacts
from tests.helpers import rows_of

EARLIEST = dt.datetime.min


def order(row) -> tuple:
    ties = (row.origin, row.event_seq or 0, row.file_name or "", row.line_no or 0)
    return (STATUS_RANKS.get(row.status, -1), row.initiated_at is None, row.initiated_at or EARLIEST, *ties)


def plain_refresh(start: list, arrived: list) -> tuple[list[tuple], dict]:
    """Applies the rows of every night to a dict of fact rows and adds the figures up anew each time."""
    table, report = {r.transaction_id: r for r in start}, []
    for night in sorted({r.night for r in arrived}):
        rows = [r for r in arrived if r.night == night]
        before = dict(table)
        for r in rows:
            if r.has_id and (r.transaction_id not in table or order(r) > order(table[r.transaction_id])):
                table[r.transaction_id] = r
        changed = [i for i in table if table[i] is not before.get(i)]
        settled = [r.amount_usd for r in table.values() if r.is_completed and r.amount_is_valid]
        counts = (sum(i not in before for i in changed), sum(i in before for i in changed), len(table))
        outcomes = (sum(r.is_completed for r in table.values()), sum(r.is_failed for r in table.values()))
        report.append((night, len(rows), *counts, *outcomes, sum(settled) / len(settled) if settled else None))
    return report, table


def rounded(rows) -> list[tuple]:
    return [(*r[:-1], None if r[-1] is None else round(r[-1], 6)) for r in rows]


def test_refresh_equals_plain_python(spark, data_root):
    base = f"{data_root}/odd"
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    # One of the landed files is taken out of the listing, so its rows count with the last night.
    listing = read("landing_files").orderBy("file_name")
    listing = listing.where(F.col("file_name") != listing.first().file_name)
    arrived = nightly.arrivals(read("transfer_events"), read("event_csv_lines"), listing, None, None)
    start = history.upgrade_archive_facts(spark, base)
    cleaned = clean_snapshots(arrived.withColumn("has_id", has_id())).collect()
    assert {r.origin for r in cleaned} == {refresh.FROM_CSV, refresh.FROM_LOG}
    expected, facts = plain_refresh(refresh.with_origin(start, refresh.FROM_ARCHIVE).collect(), cleaned)

    table = PartedFacts(spark, nightly.new_work_path(spark, "test-facts"), 7)
    report = nightly.refresh_facts(table, arrived, start).orderBy("night").collect()
    assert rounded(report) == rounded(expected)
    stored = table.read().select(*FACT_COLUMNS).collect()
    assert rows_of(stored) == rows_of([tuple(r[c] for c in FACT_COLUMNS) for r in facts.values()])


def test_nights_one_by_one_give_the_same_and_can_be_repeated(spark, data_root):
    base = f"{data_root}/sf0.001"
    whole, parted = (PartedFacts(spark, nightly.new_work_path(spark, "test-facts"), 5) for _ in range(2))
    at_once = nightly.nightly_refresh_job(spark, base, whole).nights.orderBy("night").collect()
    nights = [r.night for r in at_once]
    cuts = [nights[0], nights[1], nights[30], nights[-1]]
    found = []
    for first, last in zip([None, *(c + dt.timedelta(1) for c in cuts)], cuts):
        found += nightly.nightly_refresh_job(spark, base, parted, first, last).nights.orderBy("night").collect()
    assert found == at_once
    assert rows_of(parted.read().collect()) == rows_of(whole.read().collect())

    files = parted.read().inputFiles()
    again = nightly.nightly_refresh_job(spark, base, PartedFacts(spark, parted.path), nights[1], nights[1]).nights.first()
    assert (again.added, again.replaced, again.total) == (0, 0, at_once[-1].total)
    assert parted.read().inputFiles() == files


def raw_arrivals(spark, *rows: tuple[str, str, str]):
    """Made-up log rows of (id, status, night)."""
    full = [{"transaction_id": i, "status": s, "amount_usd": "10", "night": dt.date.fromisoformat(n), "event_seq": k} for k, (i, s, n) in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS) + ", night date, event_seq bigint"
    filled = [tuple(r.get(c) for c in (*RAW_TEXT_COLUMNS, "night", "event_seq")) for r in full]
    return refresh.with_origin(spark.createDataFrame(filled, schema), refresh.FROM_LOG)


def test_only_changed_parts_are_written_and_old_ones_go(spark, data_root):
    start = history.upgrade_archive_facts(spark, f"{data_root}/odd").limit(0)
    table = PartedFacts(spark, nightly.new_work_path(spark, "test-facts"), 16)
    ids = [(f"t{i}", "initiated", "2026-01-01") for i in range(60)]
    nightly.refresh_facts(table, raw_arrivals(spark, *ids), start)
    before = set(table.read().inputFiles())
    # t1 advances; t2 arrives again in an earlier state; rows without id only count as read.
    news = raw_arrivals(spark, ("t1", "completed", "2026-01-02"), ("t2", "refunded", "2026-01-02"), (None, "failed", "2026-01-02"), ("NA", "failed", "2026-01-03"))
    report = nightly.refresh_facts(table, news, start).orderBy("night").collect()
    assert [tuple(r)[1:] for r in report] == [(3, 0, 1, 60, 1, 0, 10.0), (1, 0, 0, 60, 1, 0, 10.0)]
    after = set(table.read().inputFiles())
    assert len(before - after) == 1 and len(after - before) == 1
    gone = next(iter(before - after)).removeprefix("file://")
    assert not os.path.exists(gone) and os.path.dirname(gone) in [f.removeprefix("file:") for f in table.superseded()]


def test_a_run_that_dies_while_writing_leaves_the_table(spark, data_root, monkeypatch):
    start = history.upgrade_archive_facts(spark, f"{data_root}/odd").limit(0)
    table = PartedFacts(spark, nightly.new_work_path(spark, "test-facts"), 4)
    nightly.refresh_facts(table, raw_arrivals(spark, ("a", "initiated", "2026-01-01")), start)
    news = raw_arrivals(spark, ("a", "completed", "2026-01-02"), ("b", "failed", "2026-01-02"))

    def dies(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", dies)  # after the parts are written, before they are named as current
        try:
            nightly.refresh_facts(table, news, start)
        except KeyboardInterrupt:
            pass
    assert [(r.transaction_id, r.status) for r in table.read().collect()] == [("a", "initiated")]
    nightly.refresh_facts(PartedFacts(spark, table.path), news, start)
    assert {(r.transaction_id, r.status) for r in table.read().collect()} == {("a", "completed"), ("b", "failed")}
