"""Continuous cleaning: arbitrary batches, stops and restarts, redelivered files and late rows."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.operators.clean import build_facts
from corridorlens.plans import landing
from corridorlens.streaming import jobs
from corridorlens.streaming import live_kpis as live
from corridorlens.streaming import transfer_log as tl
from corridorlens.streaming.csv_landing import LandingPaths, read_loaded_rows, read_verdicts, start_landing_stream, start_listed_stream
from tests.helpers import raw_frame, rows_of


def test_live_kpis_get_a_busy_transfer_once_per_batch(spark, scratch):
    statuses = ["initiated", "authorized", "failed", "completed"]
    busy = [{"transaction_id": "busy", "status": s, "amount_usd": "10"} for s in statuses * 100]
    source = os.path.join(scratch, "busy-source")
    raw = raw_frame(spark, [*busy, {"transaction_id": "other", "status": "failed"}])
    raw.coalesce(1).write.parquet(source)
    paths, totals = tl.StreamPaths(os.path.join(scratch, "busy-job")), os.path.join(scratch, "busy-totals")
    tl.run_to_end(tl.start_fact_stream(tl.read_raw_stream(spark, source, raw.schema), paths))
    changes = tl.read_change_stream(spark, paths, raw.schema)
    assert spark.read.parquet(paths.changes).groupBy("batch", "transaction_id").count().where("count > 1").isEmpty()
    tl.run_to_end(live.start_live_kpi_stream(changes, totals, totals + "-checkpoint"))
    assert tuple(live.live_headline(live.current_totals(spark, totals)).first()) == (2, 1, 1, 50.0, 50.0, 10.0)


def _live_after_each(spark, folder, deliveries, view):
    """First rows of a live view after each delivery of made-up snapshots, with a restart in between."""
    schema, seen = raw_frame(spark, [{}]).schema, []
    for rows in deliveries:
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        changes = tl.read_raw_stream(spark, f"{folder}/in", schema)
        query = live.start_live_kpi_stream(changes, f"{folder}/totals", f"{folder}/checkpoint", compact_every=2)
        tl.run_to_end(query)
        assert not query.lastProgress["stateOperators"]  # nothing is called once per transfer
        seen.append([tuple(r) for r in view(live.current_totals(spark, f"{folder}/totals")).collect()])
    return seen


def test_live_dropoff_revises_earlier_batches(spark, scratch):
    one = {"send_country": "US", "receive_country": "MX", "transaction_id": "a"}
    other = {**one, "transaction_id": "b", "status": "initiated"}
    deliveries = [[{**one, "status": "authorized"}, other], [{**one, "status": "completed"}], [{**one, "status": "initiated"}], [{**other, "status": "completed"}]]
    seen = _live_after_each(spark, os.path.join(scratch, "live-dropoff"), deliveries, live.live_dropoff)
    assert [[r[1:] for r in rows] for rows in seen] == [[(2, 2, 100.0)], [(2, 1, 50.0)], [(2, 1, 50.0)], [(2, 0, 0.0)]]


def test_live_headline_revises_settled_amounts(spark, scratch):
    one, other = {"transaction_id": "a", "status": "completed"}, {"transaction_id": "b", "status": "failed", "amount_usd": "7"}
    deliveries = [[{**one, "amount_usd": "10"}, other], [other, {**one, "amount_usd": "30"}], [{**other, "status": "completed"}]]
    seen = _live_after_each(spark, os.path.join(scratch, "live-headline"), deliveries, live.live_headline)
    assert seen == [[(2, 1, 1, 50.0, 50.0, 10.0)], [(2, 1, 1, 50.0, 50.0, 30.0)], [(2, 2, 0, 100.0, 0.0, 18.5)]]


def test_live_kpis_before_any_row(spark, scratch):
    paths, totals = tl.StreamPaths(os.path.join(scratch, "idle-job")), os.path.join(scratch, "idle-totals")
    changes = tl.read_change_stream(spark, paths, raw_frame(spark, [{}]).schema)
    tl.run_to_end(live.start_live_kpi_stream(changes, totals, totals + "-checkpoint"))
    current = live.current_totals(spark, totals)
    assert live.live_dropoff(current).isEmpty()
    assert tuple(live.live_headline(current).first()) == (0, 0, 0, None, None, None)


def _rows(spark, path):
    return spark.read.parquet(path).count()


def test_landing_stream_matches_the_batch_jobs_across_a_restart(spark, data_root, scratch):
    base, paths = f"{data_root}/odd", LandingPaths(os.path.join(scratch, "landing-job"))
    tables = os.path.join(scratch, "landing-tables")
    lines, listing = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("event_csv_lines", "landing_files"))
    lines.write.parquet(f"{tables}/event_csv_lines.parquet")
    # The listing arrives in two deliveries; a vanished and a zero-byte file are made up beside the given ones.
    odd = spark.createDataFrame([("gone.csv", None), ("zero.csv", 0)], "file_name string, byte_size bigint")
    listing = listing.unionByName(odd.withColumn("landed_at", F.lit("2026-01-01").cast("timestamp_ntz")), allowMissingColumns=True)
    first = F.crc32("file_name") % 2 == 0
    listing.where(first).write.parquet(f"{tables}/landing_files.parquet")
    tl.run_to_end(start_listed_stream(jobs.table_stream(spark, tables, "landing_files"), lines, paths))
    listing.where(~first).write.mode("append").parquet(f"{tables}/landing_files.parquet")
    for _ in range(2):  # the second run finds nothing new
        jobs.run_landing_streams(spark, tables, paths)
        assert rows_of(read_verdicts(spark, paths).collect()) == rows_of(landing.validate_csv_files(spark, tables).collect())
        assert rows_of(read_loaded_rows(spark, paths).collect()) == rows_of(landing.ingest_csv_landing(spark, tables).collect())


def test_folder_stream_loads_each_file_once(spark, scratch):
    folder, paths = os.path.join(scratch, "landing folder"), LandingPaths(os.path.join(scratch, "folder-job"))
    os.makedirs(folder)
    header = ",".join(RAW_TEXT_COLUMNS)
    # Made-up files, the second of them landing after the first run.
    for name, text, loaded in (("a b.csv", f"{header}\nt1,US\nt2,MX\n", 2), ("bad+.csv", "x,y\n1,2\n", 2), ("c.csv", f"{header}\nt3\n", 3)):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
        tl.run_to_end(start_landing_stream(spark, folder, paths))
        assert read_loaded_rows(spark, paths).count() == loaded
    verdicts = {r.file_name: r.verdict for r in read_verdicts(spark, paths).collect()}
    assert verdicts == {"a b.csv": "ok", "bad+.csv": "missing_columns", "c.csv": "ok"}
    assert read_verdicts(spark, paths).count() == 3
