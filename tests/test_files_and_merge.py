"""Fact tables on storage, schema upgrade of older tables, and merging new facts into them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_COLUMNS
from corridorlens.operators import archive
from corridorlens.operators.clean import build_facts
from corridorlens.plans import history
from corridorlens.sources.facts import read_facts, write_facts
from corridorlens.sources.tables import InputError
from tests.helpers import raw_frame, rows_of


def some_facts(spark):
    # A made-up transfer with microsecond times.
    row = {
        "transaction_id": "T1",
        "send_country": "USA",
        "receive_country": "Mexico",
        "currency_pair": "USD->MXN",
        "payout_method": "cash_pickup",
        "delivery_speed_label": "instant",
        "amount_usd": "12.34",
        "status": "completed",
        "initiated_at": "2026-02-01 10:00:00",
        "authorized_at": "2026-02-01 10:00:01.123456",
        "in_transit_at": "2026-02-01 10:00:02.654321",
        "completed_at": "2026-02-01 10:00:03.000001",
    }
    return build_facts(raw_frame(spark, [row])).select(*FACT_COLUMNS)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_microseconds(spark, scratch, fmt):
    facts = some_facts(spark)
    path = os.path.join(scratch, f"facts-{fmt}")
    assert write_facts(facts, path, fmt) == 1
    back = read_facts(spark, path, fmt).select(*FACT_COLUMNS)
    assert rows_of(back.collect()) == rows_of(facts.collect())
    assert back.first().completed_at == dt.datetime(2026, 2, 1, 10, 0, 3, 1)


def test_empty_result_is_refused_and_old_table_kept(spark, scratch):
    path = os.path.join(scratch, "facts-keep")
    write_facts(some_facts(spark), path)
    with pytest.raises(InputError):
        write_facts(some_facts(spark).where("false"), path)
    assert spark.read.parquet(path).count() == 1


def test_missing_and_empty_fact_tables_are_input_errors(spark, scratch):
    with pytest.raises(InputError, match="cannot read"):
        read_facts(spark, os.path.join(scratch, "no-such-table"))
    path = os.path.join(scratch, "facts-empty")
    some_facts(spark).where("false").write.parquet(path)
    with pytest.raises(InputError, match="is empty"):
        read_facts(spark, path)


def test_upgrade_adds_flag_without_range_check(spark):
    old = some_facts(spark).drop("amount_is_valid").withColumn("amount_usd", F.lit(-5.0))
    up = archive.upgrade_facts(old).first()
    assert up.amount_is_valid is True and up.amount_usd == -5.0
    kept = archive.upgrade_facts(some_facts(spark)).first()
    assert kept.amount_is_valid is True


def test_merge_is_idempotent(spark, data_root):
    base = f"{data_root}/odd"
    old = spark.read.parquet(f"{base}/transfer_archive.parquet")
    new = build_facts(spark.read.parquet(f"{base}/transfer_events.parquet")).select(*FACT_COLUMNS)
    once = archive.merge_facts(old, new)
    twice = archive.merge_facts(once, new)
    assert rows_of(once.collect()) == rows_of(twice.collect())
    ids = once.groupBy("transaction_id").count().where("count > 1").count()
    assert ids == 0


def test_missing_table_is_an_input_error(spark, scratch):
    from corridorlens.plans.common import raw_events

    with pytest.raises(InputError, match="transfer_events"):
        raw_events(spark, os.path.join(scratch, "no-such-folder"))


def test_merged_history_reads_only_the_columns_it_needs(spark, data_root, capsys):
    for query in (history.combined_atv_trend, history.late_update_audit):
        query(spark, f"{data_root}/odd").explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "delivery_speed_label" not in plan
