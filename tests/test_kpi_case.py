"""A thirteen-transfer fact table whose KPIs were worked out by hand (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corridorlens.__main__ import _print
from corridorlens.functions.numeric import exact_mean
from corridorlens.operators import kpis, periods, reshape

ROWS = [
    # id, corridor, method, speed, status, amount, initiated_at
    (1, "A -> B", "bank", "slow", "completed", 200.0, "2025-04-02 00:00:00"),
    (2, "A -> B", "bank", "slow", "completed", 100.0, "2025-05-01 23:59:59"),
    (3, "A -> B", "bank", "slow", "completed", 120.0, "2025-05-02 00:00:00"),
    (4, "A -> B", "bank", "slow", "completed", 80.0, "2025-06-01 00:00:00"),
    (5, "A -> B", "bank", "slow", "failed", 50.0, "2025-06-03 00:00:00"),
    (6, "A -> B", "bank", "slow", "completed", 900.0, "2025-04-01 23:59:59"),
    (7, "A -> B", "bank", "slow", "completed", -5.0, "2025-06-02 00:00:00"),
    (8, "C -> D", "cash", "instant", "completed", 100.0, "2025-04-15 00:00:00"),
    (9, "C -> D", "cash", "instant", "completed", 110.0, "2025-05-15 00:00:00"),
    (10, "C -> D", "cash", "instant", "authorized", 70.0, None),
    (11, "E -> F", "wallet", "instant", "completed", 40.0, "2025-05-20 00:00:00"),
    (12, "E -> F", "wallet", "instant", "failed", 30.0, "2025-04-20 00:00:00"),
    (13, "G -> H", "card", "unknown", "failed", 10.0, "2025-05-10 00:00:00"),
]


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_half_even_rounding(spark):
    rows = [("c", "m", i == 0) for i in range(16)]
    df = spark.createDataFrame(rows, "corridor string, payout_method string, is_failed boolean")
    assert kpis.failure_rate_by_lane(df).first().failure_rate_pct == 6.2


SELECTION_SCHEMA = (
    "request_id bigint, corridors array<string>, payout_methods array<string>, statuses array<string>, "
    "date_from date, date_to date, amount_min double, amount_max double, top_n int, requested_at timestamp"
)


def test_huge_amounts_count_in_means(spark):
    amounts = spark.createDataFrame([(1e33,), (10.0,)], "x double")
    assert amounts.agg(exact_mean(amounts.x)).first()[0] == pytest.approx(5e32)


def test_mean_hours_do_not_depend_on_partitioning(spark):
    rows = [("a -> b", "card", (i * 7919 % 100003) / 3.6e3 + 1 / 3.6e9) for i in range(3000)]
    facts = spark.createDataFrame(rows, "corridor string, payout_method string, time_to_completion_hours double")
    means = {kpis.completion_time_by_lane(facts.repartition(n)).first().mean_hours for n in (3, 11)}
    assert len(means) == 1


def test_command_line_prints_every_row(spark, capsys):
    _print(spark.range(1001))
    assert len(capsys.readouterr().out.split()) == 1001


def test_huge_amounts_count_in_both_parts_of_a_mean(spark):
    last, prior = dt.datetime(2026, 3, 1), dt.datetime(2026, 1, 20)
    rows = [("a", last, 1e33), ("a", last, 10.0), ("a", prior, 10.0), ("b", last, float("inf")), ("b", prior, 10.0)]
    facts = spark.createDataFrame(rows, "corridor string, initiated_at timestamp_ntz, amount_usd double")
    facts = facts.withColumns({"is_completed": F.lit(True), "amount_is_valid": F.lit(True)})
    got = {r.corridor: r.atv_last_30d for r in periods.atv_trend_by_corridor(facts).collect()}
    assert got == {"a": pytest.approx(5e32), "b": float("inf")}
