"""Resends, completion curves and forecasts, weekday effects, odds and segments on made-up transfers."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from corridorlens.operators import effects

DAY = datetime.datetime(2026, 3, 2)


def test_weekly_rhythm_is_removed(spark):
    rhythm = [0, 10, -10, 5, -5, 20, -20]
    rows = [("a", (DAY + datetime.timedelta(days=d)).date(), 200.0 + rhythm[d % 7], True, True) for d in range(35) if d != 17]
    rows += [("short", (DAY + datetime.timedelta(days=d)).date(), 50.0, True, True) for d in range(9)]
    facts = spark.createDataFrame(rows, "corridor string, initiated_date date, amount_usd double, is_completed boolean, amount_is_valid boolean")
    got = effects.atv_without_weekday_effect(facts).collect()
    assert all(r.adjusted_atv == pytest.approx(200.0) for r in got if r.corridor == "a")
    assert all(r.adjusted_atv is None and r.weekday_effect is None for r in got if r.corridor == "short")
    assert sum(r.trend is None for r in got if r.corridor == "a") == 6 + 6


def test_like_transfers_show_no_effect_where_the_plain_rate_does(spark):
    # "instant" is mostly used where half of all transfers fail, whatever their speed.
    rows = [("bad", "instant", i < 40) for i in range(80)] + [("bad", "slow", i < 10) for i in range(20)]
    rows += [("good", "instant", i < 2) for i in range(20)] + [("good", "slow", i < 8) for i in range(80)]
    facts = spark.createDataFrame(rows, "corridor string, delivery_speed_label string, is_failed boolean")
    got = {r.delivery_speed_label: r for r in effects.speed_failure_odds(facts.withColumns({"amount_usd": F.lit(64.0), "amount_is_valid": F.lit(True)})).collect()}
    assert got["instant"].plain_odds_ratio > 3 and got["instant"].adjusted_odds_ratio == pytest.approx(1.0)
    assert got["slow"].plain_odds_ratio == pytest.approx(1 / got["instant"].plain_odds_ratio)


def test_amount_bands_start_at_powers_of_two(spark):
    powers = [2.0**k for k in range(-6, 20)]
    data = spark.createDataFrame([(k, a) for k, p in enumerate(powers) for a in (p, p * 1.9999999999999998)], "k int, a double")
    assert data.where(effects.amount_band(F.col("a")) != F.col("k") - 6).count() == 0


def test_the_shortest_description_of_a_fall_is_found(spark):
    rng, rows = random.Random(2), []
    for i in range(4000):
        late, country, method, channel = i % 2, rng.choice("PQR"), rng.choice("xy"), rng.choice(["app", None])
        fell = late and country == "P" and method == "x"
        rows.append((DAY + datetime.timedelta(days=40 * late, seconds=i), country, "Z", method, "fast", channel, 100.0 if fell else 200.0))
    schema = "initiated_at timestamp_ntz, send_country string, receive_country string, payout_method string, delivery_speed_label string, channel string, amount_usd double"
    facts = spark.createDataFrame(rows, schema).withColumns({"is_completed": F.lit(True), "amount_is_valid": F.lit(True)})
    got = [r.conditions for r in effects.atv_fall_segments(effects.segment_sums(facts)).collect()]
    # Half of country P's transfers fell by half, a quarter in all: enough for the country alone to stand out.
    assert got == [["send_country=P"]]
