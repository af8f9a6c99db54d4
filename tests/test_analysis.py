"""Sketches against exact answers, and the failure model on held-out transfers."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from corridorlens.operators import model
from corridorlens.plans import insights
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.common import facts_of
from tests.conftest import duck


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_ids_within_five_percent(spark, base):
    got = {r.corridor: r for r in insights.approx_distinct_ids_by_corridor(spark, base).collect()}
    con = duck(base)
    exact = con.sql(
        f"""SELECT {sql.cat('send_country')} || ' -> ' || {sql.cat('receive_country')} AS corridor,
        count(*) AS n, count(DISTINCT CASE WHEN {sql.HAS_ID} THEN transaction_id END) AS d
        FROM transfer_events GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for corridor, n, d in exact:
        assert got[corridor].raw_rows == n
        assert abs(got[corridor].distinct_ids - d) <= 0.05 * d


def test_quantiles_within_rank_error(spark, base):
    facts = facts_of(spark, base, ("payout_method", "time_to_completion_hours"))
    values = {}
    for r in facts.where(F.col("time_to_completion_hours").isNotNull()).collect():
        values.setdefault(r.payout_method, []).append(r.time_to_completion_hours)
    got = insights.approx_completion_hours_quantiles(spark, base).collect()
    assert {r.payout_method for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.payout_method])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            # some rank of the returned value lies within 0.01 * n of q * n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_failure_model_beats_chance_on_held_out_rows(spark, base, scratch):
    facts = facts_of(spark, base, insights.MODEL_COLUMNS)
    fitted, rows = model.fit_failure_model(facts, f"{scratch}/failure-model")
    assert model.holdout_auc(fitted, rows) > 0.6
    lanes = model.lane_failure_propensity(fitted, rows).collect()
    assert all(0.0 <= r.predicted_failure_pct <= 100.0 for r in lanes)
