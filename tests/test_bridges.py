"""Value bridge, mix/rate decomposition and failure drift: a hand-worked case and their laws."""

from __future__ import annotations

import datetime as dt

from corridorlens.operators import bridges
from corridorlens.plans import insights

FACT_SCHEMA = (
    "transaction_id string, corridor string, payout_method string, amount_usd double, amount_is_valid boolean, "
    "is_completed boolean, is_failed boolean, initiated_at timestamp_ntz"
)


def test_pure_mix_shift(spark):
    # Made-up transfers: the same method ATVs in both periods, but the mix moves towards the cheaper method.
    rows = []
    prior = dt.datetime(2026, 1, 20)
    last = dt.datetime(2026, 3, 1)
    for i, (method, amount, when) in enumerate(
        [("A", 100.0, prior)] * 2 + [("B", 300.0, prior)] * 2 + [("A", 100.0, last)] * 3 + [("B", 300.0, last)]
    ):
        rows.append((str(i), "X -> Y", method, amount, True, True, False, when))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    d = bridges.atv_change_decomposition(facts).first()
    assert (d.atv_prior_30d, d.atv_last_30d, d.atv_change_usd) == (200.0, 150.0, -50.0)
    assert (d.mix_effect_usd, d.rate_effect_usd) == (-50.0, 0.0)
    b = bridges.value_change_bridge(facts).first()
    assert (b.prior_count, b.last_count, b.prior_value_usd, b.last_value_usd) == (4, 4, 800.0, 600.0)
    assert (b.volume_effect_usd, b.atv_effect_usd) == (0.0, -200.0)


def test_laws_hold_on_the_tables(spark, data_root):
    base = f"{data_root}/odd"
    for r in insights.atv_change_decomposition(spark, base).collect():
        assert abs(r.mix_effect_usd + r.rate_effect_usd - r.atv_change_usd) <= 0.02 + 1e-9
    for r in insights.value_change_bridge(spark, base).collect():
        assert abs(r.volume_effect_usd + r.atv_effect_usd - r.value_change_usd) <= 0.02 + 1e-9
    for r in insights.lane_failure_drift(spark, base).collect():
        assert r.prior_failed <= r.prior_total and r.last_failed <= r.last_total
        assert r.is_significant == (r.z is not None and abs(r.z) >= 1.96)
