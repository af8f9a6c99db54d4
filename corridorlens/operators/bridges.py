"""Explaining period-over-period changes: value bridges, mix and rate effects, failure drift.

All three compare the last 30 days with the 30 days before, with the data
anchor of ``operators.periods`` (latest settled initiation). Each is one or two
grouped aggregates over the fact table; the per-corridor sums run over
per-(corridor, method) aggregates, never over transfers.

- ``value_change_bridge``: settled value = count x ATV, so its change splits
  exactly into a volume effect, (n1 - n0) x ATV0, and an ATV effect, n1 x (ATV1 - ATV0).
- ``atv_change_decomposition``: a corridor's ATV is the share-weighted mean of
  its payout methods' ATVs, so its change splits into a mix effect,
  sum (s1 - s0) x a0, and a rate effect, sum s1 x (a1 - a0). A method present
  in one period only takes its other-period ATV as its base, which keeps the
  two effects summing to the change.
- ``lane_failure_drift``: failure rate per lane in both periods (all transfers
  initiated in the period, any status) with a two-proportion z statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_sum, pct, rnd
from corridorlens.operators.kpis import settled
from corridorlens.operators.periods import in_last, in_prior, with_anchor

# Per-method effect terms are summed as decimals of this type.
TERM_TYPE = "decimal(38,12)"

# |z| at or above this marks a significant change (two-sided 5% level).
SIGNIFICANT_Z = 1.96


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def _settled_periods(facts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Settled counts and exact sums per period, grouped by ``keys``."""
    anchored = with_anchor(facts.where(settled()))
    amount = F.col("amount_usd")
    return (
        anchored.where(F.col("initiated_at") >= F.col("_prior_start"))
        .groupBy(*keys)
        .agg(
            count_where(in_prior()).alias("n0"),
            exact_sum(F.when(in_prior(), amount)).alias("sum0"),
            count_where(in_last()).alias("n1"),
            exact_sum(F.when(in_last(), amount)).alias("sum1"),
        )
    )


def value_change_bridge(facts: DataFrame) -> DataFrame:
    """Per corridor with settled transfers in both periods: value change = volume effect + ATV effect."""
    sums = _settled_periods(facts, ("corridor",)).where((F.col("n0") > 0) & (F.col("n1") > 0))
    a0, a1 = _mean("sum0", "n0"), _mean("sum1", "n1")
    v0, v1 = F.col("sum0").cast("double"), F.col("sum1").cast("double")
    out = sums.select(
        "corridor",
        F.col("n0").alias("prior_count"),
        F.col("n1").alias("last_count"),
        rnd(v0, 2).alias("prior_value_usd"),
        rnd(v1, 2).alias("last_value_usd"),
        rnd((F.col("sum1") - F.col("sum0")).cast("double"), 2).alias("value_change_usd"),
        rnd((F.col("n1") - F.col("n0")) * a0, 2).alias("volume_effect_usd"),
        rnd(F.col("n1") * (a1 - a0), 2).alias("atv_effect_usd"),
    )
    return out.orderBy("value_change_usd", "corridor")


def atv_change_decomposition(facts: DataFrame) -> DataFrame:
    """Per corridor with settled transfers in both periods: ATV change = mix effect + rate effect."""
    lanes = _settled_periods(facts, ("corridor", "payout_method"))
    corridor = Window.partitionBy("corridor")
    with_totals = lanes.withColumns(
        {
            "_N0": F.sum("n0").over(corridor),
            "_N1": F.sum("n1").over(corridor),
            "_S0": F.sum("sum0").over(corridor),
            "_S1": F.sum("sum1").over(corridor),
        }
    ).where((F.col("_N0") > 0) & (F.col("_N1") > 0))
    a0, a1 = _mean("sum0", "n0"), _mean("sum1", "n1")
    base = F.coalesce(a0, a1)
    s0 = F.col("n0") / F.col("_N0")
    s1 = F.col("n1") / F.col("_N1")
    parts = with_totals.select(
        "corridor",
        "_N0",
        "_N1",
        "_S0",
        "_S1",
        ((s1 - s0) * base).alias("_mix"),
        F.when(F.col("n1") > 0, s1 * (a1 - base)).otherwise(F.lit(0.0)).alias("_rate"),
    )
    # Each method's term is fixed to 12 decimals and summed exactly, so the
    # total does not depend on the order in which partial sums are combined.
    per = parts.groupBy("corridor", "_N0", "_N1", "_S0", "_S1").agg(
        F.sum(F.col("_mix").cast(TERM_TYPE)).cast("double").alias("_mix"),
        F.sum(F.col("_rate").cast(TERM_TYPE)).cast("double").alias("_rate"),
    )
    prior, last = _mean("_S0", "_N0"), _mean("_S1", "_N1")
    out = per.select(
        "corridor",
        rnd(prior, 2).alias("atv_prior_30d"),
        rnd(last, 2).alias("atv_last_30d"),
        rnd(last - prior, 2).alias("atv_change_usd"),
        rnd(F.col("_mix"), 2).alias("mix_effect_usd"),
        rnd(F.col("_rate"), 2).alias("rate_effect_usd"),
    )
    return out.orderBy("atv_change_usd", "corridor")


def lane_failure_drift(facts: DataFrame, threshold: float = SIGNIFICANT_Z) -> DataFrame:
    """Failure rate per lane in the prior and last periods, its change and a two-proportion z."""
    anchored = with_anchor(facts)
    failed = F.col("is_failed")
    lanes = (
        anchored.where(F.col("initiated_at") >= F.col("_prior_start"))
        .groupBy("corridor", "payout_method")
        .agg(
            count_where(in_prior()).alias("prior_total"),
            count_where(in_prior() & failed).alias("prior_failed"),
            count_where(in_last()).alias("last_total"),
            count_where(in_last() & failed).alias("last_failed"),
        )
        .where((F.col("prior_total") > 0) & (F.col("last_total") > 0))
    )
    p0 = F.col("prior_failed") / F.col("prior_total")
    p1 = F.col("last_failed") / F.col("last_total")
    pooled = (F.col("prior_failed") + F.col("last_failed")) / (F.col("prior_total") + F.col("last_total"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("prior_total") + F.lit(1.0) / F.col("last_total")))
    z = F.when(se > 0, (p1 - p0) / se)
    out = lanes.select(
        "corridor",
        "payout_method",
        "prior_total",
        "prior_failed",
        "last_total",
        "last_failed",
        pct(F.col("prior_failed"), F.col("prior_total")).alias("failure_rate_prior_pct"),
        pct(F.col("last_failed"), F.col("last_total")).alias("failure_rate_last_pct"),
        rnd((p1 - p0) * F.lit(100.0), 1).alias("change_pts"),
        z.alias("z"),
        F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False)).alias("is_significant"),
    )
    return out.orderBy(F.desc("change_pts"), "corridor", "payout_method")
