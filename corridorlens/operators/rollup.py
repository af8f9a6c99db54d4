"""All dashboard views of many selections from one grouped pass.

Every view of the dashboard is a sum of additive measures (counts, exact
decimal sums) over some key. One aggregate with two grouping sets collects
them at the finest grains the views need, (selection, corridor, payout method)
and (selection, delivery speed label), so the fact table is read twice in all:
once for each selection's anchor and once for this aggregate. Every view is then
rolled up from the small grain table. Exact sums roll up exactly, so each view
equals its direct computation bit for bit.

The speed label is kept out of the lane grain because junk labels are unbounded;
the two grouping sets keep the grain table no larger than lanes plus labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_sum, pct, rnd
from corridorlens.operators.kpis import ranked, settled
from corridorlens.operators.periods import in_last, in_prior, with_anchor

BY = ("request_id",)
LANE_SET = 1  # grouping_id of (request_id, corridor, payout_method): delivery_speed_label rolled away
SPEED_SET = 6  # grouping_id of (request_id, delivery_speed_label): corridor and payout_method rolled away

MEASURES = ("rows", "dropped", "failed", "completed", "settled_n", "settled_sum", "n0", "sum0", "n1", "sum1", "initiated_last")


def selection_grain(pairs: DataFrame, broadcast_groups: bool) -> DataFrame:
    """Additive measures of the selection pairs at lane grain and at speed-label grain."""
    anchored = with_anchor(pairs, BY, broadcast_groups)
    amount = F.col("amount_usd")
    grouped = anchored.groupingSets(
        [["request_id", "corridor", "payout_method"], ["request_id", "delivery_speed_label"]],
        "request_id",
        "corridor",
        "payout_method",
        "delivery_speed_label",
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("is_dropped_off")).alias("dropped"),
        count_where(F.col("is_failed")).alias("failed"),
        count_where(F.col("is_completed")).alias("completed"),
        count_where(settled()).alias("settled_n"),
        exact_sum(F.when(settled(), amount)).alias("settled_sum"),
        count_where(settled() & in_prior()).alias("n0"),
        exact_sum(F.when(settled() & in_prior(), amount)).alias("sum0"),
        count_where(settled() & in_last()).alias("n1"),
        exact_sum(F.when(settled() & in_last(), amount)).alias("sum1"),
        count_where(in_last()).alias("initiated_last"),
        F.grouping_id().alias("_set"),
    )


def _sum(grain: DataFrame, keys: tuple[str, ...], grain_set: int) -> DataFrame:
    rows = grain.where(F.col("_set") == grain_set)
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def headline(grain: DataFrame, selections: DataFrame) -> DataFrame:
    per = _sum(grain, BY, LANE_SET).select(
        "request_id",
        F.col("rows").alias("total"),
        "completed",
        "failed",
        pct(F.col("completed"), F.col("rows")).alias("completed_pct"),
        pct(F.col("failed"), F.col("rows")).alias("failed_pct"),
        rnd(_mean("settled_sum", "settled_n"), 2).alias("atv_usd"),
    )
    out = selections.select("request_id").join(per, on="request_id", how="left")
    return out.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "completed", "failed")],
        "completed_pct",
        "failed_pct",
        "atv_usd",
    ).orderBy("request_id")


def dropoff(grain: DataFrame) -> DataFrame:
    per = _sum(grain, (*BY, "corridor"), LANE_SET)
    return per.select(
        *BY,
        "corridor",
        F.col("rows").alias("total_transactions"),
        F.col("dropped").alias("dropped_off"),
        pct(F.col("dropped"), F.col("rows")).alias("dropoff_rate_pct"),
    ).orderBy(*BY, F.desc("dropoff_rate_pct"), "corridor")


def atv_by_method(grain: DataFrame) -> DataFrame:
    per = _sum(grain, (*BY, "payout_method"), LANE_SET).where(F.col("settled_n") > 0)
    return per.select(
        *BY,
        "payout_method",
        F.col("settled_n").alias("completed_count"),
        rnd(_mean("settled_sum", "settled_n"), 2).alias("atv_usd"),
    ).orderBy(*BY, "atv_usd", "payout_method")


def failure_rates(grain: DataFrame) -> DataFrame:
    per = grain.where(F.col("_set") == LANE_SET)
    return per.select(
        *BY,
        "corridor",
        "payout_method",
        F.col("rows").alias("total"),
        "failed",
        pct(F.col("failed"), F.col("rows")).alias("failure_rate_pct"),
    ).orderBy(*BY, F.desc("failure_rate_pct"), "corridor", "payout_method")


def speed_profile(grain: DataFrame) -> DataFrame:
    per = grain.where(F.col("_set") == SPEED_SET)
    return per.select(
        *BY,
        "delivery_speed_label",
        pct(F.col("failed"), F.col("rows")).alias("failure_rate_pct"),
        rnd(_mean("settled_sum", "settled_n"), 2).alias("atv_usd"),
        F.col("rows").alias("count"),
    ).orderBy(*BY, F.desc("failure_rate_pct"), "delivery_speed_label")


def _with_change(df: DataFrame) -> DataFrame:
    prior, last = _mean("sum0", "n0"), _mean("sum1", "n1")
    out = df.withColumns({"_prior": prior, "_last": last}).where(
        F.col("_prior").isNotNull() & F.col("_last").isNotNull()
    )
    return out.withColumn("_change", F.try_divide(F.col("_last") - F.col("_prior"), F.col("_prior")) * F.lit(100.0))


def trend(grain: DataFrame) -> DataFrame:
    per = _with_change(_sum(grain, (*BY, "corridor"), LANE_SET))
    return per.select(
        *BY,
        "corridor",
        rnd(F.col("_prior"), 2).alias("atv_prior_30d"),
        rnd(F.col("_last"), 2).alias("atv_last_30d"),
        rnd(F.col("_change"), 1).alias("atv_change_pct"),
    ).orderBy(*BY, "atv_change_pct", "corridor")


def top_lanes(grain: DataFrame, selections: DataFrame, broadcast_groups: bool) -> DataFrame:
    lanes = _with_change(grain.where(F.col("_set") == LANE_SET)).withColumn(
        "failure_rate_pct", pct(F.col("failed"), F.col("rows"))
    )
    risk = (
        F.abs(F.least(F.col("_change"), F.lit(0.0)))
        * F.col("initiated_last")
        * (F.lit(1.0) + F.col("failure_rate_pct") / F.lit(100.0))
    )
    recoverable = F.greatest(F.col("_prior") - F.col("_last"), F.lit(0.0)) * F.col("n1")
    scores = lanes.select(
        *BY,
        "corridor",
        "payout_method",
        F.col("n1").alias("volume"),
        rnd(F.col("_change"), 1).alias("atv_change_pct"),
        "failure_rate_pct",
        rnd(risk, 0).alias("risk_score"),
        rnd(recoverable, 0).alias("est_recoverable_monthly_usd"),
    )
    limits = selections.select("request_id", "top_n")
    scores = scores.join(F.broadcast(limits) if broadcast_groups else limits, on="request_id", how="inner")
    order = [F.desc("risk_score"), F.asc("corridor"), F.asc("payout_method")]
    return ranked(scores, order, F.col("top_n"), BY).drop("top_n")
