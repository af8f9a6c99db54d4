"""Thirty-day period comparisons anchored in the data.

The anchor is the latest initiation among settled transfers (completed, valid
amount) of the input: not the wall clock, not cut to a day, and recomputed for
every filtered slice. The last period starts exactly 30 days before the anchor
and the prior period 30 days before that, time of day kept.

For a whole table the anchor is a scalar subquery, computed once and inlined.
For many slices at once (``by`` non-empty) it is a per-group aggregate joined
back by the group key; the caller says whether the number of groups is bounded
so that the join may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_mean, pct, rnd
from corridorlens.operators.kpis import ranked, settled

PERIOD_DAYS = 30


def anchor_column(facts: DataFrame) -> Column:
    """Scalar subquery: latest initiation among settled rows of ``facts`` (null if none)."""
    return facts.where(settled()).agg(F.max("initiated_at")).scalar()


def with_anchor(facts: DataFrame, by: Sequence[str] = (), broadcast_groups: bool = False) -> DataFrame:
    """Add ``_anchor``, ``_last_start`` and ``_prior_start`` to every row of ``facts``."""
    if by:
        anchors = facts.where(settled()).groupBy(*by).agg(F.max("initiated_at").alias("_anchor"))
        if broadcast_groups:
            anchors = F.broadcast(anchors)
        out = facts.join(anchors, on=list(by), how="left")
    else:
        out = facts.withColumn("_anchor", anchor_column(facts))
    return out.withColumns(
        {
            "_last_start": F.col("_anchor") - F.expr(f"INTERVAL {PERIOD_DAYS} DAYS"),
            "_prior_start": F.col("_anchor") - F.expr(f"INTERVAL {2 * PERIOD_DAYS} DAYS"),
        }
    )


def in_last() -> Column:
    """Initiated on or after the start of the last period (rows after the anchor included)."""
    return F.coalesce(F.col("initiated_at") >= F.col("_last_start"), F.lit(False))


def in_prior() -> Column:
    """Initiated in the 30 days before the last period."""
    ts = F.col("initiated_at")
    return F.coalesce((ts >= F.col("_prior_start")) & (ts < F.col("_last_start")), F.lit(False))


def trend_anchor(facts: DataFrame) -> DataFrame:
    """One row: the anchor and the starts of the last and prior periods (all null without history)."""
    anchor = facts.where(settled()).agg(F.max("initiated_at").alias("anchor"))
    return anchor.select(
        "anchor",
        (F.col("anchor") - F.expr(f"INTERVAL {PERIOD_DAYS} DAYS")).alias("last_start"),
        (F.col("anchor") - F.expr(f"INTERVAL {2 * PERIOD_DAYS} DAYS")).alias("prior_start"),
    )


def period_membership(facts: DataFrame) -> DataFrame:
    """Each transfer's comparison period: 'last', 'prior' or null, whatever its status or amount."""
    anchored = with_anchor(facts)
    period = F.when(in_last(), F.lit("last")).when(in_prior(), F.lit("prior"))
    return anchored.select("transaction_id", period.alias("period"))


def _period_means() -> list[Column]:
    """Counts and exact, unrounded means of settled amounts in each period."""
    amount = F.col("amount_usd")
    return [
        count_where(settled() & in_last()).alias("_last_n"),
        exact_mean(F.when(settled() & in_prior(), amount)).alias("_prior_mean"),
        exact_mean(F.when(settled() & in_last(), amount)).alias("_last_mean"),
    ]


def _with_change(df: DataFrame) -> DataFrame:
    """Change of the means in percent; groups lacking either are dropped."""
    out = df.where(F.col("_prior_mean").isNotNull() & F.col("_last_mean").isNotNull())
    change = F.try_divide(F.col("_last_mean") - F.col("_prior_mean"), F.col("_prior_mean")) * F.lit(100.0)
    return out.withColumn("_change", change)


def atv_trend_by_corridor(facts: DataFrame, by: Sequence[str] = (), broadcast_groups: bool = False) -> DataFrame:
    """ATV per corridor in the last 30 days against the 30 days before.

    Only corridors with settled rows in both periods appear; too little history
    gives an empty table, not an error.
    """
    anchored = with_anchor(facts.where(settled()), by, broadcast_groups)
    means = anchored.where(F.col("initiated_at") >= F.col("_prior_start")).groupBy(*by, "corridor").agg(
        *_period_means()
    )
    out = _with_change(means).select(
        *by,
        "corridor",
        rnd(F.col("_prior_mean"), 2).alias("atv_prior_30d"),
        rnd(F.col("_last_mean"), 2).alias("atv_last_30d"),
        rnd(F.col("_change"), 1).alias("atv_change_pct"),
    )
    return out.orderBy(*by, "atv_change_pct", "corridor")


def lane_risk_scores(facts: DataFrame, by: Sequence[str] = (), broadcast_groups: bool = False) -> DataFrame:
    """Revenue-risk score and recoverable monthly value per lane with history in both periods.

    One grouped pass computes, per lane: the failure rate over all rows (rounded
    to one decimal, as the failure table shows it), settled means of both
    periods, settled last-period volume, and the number of transfers initiated
    since the last period began, whatever their status or amount.

    risk_score = round(|min(change, 0)| * initiated_volume * (1 + failure_rate_pct / 100))
    est_recoverable_monthly_usd = round(max(prior mean - last mean, 0) * volume)
    """
    anchored = with_anchor(facts, by, broadcast_groups)
    lanes = anchored.groupBy(*by, "corridor", "payout_method").agg(
        F.count(F.lit(1)).alias("_total"),
        count_where(F.col("is_failed")).alias("_failed"),
        count_where(in_last()).alias("initiated_volume"),
        *_period_means(),
    )
    lanes = _with_change(lanes).withColumn("failure_rate_pct", pct(F.col("_failed"), F.col("_total")))
    risk = (
        F.abs(F.least(F.col("_change"), F.lit(0.0)))
        * F.col("initiated_volume")
        * (F.lit(1.0) + F.col("failure_rate_pct") / F.lit(100.0))
    )
    recoverable = F.greatest(F.col("_prior_mean") - F.col("_last_mean"), F.lit(0.0)) * F.col("_last_n")
    out = lanes.select(
        *by,
        "corridor",
        "payout_method",
        F.col("_last_n").alias("volume"),
        rnd(F.col("_change"), 1).alias("atv_change_pct"),
        "failure_rate_pct",
        "initiated_volume",
        rnd(risk, 0).alias("risk_score"),
        rnd(recoverable, 0).alias("est_recoverable_monthly_usd"),
    )
    return out.orderBy(*by, F.desc("risk_score"), "corridor", "payout_method")


def top_problem_lanes(
    facts: DataFrame,
    n: int | Column = 3,
    by: Sequence[str] = (),
    broadcast_groups: bool = False,
) -> DataFrame:
    """The ``n`` lanes with the highest risk score, ranked; a lane scoring 0 can appear."""
    scores = lane_risk_scores(facts, by, broadcast_groups).drop("initiated_volume")
    order = [F.desc("risk_score"), F.asc("corridor"), F.asc("payout_method")]
    return ranked(scores, order, n, by)
