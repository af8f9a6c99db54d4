"""Where transfers get stuck, when average transaction values shifted, and whether failures came first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.columns import LANE
from corridorlens.functions.numeric import exact_mean
from corridorlens.functions.parse import wall_micros
from corridorlens.operators.kpis import daily_corridor_atv, settled_amount

UNDER_WAY = ("initiated", "authorized", "in_transit")

# A transfer is overdue once it waits longer than this percentage of its lane's completed ones took.
OVERDUE_PERCENT = 99

# Fewest daily values on either side of a break.
MIN_PART_DAYS = 7

MAX_LAG_DAYS = 14


def lane_hour_limits(facts: DataFrame, percent: int = OVERDUE_PERCENT) -> DataFrame:
    """Per lane the least completion time that ``percent`` of its completed transfers do not exceed.

    The rank is first located among counts per whole hour, then among the times
    within that hour, so a busy lane is never sorted whole.
    """
    hours = F.col("time_to_completion_hours")
    timed = facts.where(hours.isNotNull()).select(*LANE, hours, F.floor(hours).alias("_hour"))
    by_hour = timed.groupBy(*LANE, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    lane = Window.partitionBy(*LANE)
    upto = lane.orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_n").over(lane)
    ranked = by_hour.select(
        *LANE, "_hour", "_n", F.sum("_n").over(upto).alias("_upto"), F.ceil(total * percent / 100).alias("_rank")
    )
    found = ranked.where("_rank <= _upto and _rank > _upto - _n").selectExpr(*LANE, "_hour", "_rank - (_upto - _n) as _rank")
    values = timed.join(found, on=[*LANE, "_hour"]).groupBy(*LANE, "_rank", hours).agg(F.count(F.lit(1)).alias("_n"))
    below = lane.orderBy(hours).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = values.withColumn("_upto", F.sum("_n").over(below)).where("_upto >= _rank")
    return reached.groupBy(*LANE).agg(F.min(hours).alias("limit_hours"))


def overdue_transfers(facts: DataFrame, now: Column) -> DataFrame:
    """Transfers under way at ``now`` for longer than their lane's limit, the longest waiting first."""
    waiting = (wall_micros(now) - wall_micros(F.col("initiated_at"))) / F.lit(1e6) / F.lit(3600.0)
    open_ones = facts.where(F.col("status").isin(*UNDER_WAY) & F.col("initiated_at").isNotNull())
    late = open_ones.withColumn("waiting_hours", waiting).join(lane_hour_limits(facts), on=list(LANE))
    return (
        late.where("waiting_hours > limit_hours")
        .select("transaction_id", *LANE, "status", "amount_usd", "waiting_hours", "limit_hours")
        .orderBy(F.desc("waiting_hours"), "transaction_id")
    )


def atv_break_date(facts: DataFrame, min_days: int = MIN_PART_DAYS) -> DataFrame:
    """Per corridor the day that best splits its daily ATVs into an earlier and a later level.

    The best split leaves the least squared differences from the means of its two
    parts; ``explained`` is the share of the spread it accounts for. Windows run over
    one row per corridor and day.
    """
    daily = daily_corridor_atv(facts, rounded=False).select("corridor", "initiated_date", F.col("atv_usd").alias("atv"))
    days = Window.partitionBy("corridor").orderBy("initiated_date")
    before, after = days.rowsBetween(Window.unboundedPreceding, -1), days.rowsBetween(0, Window.unboundedFollowing)
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    splits = daily.withColumns(
        {
            "_n1": F.count("atv").over(before),
            "_n2": F.count("atv").over(after),
            "atv_before": F.avg("atv").over(before),
            "atv_after": F.avg("atv").over(after),
            "_spread": F.var_pop("atv").over(whole) * F.count("atv").over(whole),
            "_equal": F.min("atv").over(whole) == F.max("atv").over(whole),
        }
    ).where((F.col("_n1") >= min_days) & (F.col("_n2") >= min_days) & ~F.col("_equal"))
    between = F.col("_n1") * F.col("_n2") / (F.col("_n1") + F.col("_n2")) * F.pow(F.col("atv_after") - F.col("atv_before"), 2)
    splits = splits.withColumn("explained", F.try_divide(between, F.col("_spread")))
    # Rounding lets splits that are equal but for the last bits tie, so that the earliest wins.
    best = Window.partitionBy("corridor").orderBy(F.desc(F.round("explained", 12)), "initiated_date")
    change = (F.col("atv_after") - F.col("atv_before")) / F.col("atv_before") * 100
    return (
        splits.withColumn("_place", F.row_number().over(best))
        .where("_place = 1")
        .select("corridor", F.col("initiated_date").alias("break_date"), "atv_before", "atv_after", change.alias("atv_change_pct"), "explained")
        .orderBy("corridor")
    )


def failure_before_atv_fall(facts: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Per corridor and lag in days: correlation of the failure rate with the ATV that many days later."""
    daily = facts.where(F.col("initiated_date").isNotNull()).groupBy("corridor", "initiated_date").agg(
        (F.count_if("is_failed") / F.count(F.lit(1))).alias("rate"), exact_mean(settled_amount()).alias("atv")
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    rates = daily.select("corridor", "rate", F.col("initiated_date").alias("_day"), lags)
    rates = rates.withColumn("initiated_date", F.date_add("_day", F.col("lag_days")))
    pairs = rates.join(daily.select("corridor", "initiated_date", "atv"), on=["corridor", "initiated_date"], how="left")
    rate, atv = F.when(F.col("atv").isNotNull(), F.col("rate")), F.col("atv")
    varied = (F.min(rate) < F.max(rate)) & (F.min(atv) < F.max(atv))
    corr = F.try_divide(F.covar_pop(rate, atv), F.sqrt(F.var_pop(rate)) * F.sqrt(F.var_pop(atv)))
    out = pairs.groupBy("corridor", "lag_days").agg(
        F.count(atv).alias("pairs"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr")
    )
    return out.orderBy("corridor", "lag_days")
