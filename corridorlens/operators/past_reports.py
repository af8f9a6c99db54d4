"""The corridor report as it stood at the end of every past day.

Fact versions are reduced to sums over the days on which they became known and
were replaced, and over stretches of initiation time that no period boundary
cuts. Reports are put together from these, so the work for one more day doesn't
grow with the number of transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import exact_sum, pct, rnd
from corridorlens.operators.kpis import settled
from corridorlens.operators.periods import PERIOD_DAYS

#: What is read of a version: where it belongs, and the days from which and until which it was known.
KNOWN = ("corridor", "initiated_at", "amount_usd", "is_dropped_off", "is_settled", "since", "until")


def known_days(history: DataFrame) -> DataFrame:
    """Versions that were known at the end of some day: of ``since``, and of all days before ``until`` (null: still known)."""
    days = {"since": F.to_date("valid_from"), "until": F.to_date("valid_to"), "is_settled": settled()}
    return history.withColumns(days).select(*KNOWN).where("until is null or since < until")


def past_totals(known: DataFrame, report_days: DataFrame) -> DataFrame:
    """(report_date, corridor, total, dropped) for every report day and corridor with transfers then."""
    dropped = F.col("is_dropped_off").cast("bigint")
    come = known.groupBy("corridor", F.col("since").alias("day")).agg(F.count("*").alias("n"), F.sum(dropped).alias("d"))
    gone = known.where("until is not null").groupBy("corridor", F.col("until").alias("day"))
    gone = gone.agg((-F.count("*")).alias("n"), (-F.sum(dropped)).alias("d"))
    steps = come.unionByName(gone).groupBy("corridor", "day").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    by_day = Window.partitionBy("corridor").orderBy("day")
    end = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.greatest("day", report_days.agg(F.max("report_date")).scalar()))
    spans = steps.select("corridor", F.sum("n").over(by_day).alias("total"), F.sum("d").over(by_day).alias("dropped"), "day", end.alias("end"))
    daily = spans.where("total > 0").withColumn("report_date", F.explode(F.sequence("day", "end"))).drop("day", "end")
    return daily.join(report_days, "report_date", "left_semi")


def past_anchors(known: DataFrame, report_days: DataFrame) -> DataFrame:
    """(report_date, last_start, prior_start, anchor): the period boundaries as they were at the end of every day."""
    spans = known.where("is_settled").groupBy("since", "until").agg(F.max("initiated_at").alias("anchor"))
    end = F.coalesce(F.date_sub("until", 1), F.greatest("since", report_days.agg(F.max("report_date")).scalar()))
    daily = spans.where("anchor is not null").select(F.explode(F.sequence("since", end)).alias("report_date"), "anchor")
    anchors = daily.groupBy("report_date").agg(F.max("anchor").alias("anchor")).join(report_days, "report_date", "left_semi")
    back = lambda periods: F.col("anchor") - F.expr(f"INTERVAL {periods * PERIOD_DAYS} DAYS")
    return anchors.withColumns({"last_start": back(1), "prior_start": back(2)})


def past_trends(known: DataFrame, anchors: DataFrame) -> DataFrame:
    """(report_date, corridor, atv_prior_30d, atv_last_30d, atv_change_pct) where a corridor had settled transfers in both periods.

    ``anchors`` has a row per day at most, so it is small and should be stored.
    """
    cuts = anchors.select(F.explode(F.array("last_start", "prior_start")).alias("cut"))
    cuts = cuts.groupBy(F.to_date("cut").alias("initiated_day")).agg(F.collect_set("cut").alias("cuts"))
    rows = known.where("is_settled and initiated_at is not null").withColumn("initiated_day", F.to_date("initiated_at"))
    stretch = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<timestamp_ntz>")), lambda cut: cut <= F.col("initiated_at")))
    sums = rows.join(cuts, "initiated_day", "left").groupBy("corridor", "initiated_day", stretch.alias("stretch"), "since", "until").agg(
        F.min("initiated_at").alias("at"), F.count("*").alias("n"), exact_sum(F.col("amount_usd")).alias("amount")
    )
    days = anchors.withColumn("initiated_day", F.explode(F.sequence(F.to_date("prior_start"), F.to_date("anchor"))))
    then = (F.col("since") <= F.col("report_date")) & (F.col("until").isNull() | (F.col("report_date") < F.col("until")))
    seen = sums.join(days, "initiated_day").where(then & (F.col("at") >= F.col("prior_start")))
    last = F.col("at") >= F.col("last_start")
    mean = lambda rows: F.try_divide(F.sum(F.when(rows, F.col("amount"))).cast("double"), F.sum(F.when(rows, F.col("n"))).cast("double"))
    means = seen.groupBy("report_date", "corridor").agg(mean(~last).alias("prior"), mean(last).alias("last"))
    change = F.try_divide(F.col("last") - F.col("prior"), F.col("prior")) * F.lit(100.0)
    return means.where("prior is not null and last is not null").select(
        "report_date",
        "corridor",
        rnd(F.col("prior"), 2).alias("atv_prior_30d"),
        rnd(F.col("last"), 2).alias("atv_last_30d"),
        rnd(change, 1).alias("atv_change_pct"),
    )


def past_corridor_reports(totals: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per report day and corridor: transfers, drop-off rate, and the ATV trend if there was one."""
    rate = pct(F.col("dropped"), F.col("total")).alias("dropoff_rate_pct")
    shown = totals.select("report_date", "corridor", F.col("total").alias("total_transactions"), rate)
    return shown.join(trends, ["report_date", "corridor"], "left").orderBy("report_date", "corridor")
