"""What a fall in transaction value or a high failure rate is really due to: weekdays, like transfers compared, segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_sum
from corridorlens.operators.kpis import daily_corridor_atv, settled
from corridorlens.operators.periods import in_last, in_prior, with_anchor

# Attributes that segments are made of.
SEGMENT_ATTRIBUTES = ("channel", "delivery_speed_label", "payout_method", "receive_country", "send_country")

# A segment stands out if it holds this share of either period's transfers and fell by so many points more than all.
SEGMENT_PERCENT = 1
SEGMENT_POINTS = 10

STRATUM = ("corridor", "_band")


def atv_without_weekday_effect(facts: DataFrame) -> DataFrame:
    """Daily ATV per corridor, its seven-day trend, and the ATV freed from the weekly rhythm.

    A weekday's effect is how far its days lie from the trend on average, less the
    mean of all seven. Days without settled transfers stay absent and leave the
    days around them without a trend; a corridor in which a weekday never has one
    gets no effects. Windows run over one row per corridor and day.
    """
    daily = daily_corridor_atv(facts, rounded=False).select("corridor", "initiated_date", F.col("atv_usd").alias("atv"))
    week = Window.partitionBy("corridor").orderBy(F.unix_date("initiated_date")).rangeBetween(-3, 3)
    trend = F.when(F.count("atv").over(week) == 7, F.avg("atv").over(week))
    daily = daily.withColumns({"trend": trend, "_weekday": F.weekday("initiated_date")})
    raw = daily.groupBy("corridor", "_weekday").agg(F.avg(F.col("atv") - F.col("trend")).alias("_raw"))
    corridor = Window.partitionBy("corridor")
    effect = F.when(F.count("_raw").over(corridor) == 7, F.col("_raw") - F.avg("_raw").over(corridor))
    effects = raw.select("corridor", "_weekday", effect.alias("weekday_effect"))
    adjusted = daily.join(effects, on=["corridor", "_weekday"]).withColumn("adjusted_atv", F.col("atv") - F.col("weekday_effect"))
    return adjusted.select("corridor", "initiated_date", "atv", "trend", "weekday_effect", "adjusted_atv").orderBy("corridor", "initiated_date")


def amount_band(amount: Column) -> Column:
    """The whole k with 2^k <= amount < 2^(k+1); the logarithm alone can miss at powers of two."""
    k = F.floor(F.log2(amount))
    return k + F.when(amount < F.pow(F.lit(2.0), k), -1).when(amount >= F.pow(F.lit(2.0), k + 1), 1).otherwise(0)


def speed_failure_odds(facts: DataFrame) -> DataFrame:
    """Per delivery speed label the odds ratio of failing, plain and among transfers alike in corridor and amount.

    The adjusted one is the Mantel-Haenszel ratio over strata of a corridor and a
    doubling of the amount. Above 1 means that the label fails more often.
    """
    rows = facts.where("amount_is_valid").withColumn("_band", amount_band(F.col("amount_usd")))
    cells = rows.groupBy(*STRATUM, "delivery_speed_label").agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("is_failed")).alias("_a"))
    strata = cells.groupBy(*STRATUM).agg(F.sum("_n").alias("_all"), F.sum("_a").alias("_failed"))
    b = F.col("_n") - F.col("_a")
    c = F.col("_failed") - F.col("_a")
    d = F.col("_all") - F.col("_n") - c
    labels = cells.join(strata, on=list(STRATUM)).groupBy("delivery_speed_label").agg(
        F.sum("_n").alias("transfers"),
        F.sum("_a").alias("_a"),
        F.sum(F.col("_a") * d / F.col("_all")).alias("_up"),
        F.sum(b * c / F.col("_all")).alias("_down"),
    )
    whole = cells.agg(F.sum("_n").alias("_total"), F.sum("_a").alias("_total_failed"))
    ok, others_failed = F.col("transfers") - F.col("_a"), F.col("_total_failed") - F.col("_a")
    others_ok = F.col("_total") - F.col("transfers") - others_failed
    plain = F.try_divide(F.col("_a").cast("double") * others_ok, ok.cast("double") * others_failed)
    return labels.crossJoin(F.broadcast(whole)).select(  # a single row
        "delivery_speed_label", "transfers", plain.alias("plain_odds_ratio"), F.try_divide("_up", "_down").alias("adjusted_odds_ratio")
    ).orderBy("delivery_speed_label")


def segment_sums(facts: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES) -> DataFrame:
    """Settled transfers and their amounts in both 30-day periods per combination of all ``attributes``."""
    known = facts.where(settled()).withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    amount = F.col("amount_usd")
    return with_anchor(known).groupBy(*attributes).agg(
        count_where(in_prior()).alias("_n0"),
        count_where(in_last()).alias("_n1"),
        exact_sum(F.when(in_prior(), amount)).alias("_s0"),
        exact_sum(F.when(in_last(), amount)).alias("_s1"),
    )


def atv_fall_segments(sums: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES) -> DataFrame:
    """The smallest combinations of attribute values in which ATV fell far more than overall, from stored ``segment_sums``.

    Of each combination that stands out, none made of only some of its conditions
    does. Values too rare to stand out, as no combination holds more transfers than
    its rarest value, are set aside first; few combinations are left to add up.
    """
    figures, rows = ("_n0", "_n1", "_s0", "_s1"), sums
    total = rows.agg(*(F.sum(c).alias(f"{c}_all") for c in figures))
    change = lambda suffix: (lambda last, prior: F.try_divide(last - prior, prior) * 100)(
        *(F.try_divide(F.col(f"_s{i}{suffix}").cast("double"), F.col(f"_n{i}{suffix}").cast("double")) for i in (1, 0))
    )
    common = [(F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") * 100 >= F.col(f"_n{i}_all") * SEGMENT_PERCENT) for i in (0, 1)]
    for attribute in attributes:
        values = rows.groupBy(attribute).agg(F.sum("_n0").alias("_n0"), F.sum("_n1").alias("_n1")).crossJoin(F.broadcast(total))
        values = values.where(common[0] & common[1]).select(F.col(attribute).alias("_value"))
        # At most a hundred values hold a hundredth each.
        rows = rows.join(F.broadcast(values), F.col(attribute) == F.col("_value"), "left").withColumn(attribute, F.col("_value")).drop("_value")
    condition = [F.when(F.col(a).isNotNull(), F.concat(F.lit(f"{a}="), F.col(a))) for a in attributes]
    sets = F.explode(_subsets(F.array_compact(F.array(*condition)))).alias("conditions")
    few = rows.groupBy(*attributes).agg(*(F.sum(c).alias(c) for c in figures))
    segments = few.select(sets, *figures).groupBy("conditions").agg(*(F.sum(c).alias(c) for c in figures)).crossJoin(F.broadcast(total))
    outstanding = segments.where(common[0] & common[1] & (change("") <= change("_all") - SEGMENT_POINTS)).select(
        "conditions", F.col("_n0").alias("settled_prior"), F.col("_n1").alias("settled_last"), change("").alias("atv_change_pct")
    )
    parts = outstanding.select("conditions", F.explode(_subsets(F.col("conditions"))).alias("_part")).where("_part != conditions")
    narrower = parts.join(outstanding.select(F.col("conditions").alias("_part")), on="_part").select("conditions").distinct()
    return outstanding.join(narrower, on="conditions", how="left_anti").orderBy("conditions")


def _subsets(items: Column) -> Column:
    """All non-empty subsets of a short array, in the order of its items."""
    start = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(items, start, lambda sets, item: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, item))))
    return F.filter(grown, lambda s: F.size(s) > 0)
