"""Deeper analyses: sketches, quantiles, daily trends and anomaly flags.

The approximate figures use Spark's built-in sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), whose state is merged across
partitions, so they cost one pass and a small shuffle however skewed the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.operators.clean import has_id, normalized_category
from corridorlens.operators.kpis import daily_corridor_atv, settled
from corridorlens.operators.periods import in_last, in_prior, with_anchor

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
ANOMALY_Z = 3.0


def raw_corridor() -> F.Column:
    """Corridor of a raw snapshot from its normalized countries."""
    return F.concat(normalized_category("send_country"), F.lit(" -> "), normalized_category("receive_country"))


def approx_distinct_ids_by_corridor(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact raw rows and estimated distinct transfer ids per corridor of the raw log."""
    ids = F.when(has_id(), F.col("transaction_id"))
    out = raw.groupBy(raw_corridor().alias("corridor")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(ids, rsd).cast("double").alias("distinct_ids"),
    )
    return out.orderBy("corridor")


def approx_completion_hours_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile completion hours per payout method."""
    hours = F.col("time_to_completion_hours")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    out = (
        facts.where(hours.isNotNull())
        .groupBy("payout_method")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "payout_method", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    ).orderBy("payout_method")


def approx_amount_quantiles_by_corridor(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile settled amount per corridor in each 30-day period."""
    anchored = with_anchor(facts.where(settled()))
    period = F.when(in_last(), F.lit("last")).when(in_prior(), F.lit("prior"))
    rows = anchored.withColumn("period", period).where(F.col("period").isNotNull())
    q = F.percentile_approx(F.col("amount_usd"), [0.5, 0.95], accuracy)
    out = rows.groupBy("corridor", "period").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "corridor", "period", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    ).orderBy("corridor", "period")


def daily_atv_anomalies(
    facts: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_days: int = MIN_BASELINE_DAYS,
    threshold: float = ANOMALY_Z,
) -> DataFrame:
    """Corridor days whose ATV departs from the corridor's trailing baseline.

    The baseline of a day is the daily ATVs of the same corridor on the
    ``baseline_days`` calendar days before it (those that have one). Days with
    at least ``min_days`` baseline values get a z-score; ``is_anomaly`` is
    |z| >= ``threshold``. The window runs over daily aggregates (one row per
    corridor and day), so a busy corridor adds no per-transfer work to it.
    """
    daily = daily_corridor_atv(facts, rounded=False).select("corridor", "initiated_date", F.col("atv_usd").alias("atv"))
    day_no = F.unix_date(F.col("initiated_date"))
    window = Window.partitionBy("corridor").orderBy(day_no).rangeBetween(-baseline_days, -1)
    with_base = daily.withColumns(
        {
            "baseline_days": F.count("atv").over(window).cast("int"),
            "baseline_mean": F.avg("atv").over(window),
            "baseline_sd": F.stddev_samp("atv").over(window),
        }
    ).where(F.col("baseline_days") >= min_days)
    z = F.when(F.col("baseline_sd") != 0, (F.col("atv") - F.col("baseline_mean")) / F.col("baseline_sd"))
    out = with_base.withColumn("z", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z")) >= F.lit(threshold), F.lit(False))
    )
    return out.select(
        "corridor", "initiated_date", "atv", "baseline_days", "baseline_mean", "baseline_sd", "z", "is_anomaly"
    ).orderBy("corridor", "initiated_date")
