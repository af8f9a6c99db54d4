"""KPI tables over a transfer fact table.

Every function is a lazy grouped aggregate. ``by`` names extra grouping
columns: empty for a whole table, ``("request_id",)`` for many saved dashboard
selections computed in one pass (see ``operators.slices``). Results are returned
in their intended order where one exists; ordering keys include the group keys
so ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_mean, exact_sum, pct, rnd

MICROSECONDS_PER_HOUR = 3.6e9


def settled() -> Column:
    """Completed transfers with a valid amount: the population behind every ATV."""
    return F.col("is_completed") & F.col("amount_is_valid")


def settled_amount() -> Column:
    """The amount of a settled row, null for every other row."""
    return F.when(settled(), F.col("amount_usd"))


def dropoff_rate_by_corridor(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of transfers per corridor that never completed (failed, pending, cancelled, unknown)."""
    out = facts.groupBy(*by, "corridor").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(F.col("is_dropped_off")).alias("dropped_off"),
    )
    out = out.withColumn("dropoff_rate_pct", pct(F.col("dropped_off"), F.col("total_transactions")))
    return out.orderBy(*by, F.desc("dropoff_rate_pct"), "corridor")


def atv_by_payout_method(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ATV of settled transfers per payout method; methods without one are absent."""
    out = (
        facts.where(settled())
        .groupBy(*by, "payout_method")
        .agg(
            F.count(F.lit(1)).alias("completed_count"),
            rnd(exact_mean(F.col("amount_usd")), 2).alias("atv_usd"),
        )
    )
    return out.orderBy(*by, "atv_usd", "payout_method")


def failure_rate_by_lane(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Failure rate per corridor and payout method over all transfers."""
    out = facts.groupBy(*by, "corridor", "payout_method").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("is_failed")).alias("failed"),
    )
    out = out.withColumn("failure_rate_pct", pct(F.col("failed"), F.col("total")))
    return out.orderBy(*by, F.desc("failure_rate_pct"), "corridor", "payout_method")


def ranked(df: DataFrame, order: Sequence[Column], n: Column | int, by: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows of ``df`` by ``order`` within each ``by`` group, with ``rank`` 1..n first."""
    if not by and isinstance(n, int):
        top = df.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
            "rank", *df.columns
        ).orderBy("rank")
    window = Window.partitionBy(*by).orderBy(*order)
    limit = n if isinstance(n, Column) else F.lit(n)
    out = df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= limit)
    rest = [c for c in df.columns if c not in by]
    return out.select(*by, "rank", *rest).orderBy(*by, "rank")


def worst_failing_lanes(facts: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` lanes that fail most often, ranked 1..n."""
    rates = failure_rate_by_lane(facts, by)
    order = [F.desc("failure_rate_pct"), F.asc("corridor"), F.asc("payout_method")]
    return ranked(rates, order, n, by)


def speed_failure_profile(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Failure rate over all rows and ATV over settled rows, per delivery speed label."""
    out = facts.groupBy(*by, "delivery_speed_label").agg(
        pct(count_where(F.col("is_failed")), F.count(F.lit(1))).alias("failure_rate_pct"),
        rnd(exact_mean(settled_amount()), 2).alias("atv_usd"),
        F.count(F.lit(1)).alias("count"),
    )
    return out.orderBy(*by, F.desc("failure_rate_pct"), "delivery_speed_label")


def headline_aggregates() -> list[Column]:
    """Aggregates of the dashboard headline: counts, shares and overall ATV."""
    total = F.count(F.lit(1))
    completed = count_where(F.col("is_completed"))
    failed = count_where(F.col("is_failed"))
    return [
        total.alias("total"),
        completed.alias("completed"),
        failed.alias("failed"),
        pct(completed, total).alias("completed_pct"),
        pct(failed, total).alias("failed_pct"),
        rnd(exact_mean(settled_amount()), 2).alias("atv_usd"),
    ]


def headline_kpis(facts: DataFrame) -> DataFrame:
    """One row: total, completed and failed transfers, their shares, and overall ATV."""
    return facts.agg(*headline_aggregates())


def lifecycle_funnel(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transfers per corridor by last lifecycle stage, with the stage's share of the corridor."""
    counts = facts.groupBy(*by, "corridor", "lifecycle_stage").agg(F.count(F.lit(1)).alias("transfers"))
    corridor_total = F.sum("transfers").over(Window.partitionBy(*by, "corridor"))
    out = counts.withColumn("share_pct", pct(F.col("transfers"), corridor_total))
    return out.orderBy(*by, "corridor", "lifecycle_stage")


def completion_time_by_lane(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, least and greatest completion hours per lane over timed completions.

    The mean divides an exact sum of whole microseconds, so it does not depend on the order of rows.
    """
    hours = F.col("time_to_completion_hours")
    microseconds = F.sum(F.rint(hours * MICROSECONDS_PER_HOUR).cast("decimal(20,0)"))
    out = (
        facts.where(hours.isNotNull())
        .groupBy(*by, "corridor", "payout_method")
        .agg(
            F.count(F.lit(1)).alias("completed_timed"),
            (microseconds.cast("double") / 1e6 / F.count(hours) / 3600).alias("mean_hours"),
            F.min(hours).alias("min_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
    return out.orderBy(*by, "corridor", "payout_method")


def daily_corridor_atv(facts: DataFrame, rounded: bool = True) -> DataFrame:
    """Settled count, value and ATV per corridor and initiation day.

    With ``rounded`` false the value and ATV are the exact, unrounded figures.
    """
    amount = F.col("amount_usd")
    day = facts.where(settled() & F.col("initiated_date").isNotNull()).groupBy("corridor", "initiated_date")
    value = exact_sum(amount).cast("double")
    atv = exact_mean(amount)
    out = day.agg(
        F.count(F.lit(1)).alias("settled"),
        (rnd(value, 2) if rounded else value).alias("value_usd"),
        (rnd(atv, 2) if rounded else atv).alias("atv_usd"),
    )
    return out.orderBy("corridor", "initiated_date")


def speed_amount_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of amount with failure (1 or 0) per delivery speed label.

    Over rows with a valid, finite amount. Null when fewer than two rows or when
    either side is constant. Computed as the population covariance over the
    product of the population standard deviations, with a guarded division,
    so a constant side gives null rather than a division error.
    """
    amount = F.col("amount_usd")
    rows = facts.where(F.col("amount_is_valid") & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf"))))
    failed = F.col("is_failed").cast("double")
    n = F.count(F.lit(1))
    spread = F.sqrt(F.var_pop(amount) * F.var_pop(failed))
    corr = F.when(
        (n >= 2) & (F.var_pop(amount) > 0) & (F.var_pop(failed) > 0),
        F.try_divide(F.covar_pop(amount, failed), spread),
    )
    out = rows.groupBy("delivery_speed_label").agg(n.alias("n"), corr.alias("corr"))
    return out.orderBy("delivery_speed_label")


def corridor_weekly_kpis(facts: DataFrame) -> DataFrame:
    """Per corridor and initiation week (weeks start on Monday): volume, drop-off, failure and ATV.

    Transfers without an initiation time belong to no week.
    """
    week = F.trunc(F.to_date(F.col("initiated_at")), "week")
    total = F.count(F.lit(1))
    dropped = count_where(F.col("is_dropped_off"))
    failed = count_where(F.col("is_failed"))
    out = (
        facts.where(F.col("initiated_at").isNotNull())
        .groupBy("corridor", week.alias("week_start"))
        .agg(
            total.alias("transfers"),
            dropped.alias("dropped_off"),
            failed.alias("failed"),
            pct(dropped, total).alias("dropoff_rate_pct"),
            pct(failed, total).alias("failure_rate_pct"),
            count_where(settled()).alias("settled"),
            rnd(exact_mean(settled_amount()), 2).alias("atv_usd"),
        )
    )
    return out.orderBy("corridor", "week_start")
