"""First-time and repeat senders, and what senders do after a failed transfer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import count_where, exact_mean
from corridorlens.functions.parse import amount_is_valid

TRANSFER = ("started_at", "transfer_id", "amount_usd", "status")


def with_predecessor(transfers: DataFrame) -> DataFrame:
    """Transfers with their ``month`` and ``before``, the sender's transfer just before (null for the first).

    Rows without a sender or a start are left out. A sender's transfers are ordered
    within each month only, and months by their last transfers, so a sender with
    very many transfers isn't one task's work.
    """
    rows = transfers.where("sender is not null and started_at is not null")
    rows = rows.select("sender", *TRANSFER, F.trunc("started_at", "month").alias("month"))
    months = rows.groupBy("sender", "month").agg(F.max(F.struct(*TRANSFER)).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("sender").orderBy("month"))
    months = months.select("sender", "month", earlier.alias("earlier"))
    within = Window.partitionBy("sender", "month").orderBy("started_at", "transfer_id")
    linked = rows.withColumn("before", F.lag(F.struct(*TRANSFER)).over(within)).join(months, ["sender", "month"])
    return linked.withColumn("before", F.coalesce("before", "earlier")).drop("earlier")


def sender_segments(transfers: DataFrame) -> DataFrame:
    """Per month and segment: transfers, senders, failure rate, ATV, and how often the amount fell.

    ``transfers`` has sender, transfer_id, started_at, amount_usd and status. The
    segment is 'first' for a sender's first transfer, 'after_failure' if the one
    before failed, else 'repeat'. ``smaller_pct`` compares valid amounts with those
    of the transfer before. Nothing is rounded.
    """

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(count_where(part).cast("double"), count_where(whole).cast("double")) * 100.0

    before, amount = F.col("before"), F.col("amount_usd")
    segment = F.when(before.isNull(), "first").when(before["status"] == "failed", "after_failure").otherwise("repeat")
    valid = amount_is_valid(amount)
    comparable = valid & before.isNotNull() & amount_is_valid(before["amount_usd"])
    return (
        with_predecessor(transfers)
        .groupBy("month", segment.alias("segment"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("sender").alias("senders"),
            share(F.col("status") == "failed", F.lit(True)).alias("failure_rate_pct"),
            exact_mean(F.when(valid & (F.col("status") == "completed"), amount)).alias("atv_usd"),
            share(comparable & (amount < before["amount_usd"]), comparable).alias("smaller_pct"),
        )
        .orderBy("month", "segment")
    )
