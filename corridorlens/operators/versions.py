"""Every state a transfer's fact row has had, from the snapshot log.

A snapshot becomes a version when it is better than all snapshots of its id
received before it, or at the same moment. One id can hold a large share of the
log, or of a day, so its snapshots are compared within each received hour, against the
best of all earlier hours; only summaries of hours are ordered per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.numeric import exact_mean, pct, rnd
from corridorlens.functions.parse import wall_micros
from corridorlens.operators.clean import has_id, survivor_order
from corridorlens.operators.kpis import settled

HOUR = "_received_hour"
ID_HOUR = ("transaction_id", HOUR)
BEFORE = (Window.unboundedPreceding, -1)


def better_snapshots(raw: DataFrame) -> DataFrame:
    """Raw rows that replaced what was known of their transfer, with the hour they were received.

    Rows without an id take no part; exact copies count once.
    """
    hour = F.floor(wall_micros(F.col("received_at")) / 3.6e9)
    rows = raw.where(has_id()).withColumns(
        {HOUR: hour, "_key": F.struct(*survivor_order(("event_seq",)))}
    )
    tops = rows.groupBy(*ID_HOUR).agg(F.max("_key").alias("_top"))
    hours = Window.partitionBy("transaction_id").orderBy(HOUR).rowsBetween(*BEFORE)
    tops = tops.select(*ID_HOUR, F.max("_top").over(hours).alias("_earlier_hours"))
    # The best of one moment comes first, so the others of that moment cannot beat it.
    within = Window.partitionBy(*ID_HOUR).orderBy("received_at", F.desc("_key")).rowsBetween(*BEFORE)
    known = rows.withColumn("_same_hour", F.max("_key").over(within)).join(tops, on=list(ID_HOUR))
    beats = [F.col(c).isNull() | (F.col("_key") > F.col(c)) for c in ("_same_hour", "_earlier_hours")]
    return known.where(beats[0] & beats[1]).select(*raw.columns, HOUR)


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``version`` (from 1 by time), ``valid_from`` and ``valid_to`` to stored ``better_snapshots``."""
    hours = versions.groupBy(*ID_HOUR).agg(F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"))
    by_hour = Window.partitionBy("transaction_id").orderBy(HOUR)
    hours = hours.select(
        *ID_HOUR,
        F.coalesce(F.sum("_n").over(by_hour.rowsBetween(*BEFORE)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_hour).alias("_next_hour"),
    )
    within = Window.partitionBy(*ID_HOUR).orderBy("received_at")
    numbered = versions.withColumns(
        {"_place": F.row_number().over(within), "_next": F.lead("received_at").over(within)}
    ).join(hours, on=list(ID_HOUR))
    return numbered.withColumns(
        {
            "version": (F.col("_offset") + F.col("_place")).cast("int"),
            "valid_from": F.col("received_at"),
            "valid_to": F.coalesce("_next", "_next_hour"),
        }
    ).drop(HOUR, "_place", "_next", "_offset", "_next_hour", "received_at")


def daily_restatement(history: DataFrame) -> DataFrame:
    """Per initiation day: transfers, drop-off rate and ATV as known at its end, and as known now."""
    midnight = F.date_add("initiated_date", 1).cast("timestamp_ntz")
    final = F.col("valid_to").isNull()
    early = (F.col("valid_from") < midnight) & (final | (F.col("valid_to") >= midnight))

    def figures(name: str, known: Column) -> list[Column]:
        n = F.count_if(known)
        return [
            n.alias(f"{name}_transfers"),
            pct(F.count_if(known & F.col("is_dropped_off")), n).alias(f"{name}_dropoff_pct"),
            rnd(exact_mean(F.when(known & settled(), F.col("amount_usd"))), 2).alias(f"{name}_atv_usd"),
        ]

    dated = history.where(F.col("initiated_date").isNotNull() & (early | final))
    out = dated.groupBy("initiated_date").agg(*figures("early", early), *figures("final", final))
    columns = [f"{name}_{figure}" for figure in ("transfers", "dropoff_pct", "atv_usd") for name in ("early", "final")]
    return out.select("initiated_date", *columns).orderBy("initiated_date")
