"""Live drop-off and headline KPIs, revised incrementally as better snapshots arrive.

The input is the change log of the continuous fact table
(``transfer_log.read_change_stream``), which holds at most one row per id and
batch however often an id was sent. For every transfer that a micro-batch
improves, the sink stores the sort key of its surviving snapshot and what that
counts for (its corridor, whether it completed, failed or settled, and its
settled amount), next to what the transfer counted for before. The totals of a
batch are those of the batch before it, plus the new contributions, minus the
ones they replace. Everything is written per batch id, so a replayed batch
rewrites the same versions, and a restart goes on from the stored ones.

All of it is joins and aggregates over whole micro-batches. Earlier contributions
are only searched for the transfers of the batch, and are brought together in a
snapshot now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridorlens.functions.numeric import pct, rnd
from corridorlens.functions.parse import amount_is_valid, parse_amount, parse_stage_time, wall_micros
from corridorlens.functions.status import status_rank
from corridorlens.operators.clean import has_id, normalized_category

KEY_FIELDS = ("rank", "undated", "initiated_us", "seq")
CONTRIBUTION = ("corridor", "completed", "failed", "settled", "amount_micros")
TOTALS_SCHEMA = (
    "corridor string, rows bigint, dropped_off bigint, completed bigint, failed bigint, settled bigint, "
    "settled_micros decimal(38,0)"
)

# Amounts are carried as whole micro-dollars (valid amounts have at most six
# decimals in the exact sums, and are at most 1,000,000).
MICROS = 1_000_000


def keyed_contributions(raw: DataFrame) -> DataFrame:
    """Per raw row with an id: the survivor sort key and the KPI contribution of that snapshot."""
    initiated = parse_stage_time(F.col("initiated_at"))
    status = normalized_category("status")
    amount = parse_amount(F.col("amount_usd"))
    settled = (status == F.lit("completed")) & amount_is_valid(amount)
    return raw.where(has_id()).select(
        "transaction_id",
        status_rank(status).cast("int").alias("rank"),
        initiated.isNull().alias("undated"),
        F.coalesce(wall_micros(initiated), F.lit(0)).alias("initiated_us"),
        F.col("event_seq").alias("seq"),
        F.concat(normalized_category("send_country"), F.lit(" -> "), normalized_category("receive_country")).alias(
            "corridor"
        ),
        (status == F.lit("completed")).alias("completed"),
        (status == F.lit("failed")).alias("failed"),
        settled.alias("settled"),
        F.when(settled, (amount.try_cast("decimal(38,6)") * F.lit(MICROS)).cast("long")).otherwise(F.lit(0)).alias(
            "amount_micros"
        ),
    )


def _best(rows: DataFrame) -> DataFrame:
    """One row per transfer: that of its best snapshot."""
    best = F.max(F.struct(*KEY_FIELDS, *CONTRIBUTION)).alias("best")
    return rows.groupBy("transaction_id").agg(best).select("transaction_id", "best.*")


def improvements(rows: DataFrame, counted: DataFrame | None) -> DataFrame:
    """The best of ``rows`` per transfer, if better than all ``counted`` ones, with the best of those as ``before`` (or null)."""
    best = _best(rows)
    if counted is None:
        counted = rows.limit(0)
    earlier = _best(counted.join(rows.select("transaction_id"), "transaction_id", "left_semi"))
    earlier = earlier.select("transaction_id", F.struct(*KEY_FIELDS, *CONTRIBUTION).alias("before"))
    better = F.struct(*KEY_FIELDS) > F.struct(*[f"before.{k}" for k in KEY_FIELDS])
    return best.join(earlier, "transaction_id", "left").where(F.col("before").isNull() | better)


def _counted_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What transfers counted for before ``batch_id``: the newest snapshot and the changes since (None before the first)."""
    changes = _all_versions(spark, f"{path}/changes")
    if changes is None:
        return None
    changes, last = changes.where(F.col("v") < batch_id), _latest_version(spark, f"{path}/snapshots", batch_id)
    kept = ("transaction_id", *KEY_FIELDS, *CONTRIBUTION)
    if last is None:
        return changes.select(*kept)
    return spark.read.parquet(f"{path}/snapshots/v={last}").unionByName(changes.where(F.col("v") > last).select(*kept))


def _signed_totals(deltas: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return deltas.groupBy("corridor").agg(
        F.sum(sign).alias("rows"),
        F.sum(F.when(~F.col("completed"), sign).otherwise(0)).alias("dropped_off"),
        F.sum(F.when(F.col("completed"), sign).otherwise(0)).alias("completed"),
        F.sum(F.when(F.col("failed"), sign).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("settled"), sign).otherwise(0)).alias("settled"),
        F.sum((sign * F.col("amount_micros")).cast("decimal(38,0)")).alias("settled_micros"),
    )


def start_live_kpi_stream(
    changes: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True, compact_every: int = 20
) -> StreamingQuery:
    """Keep running per-corridor totals current; version ``v`` holds the totals after batch ``v``.

    What each transfer counts for is kept next to ``totals_path``; every
    ``compact_every`` batches a snapshot of it is written.
    """
    spark, counted = changes.sparkSession, f"{totals_path.rstrip('/')}-counted"

    def accumulate(batch: DataFrame, batch_id: int) -> None:
        version = f"{counted}/changes/v={batch_id}"
        improvements(batch, _counted_before(spark, counted, batch_id)).write.mode("overwrite").parquet(version)
        improved = spark.read.parquet(version)
        replaced = improved.where("before is not null").select(F.lit(-1).alias("sign"), *[f"before.{c}" for c in CONTRIBUTION])
        deltas = _signed_totals(improved.select(F.lit(1).alias("sign"), *CONTRIBUTION).unionByName(replaced))
        previous = _totals_before(spark, totals_path, batch_id)
        both = deltas if previous is None else deltas.unionByName(previous)
        totals = both.groupBy("corridor").agg(
            *[F.sum(c).alias(c) for c in ("rows", "dropped_off", "completed", "failed", "settled", "settled_micros")]
        )
        totals.where(F.col("rows") != 0).write.mode("overwrite").parquet(f"{totals_path}/v={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            _best(_counted_before(spark, counted, batch_id + 1)).write.mode("overwrite").parquet(f"{counted}/snapshots/v={batch_id}")

    writer = keyed_contributions(changes).writeStream.foreachBatch(accumulate).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest version in a folder (older than ``before`` if given), from the folder listing."""
    versions = _all_versions(spark, path)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("v") < before)
    return versions.select(F.max("v")).first()[0]


def _totals_before(spark: SparkSession, totals_path: str, batch_id: int) -> DataFrame | None:
    """Totals of the latest version before ``batch_id`` (None before the first)."""
    last = _latest_version(spark, totals_path, batch_id)
    return None if last is None else spark.read.parquet(f"{totals_path}/v={last}")


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest per-corridor totals; no rows before the stream has seen any."""
    last = _latest_version(spark, totals_path)
    return spark.createDataFrame([], TOTALS_SCHEMA) if last is None else spark.read.parquet(f"{totals_path}/v={last}")


def live_dropoff(totals: DataFrame) -> DataFrame:
    """Drop-off rate per corridor from running totals."""
    return totals.select(
        "corridor",
        F.col("rows").cast("bigint").alias("total_transactions"),
        F.col("dropped_off").cast("bigint").alias("dropped_off"),
        pct(F.col("dropped_off"), F.col("rows")).alias("dropoff_rate_pct"),
    ).orderBy(F.desc("dropoff_rate_pct"), "corridor")


def live_headline(totals: DataFrame) -> DataFrame:
    """Headline figures from running totals (one row)."""
    sums = totals.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"),
        F.sum("settled").alias("_settled"),
        F.sum("settled_micros").alias("_micros"),
    )
    atv = F.try_divide((F.col("_micros").cast("decimal(38,6)") / F.lit(MICROS)).cast("double"), F.col("_settled").cast("double"))
    return sums.select(
        "total",
        "completed",
        "failed",
        pct(F.col("completed"), F.col("total")).alias("completed_pct"),
        pct(F.col("failed"), F.col("total")).alias("failed_pct"),
        rnd(atv, 2).alias("atv_usd"),
    )
