"""Continuous cleaning of the snapshot log with Structured Streaming.

The stream keeps, in Spark's state store, the best raw snapshot of every
transfer id seen so far (the same ``max`` over the survivor sort key as the
batch job, so the result is independent of batching). In update mode each
micro-batch emits only the ids whose state changed; a ``foreachBatch`` sink
writes them as one folder per batch id of a change log. A replayed batch after
a crash overwrites its own folder, so a restart neither loses nor repeats rows,
and late rows update their transfer whenever they arrive (there is no
watermark, so there is no cut-off).

The fact table is the latest change per id, cleaned: ``read_fact_table``.
Every ``compact_every`` batches the sink also writes a snapshot of the
surviving rows up to that batch; readers start from the newest snapshot and
add only the later change folders, so reading stays proportional to the table
plus recent changes rather than to the whole history. A snapshot is a pure
function of the changes up to its batch, so a replayed batch rewrites it
unchanged.
Live KPIs and quality counters are refreshed after each batch from that table
and the running counters kept by a second stateful query.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridorlens.functions.columns import RAW_TEXT_COLUMNS
from corridorlens.functions.parse import hour_of
from corridorlens.operators import kpis, quality
from corridorlens.operators.analysis import raw_corridor
from corridorlens.operators.clean import clean_snapshots, has_id, pick_survivors
from corridorlens.sources.tables import require_columns

def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_raw_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of the raw log in ``source_dir``."""
    raw = read_file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    return require_columns(raw, RAW_TEXT_COLUMNS, "raw transfer stream")


@dataclass
class StreamPaths:
    """Folders of one continuous cleaning job, all under one shared root."""

    root: str
    checkpoints: dict[str, str] = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.checkpoints = {
            name: f"{self.root}/checkpoints/{name}" for name in ("facts", "counters", "arrivals", "transfers")
        }

    @property
    def changes(self) -> str:
        return f"{self.root}/fact_changes"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/fact_snapshots"

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def transfers(self) -> str:
        return f"{self.root}/arrival_transfers"

    def live(self, name: str) -> str:
        return f"{self.root}/live/{name}"


def _write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")


def _read_log(spark: SparkSession, base: str) -> DataFrame | None:
    """All batches of a change log, or None before the first batch was written."""
    try:
        return spark.read.parquet(base)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_change_stream(
    spark: SparkSession, paths: StreamPaths, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the change log of the fact table: raw surviving rows, at most one per id and batch.

    ``schema`` is that of the raw stream. The log may still be empty. A replayed
    batch replaces its files, so files that have gone by the time they are read are
    skipped; their rows arrive with the new files.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{paths.changes}/batch=-1")
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths.changes)


def _newest_snapshot(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> int | None:
    """Batch number of the newest snapshot (at most ``upto`` if given), or None."""
    snaps = _read_log(spark, paths.snapshots)
    if snaps is None:
        return None
    if upto is not None:
        snaps = snaps.where(F.col("upto") <= upto)
    return snaps.select(F.max("upto")).first()[0]


def current_survivors(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> DataFrame | None:
    """Raw surviving row per id from the newest snapshot and the change batches after it (up to ``upto``)."""
    changes = _read_log(spark, paths.changes)
    if changes is None:
        return None
    base = _newest_snapshot(spark, paths, upto)
    if base is not None:
        changes = changes.where(F.col("batch") > base)
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    rows = changes.drop("batch")
    if base is not None:
        rows = spark.read.parquet(f"{paths.snapshots}/upto={base}").unionByName(rows)
    return pick_survivors(rows)


def read_fact_table(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """The current fact table of a continuous cleaning job: latest state per id, cleaned."""
    survivors = current_survivors(spark, paths)
    return None if survivors is None else clean_snapshots(survivors)


LiveView = Callable[[DataFrame], DataFrame]

# KPIs that can be kept live from the fact table.
LIVE_VIEWS: dict[str, LiveView] = {
    "dropoff_rate_by_corridor": kpis.dropoff_rate_by_corridor,
    "headline_kpis": kpis.headline_kpis,
}


def start_fact_stream(
    raw: DataFrame,
    paths: StreamPaths,
    live_views: tuple[str, ...] = (),
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the stateful query that keeps the fact table current.

    With ``live_views`` the named KPIs are recomputed from the fact table after
    each batch and written to ``paths.live(name)``. Every ``compact_every``
    batches a snapshot of the surviving rows is written.
    """
    best = pick_survivors(raw)
    spark = raw.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.changes, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshot = current_survivors(spark, paths, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{paths.snapshots}/upto={batch_id}")
        if live_views:
            facts = read_fact_table(spark, paths)
            for name in live_views:
                LIVE_VIEWS[name](facts).write.mode("overwrite").parquet(paths.live(name))

    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", paths.checkpoints["facts"])
        .queryName(f"facts-{os.path.basename(paths.root)}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_counter_stream(raw: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Start the running raw-row counters (rows loaded, invalid amounts, missing ids).

    A global streaming aggregate: its state is the running totals, so every
    row, copies included, is counted exactly once across restarts.
    """
    counters = quality.raw_quality_aggregates(raw)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.counters)

    writer = (
        counters.writeStream.outputMode("complete")
        .foreachBatch(save)
        .option("checkpointLocation", paths.checkpoints["counters"])
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quality_from_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Quality counters of everything consumed so far, as the batch job reports them."""
    facts = read_fact_table(spark, paths)
    return quality.quality_counts_from(spark.read.parquet(paths.counters), facts)


def _arrival_keys(raw: DataFrame) -> DataFrame:
    return raw.select(
        raw_corridor().alias("corridor"),
        hour_of(F.col("received_at")).alias("hour"),
        "transaction_id",
        has_id().alias("_has_id"),
    )


def start_arrival_streams(
    raw: DataFrame, paths: StreamPaths, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the arrival monitor: snapshots and distinct transfers per corridor and received hour.

    Two stateful queries: a running count of snapshots, and a deduplication of
    (corridor, hour, id) followed by a running count of transfers. Neither has
    a watermark, so a row counts however late it arrives.
    """
    keys = _arrival_keys(raw)
    snapshots = keys.groupBy("corridor", "hour").agg(F.count(F.lit(1)).alias("snapshots"))
    transfers = (
        keys.where("_has_id")
        .dropDuplicates(["corridor", "hour", "transaction_id"])
        .groupBy("corridor", "hour")
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    started = []
    for df, base, name in ((snapshots, paths.arrivals, "arrivals"), (transfers, paths.transfers, "transfers")):

        def save(batch: DataFrame, batch_id: int, base: str = base) -> None:
            _write_batch(batch, base, batch_id)

        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(save)
            .option("checkpointLocation", paths.checkpoints[name])
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        started.append(writer.start())
    return started[0], started[1]


def read_arrivals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current arrival counts: the latest running count per (corridor, hour)."""
    snaps = _read_log(spark, paths.arrivals)
    ids = _read_log(spark, paths.transfers)
    latest_snaps = snaps.groupBy("corridor", "hour").agg(F.max("snapshots").alias("snapshots"))
    if ids is None:
        return latest_snaps.withColumn("transfers", F.lit(0).cast("bigint"))
    latest_ids = ids.groupBy("corridor", "hour").agg(F.max("transfers").alias("transfers"))
    out = latest_snaps.join(latest_ids, on=["corridor", "hour"], how="left")
    return out.select(
        "corridor", "hour", "snapshots", F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers")
    ).orderBy("corridor", "hour")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has consumed all available input (trigger availableNow)."""
    for q in queries:
        q.awaitTermination()
