"""Continuous pickup of CSV files landing in a folder.

A file stream over the folder's listing (binary-file source, content not read)
announces new files; each micro-batch reads the lines of just those files with
the text source, gives every file its verdict and loads the rows of accepted
files. The stream's checkpoint remembers which files were processed, and each
batch writes its verdicts and rows to folders named by batch id, so a replayed
batch overwrites its own output: every file gets exactly one verdict and its
rows are loaded once, across any number of stops and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corridorlens.plans.common import materialize
from corridorlens.sources import csv_files, csv_lines

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass
class LandingPaths:
    """Folders of one landing stream under a shared root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def verdicts(self) -> str:
        return f"{self.root.rstrip('/')}/verdicts"

    @property
    def rows(self) -> str:
        return f"{self.root.rstrip('/')}/rows"


def start_landing_stream(
    spark: SparkSession,
    folder: str,
    paths: LandingPaths,
    glob: str = "*.csv",
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start picking up files landing in ``folder``; file names are kept relative to it."""
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
        .select("path", "length", "modificationTime")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch holds at most max_files_per_trigger paths: read just those files.
        files = [r.path for r in batch.select("path").collect()]
        if not files:
            return
        listed = batch.select(
            csv_files.relative_name(F.col("path"), folder).alias("file_name"),
            F.col("length").alias("byte_size"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        )
        located = materialize(spark, csv_files.located_lines(spark, files, "*", folder), f"landing-{batch_id}")
        _load(csv_files.number_lines(located), listed, paths, str(batch_id))

    writer = listing.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _load(lines: DataFrame, listed: DataFrame, paths: LandingPaths, batch: str) -> None:
    """Record the verdicts of these files and load the accepted ones, in folders named by batch."""
    csv_lines.file_verdicts(lines, listed).drop("header").write.mode("overwrite").parquet(f"{paths.verdicts}/batch={batch}")
    csv_lines.ingest_csv_lines(lines, listed).write.mode("overwrite").parquet(f"{paths.rows}/batch={batch}")


def start_listed_stream(listing: DataFrame, lines: DataFrame, paths: LandingPaths) -> StreamingQuery:
    """Process files as their entries arrive in ``listing``; vanished and empty files get a verdict, too.

    ``lines`` is the table of all lines, read anew for the files of each batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        _load(lines.join(batch.select("file_name"), "file_name", "left_semi"), batch, paths, f"listed-{batch_id}")

    writer = listing.writeStream.foreachBatch(process).option("checkpointLocation", f"{paths.checkpoint}/listed")
    return writer.trigger(availableNow=True).start()


def start_unlisted_stream(arriving: DataFrame, lines: DataFrame, listing: DataFrame, paths: LandingPaths) -> StreamingQuery:
    """Process files of the line stream ``arriving`` that the listing lacks, each in the first batch that shows it."""
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("file_name").distinct().join(listing, "file_name", "left_anti")
        done = spark.createDataFrame([], "file_name string, batch string")
        if batch_id:
            done = spark.read.parquet(paths.verdicts).select("file_name", F.col("batch").cast("string"))
        done = done.where(F.col("batch") != f"unlisted-{batch_id}")
        new = materialize(spark, names.join(done, "file_name", "left_anti"), f"unlisted-{batch_id}")
        found = lines.join(new, "file_name", "left_semi")
        _load(found, listing.where("false"), paths, f"unlisted-{batch_id}")

    writer = arriving.select("file_name").writeStream.foreachBatch(process)
    return writer.option("checkpointLocation", f"{paths.checkpoint}/unlisted").trigger(availableNow=True).start()


def read_loaded_rows(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Every row loaded so far."""
    return spark.read.parquet(paths.rows).drop("batch")


def read_verdicts(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Every verdict recorded so far, one per file."""
    return spark.read.parquet(paths.verdicts).drop("batch")
