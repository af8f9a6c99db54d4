"""A landing folder of real CSV files, read into the landing model of ``csv_lines``.

``landing_listing`` lists the files (name, byte size, modification time) with
the binary-file source without reading their content; zero-byte files are
listed too. ``landing_lines`` reads the lines with the text source, which splits
large files across tasks, and numbers them exactly: the lines of each file
split are counted, a running sum over the splits of a file gives each split's
first line number, and every line adds its position within its split. No task
ever holds a whole file, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorlens.operators.joins import broadcast_if_small

# Largest number of file splits broadcast when numbering lines.
MAX_BROADCAST_SPLITS = 1_000_000


def relative_name(path_col: F.Column, root: str | None) -> F.Column:
    """File name relative to ``root`` when given (URI scheme and root prefix removed)."""
    if not root:
        return path_col
    prefix = root.rstrip("/") + "/"
    plain = F.regexp_replace(path_col, r"^file:(//)?(?=/)", "")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(path_col)


def decoded(path: F.Column) -> F.Column:
    """A path that Spark gives percent-encoded, as plain text; a plus sign is an ordinary character."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def landing_listing(spark: SparkSession, paths: str | Sequence[str], glob: str = "*.csv", root: str | None = None) -> DataFrame:
    """Listing of landed files: file_name, byte_size, landed_at (content is not read).

    File sources produce no row for a zero-byte file, so such files are taken
    from the file index the listing already holds and get size 0 (and no
    landing time).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    sized = files.select(
        relative_name(F.col("path"), root).alias("file_name"),
        F.col("length").alias("byte_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )
    indexed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(
        relative_name(decoded(F.col("path")), root).alias("file_name")
    )
    empty = indexed.join(sized, on="file_name", how="left_anti").select(
        "file_name", F.lit(0).cast("bigint").alias("byte_size"), F.lit(None).cast("timestamp_ntz").alias("landed_at")
    )
    return sized.unionByName(empty)


def located_lines(spark: SparkSession, paths: str | Sequence[str], glob: str = "*.csv", root: str | None = None) -> DataFrame:
    """Lines with their file, split start and a per-partition increasing id."""
    text = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .text(paths)
    )
    return text.select(
        relative_name(decoded(F.col("_metadata.file_path")), root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Exact line numbers (1 = first line of the file) from split starts and increasing ids.

    ``located`` must be stored (not recomputed) so that the ids seen by the
    split counts and by the lines are the same.
    """
    splits = located.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = broadcast_if_small(offsets, MAX_BROADCAST_SPLITS)
    joined = located.join(offsets, on=["file_name", "_block"], how="inner")
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return joined.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
