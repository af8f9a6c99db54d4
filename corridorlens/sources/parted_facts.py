"""A fact table kept in parts, so that a refresh rewrites only the parts in which something changed."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64
PART = "part"
COMMIT_SCHEMA = f"number bigint, {PART} int, parts int, folder string"


class PartedFacts:
    """The table at ``path``: transfers dealt out to ``parts`` parts by a hash of their id.

    Changed parts are written to a folder of their own. A single small file then
    names them as current, so a run that dies before leaves the former table as it
    was, and running it again is safe. Parts that this object wrote and later
    replaced are removed; those of earlier runs stay and are listed by
    ``superseded``. One run at a time may write. ``parts`` counts for a new table
    only; choose it so that a part fills some files of usual size.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark, self.path, self.parts = spark, path.rstrip("/"), parts
        self._written: set[str] = set()
        if (held := self._commits()) is not None:
            self.parts = held.first().parts

    def part_of(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64("transaction_id"), F.lit(self.parts)).cast("int")

    def read(self, parts: Collection[int] | None = None) -> DataFrame | None:
        """The current rows, of all parts or of some; None if there are none."""
        folders = [folder for part, folder in self._current().items() if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of everything in the parts that they fall into.

        ``rows`` may read the table itself. Large parts are written by several tasks.
        """
        before = self._current()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        placed = rows.withColumn(PART, self.part_of()).hint("rebalance", PART)
        placed.write.partitionBy(PART).parquet(folder)
        changed = sorted(r[0] for r in self.spark.read.parquet(folder).select(PART).distinct().collect())
        commits = self._commits()
        number = 1 if commits is None else commits.agg(F.max("number")).first()[0] + 1
        made = {part: f"{folder}/{PART}={part}" for part in changed}
        entries = [(number, part, self.parts, made[part]) for part in changed]
        self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        self._written.update(made.values())
        for part in changed:
            if before.get(part) in self._written:
                self._remove(before[part])

    def superseded(self) -> list[str]:
        """Folders of parts that are no longer current, removed ones included."""
        commits = self._commits()
        held = set(self._current().values())
        return [] if commits is None else sorted({r.folder for r in commits.select("folder").collect()} - held)

    def _remove(self, folder: str) -> None:
        sc = self.spark.sparkContext
        place = sc._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(sc._jsc.hadoopConfiguration()).delete(place, True)
        self._written.discard(folder)

    def _current(self) -> dict[int, str]:
        commits = self._commits()
        if commits is None:
            return {}
        return {r[PART]: r.folder for r in commits.groupBy(PART).agg(F.max_by("folder", "number").alias("folder")).collect()}

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
