"""Usual spellings for rare category values that look like misspellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.columns import CATEGORY_COLUMNS

# A value may be a misspelling of one with this many times its rows, if at most one character in so many differs.
TIMES_THE_ROWS = 10
CHARACTERS_PER_EDIT = 5


def value_counts(snapshots: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, value_rows) of the normalized category columns, without 'unknown'."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = snapshots.select(cells.alias("_cell")).select("_cell.*").where("value != 'unknown'")
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_rows"))


def _pairs_of_letters(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(2))))


def suggest_spellings(values: DataFrame) -> DataFrame:
    """For each value with far more frequent, nearly equal ones in its column, the nearest of these.

    Works on stored ``value_counts``. Case doesn't count. Edits of at most one character in
    five leave two neighbouring characters alone somewhere, so values meet by pairs
    of letters; only those of like length are then compared in full.
    """
    known = values.withColumn("_text", F.lower("value")).withColumn("_pair", F.explode(_pairs_of_letters(F.col("_text"))))
    usual = known.where(F.col("value_rows") >= TIMES_THE_ROWS).select(
        "column_name", "_pair", F.col("value").alias("suggestion"), F.col("value_rows").alias("suggestion_rows"), F.col("_text").alias("_usual")
    )
    lengths = F.length("_text"), F.length("_usual")
    within = lambda edits: edits * CHARACTERS_PER_EDIT <= F.greatest(*lengths)
    met = known.join(usual, on=["column_name", "_pair"]).where(
        (F.col("suggestion_rows") >= F.col("value_rows") * TIMES_THE_ROWS) & within(F.abs(lengths[0] - lengths[1]))
    )
    met = met.drop("_pair").dropDuplicates(["column_name", "value", "suggestion"])
    near = met.withColumn("distance", F.levenshtein("_text", "_usual")).where(within(F.col("distance")))
    best = F.min(F.struct("distance", (-F.col("suggestion_rows")).alias("_fewer"), "suggestion")).alias("_best")
    return (
        near.groupBy("column_name", "value", "value_rows")
        .agg(best)
        .select("column_name", "value", "value_rows", "_best.suggestion", (-F.col("_best._fewer")).alias("suggestion_rows"), "_best.distance")
        .orderBy("column_name", "value")
    )
