"""Older fact tables: schema upgrade and merging newly cleaned transfers into them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_COLUMNS, FACT_SCHEMA
from corridorlens.functions.status import status_rank


def upgrade_facts(old: DataFrame) -> DataFrame:
    """Bring an older fact table to the current schema.

    Adds ``amount_is_valid`` when absent, as "the amount is present": such
    tables were written before the range check, so a negative or huge amount
    counts as valid. Columns keep their values and are cast to the current types.
    """
    if "amount_is_valid" not in old.columns:
        old = old.withColumn("amount_is_valid", F.col("amount_usd").isNotNull())
    return old.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def _ranked_rows(df: DataFrame, source: int, columns: Sequence[str]) -> DataFrame:
    """Rows keyed for merging: status rank, undated flag, initiation and source priority first, then ``columns``."""
    order = [
        status_rank(F.col("status")).alias("_rank"),
        F.col("initiated_at").isNull().alias("_undated"),
        F.col("initiated_at").alias("_initiated"),
        F.lit(source).alias("_source"),
    ]
    return df.select("transaction_id", F.struct(*order, *[F.col(c) for c in columns]).alias("_row"))


def merge_facts(old: DataFrame, new: DataFrame, columns: Sequence[str] = FACT_COLUMNS[1:]) -> DataFrame:
    """Merge new fact rows into an older fact table by transaction id.

    Every id of either side appears once. For an id on both sides the whole row
    with the higher status rank wins, then the later initiation (a missing one
    counting as latest); a full tie goes to the new row. Rows are never merged
    field by field, and merging the result again with the same new rows gives
    the same table. Implemented as a union and one ``max`` per id, so there is
    a single shuffle and no join. Only the id and ``columns`` cross it and are returned;
    ``new`` must hold them, the status and the initiation.
    """
    both = _ranked_rows(upgrade_facts(old), 0, columns).unionByName(_ranked_rows(new, 1, columns))
    best = both.groupBy("transaction_id").agg(F.max("_row").alias("_best"))
    return best.select("transaction_id", *[F.col(f"_best.{c}").alias(c) for c in columns])


def replaced_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Older fact rows that newer rows replace, with status and lifecycle stage before and after."""
    shown = ("status", "lifecycle_stage")
    old_rows = _ranked_rows(upgrade_facts(old), 0, shown).withColumnRenamed("_row", "_old")
    new_rows = _ranked_rows(new, 1, shown).withColumnRenamed("_row", "_new")
    both = old_rows.join(new_rows, on="transaction_id", how="inner")
    return both.where(F.col("_new") > F.col("_old")).select(
        "transaction_id",
        F.col("_old.status").alias("old_status"),
        F.col("_new.status").alias("new_status"),
        F.col("_old.lifecycle_stage").alias("old_stage"),
        F.col("_new.lifecycle_stage").alias("new_stage"),
    )
