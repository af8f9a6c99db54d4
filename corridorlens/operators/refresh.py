"""Bringing newly arrived raw rows into a stored fact table, with figures for every night.

All nights that are due are merged at once: each transfer's rows are reduced to
the best of every night first, and the states that follow one another give the
figures after each night. A single night and years of them take the same steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_COLUMNS, RAW_TEXT_COLUMNS
from corridorlens.functions.numeric import EXACT_SUM_LIMIT, count_where, exact_sum
from corridorlens.functions.status import status_rank
from corridorlens.operators.clean import clean_snapshots, has_id, survivor_order
from corridorlens.operators.kpis import settled_amount

#: Where a row came from. Among equally advanced rows the log wins over CSV files, and these over the older table.
ORIGIN = ("origin", "event_seq", "file_name", "line_no")
FROM_ARCHIVE, FROM_CSV, FROM_LOG = range(3)
STORED = (*FACT_COLUMNS, *ORIGIN)

FIGURES = ("added", "completed", "failed", "settled", "exact", "huge", "huge_sum")


def with_origin(rows: DataFrame, origin: int) -> DataFrame:
    """Rows with all ``ORIGIN`` columns, null where they have none."""
    types = {"event_seq": "bigint", "file_name": "string", "line_no": "bigint"}
    absent = {c: F.lit(None).cast(t) for c, t in types.items() if c not in rows.columns}
    return rows.withColumns({**absent, "origin": F.lit(origin)})


def night_bests(arrived: DataFrame) -> DataFrame:
    """The best row of each transfer and ``night``, cleaned, and ``rows``, the raw rows it was chosen from.

    Rows without an id make one row a night, with a null id. Everything is reduced
    before the shuffle, so an id with very many rows is no hot key.
    """
    payload = [*RAW_TEXT_COLUMNS[1:], *ORIGIN]
    keyed = arrived.select(
        F.when(has_id(), F.col("transaction_id")).alias("transaction_id"),
        "night",
        F.struct(*survivor_order(ORIGIN), *payload).alias("_row"),
    )
    best = keyed.groupBy("transaction_id", "night").agg(F.max("_row").alias("_best"), F.count("*").alias("rows"))
    columns = [F.col(f"_best.{c}").alias(c) for c in payload]
    return clean_snapshots(best.select("transaction_id", *columns, "night", "rows"))


def advancement() -> Column:
    """Sort key of a fact row among those of its transfer: the greatest stays."""
    undated = F.col("initiated_at").isNull().alias("undated")
    return F.struct(status_rank(F.col("status")).alias("rank"), undated, "initiated_at", *ORIGIN)


def changes(held: DataFrame, bests: DataFrame) -> DataFrame:
    """(transaction_id, night, known, and what to add to the figures) for each night on which a transfer's row was replaced or added.

    ``held`` are the stored rows, which count as known before all nights.
    """
    narrow = ("transaction_id", "night", "is_completed", "is_failed", settled_amount().alias("amount"), advancement().alias("state"))
    old = held.withColumn("night", F.lit(None).cast("date")).select(*narrow)
    states = old.unionByName(bests.where("transaction_id is not null").select(*narrow))
    nights = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_first("night"))
    before = F.max("state").over(nights.rowsBetween(Window.unboundedPreceding, -1))
    better = states.withColumn("best_before", before).where("best_before is null or state > best_before")
    last = {f"old_{c}": F.lag(c).over(nights) for c in ("is_completed", "is_failed", "amount")}
    return better.withColumns(last).where("night is not null").drop("state").withColumn("known", F.col("best_before").isNotNull()).drop("best_before")


def _amount_figures(amount: Column) -> list[Column]:
    """Count and exact sum of amounts; those too large for it are counted and added apart."""
    huge = F.abs(amount) >= F.lit(EXACT_SUM_LIMIT)
    return [
        F.count(amount),
        F.coalesce(exact_sum(F.when(~huge, amount)), F.lit(0).cast("decimal(38,6)")),
        count_where(huge),
        F.coalesce(F.sum(F.when(huge, amount)), F.lit(0.0)),
    ]


def table_figures(facts: DataFrame) -> DataFrame:
    """One row without a night: ``FIGURES`` of a whole table."""
    counts = [F.count("*"), count_where(F.col("is_completed")), count_where(F.col("is_failed"))]
    values = [*counts, *_amount_figures(settled_amount())]
    return facts.agg(*[v.alias(c) for v, c in zip(values, FIGURES)]).withColumn("night", F.lit(None).cast("date"))


def night_report(bests: DataFrame, changed: DataFrame, before: DataFrame) -> DataFrame:
    """One row per night: raw rows read, transfers added and replaced, and headline figures of the table after it.

    ``before`` holds the ``table_figures`` from before the first night.
    """
    known = F.col("known")
    counts = [
        count_where(~known),
        count_where(F.col("is_completed")) - count_where(F.col("old_is_completed")),
        count_where(F.col("is_failed")) - count_where(F.col("old_is_failed")),
    ]
    sums = [new - old for new, old in zip(_amount_figures(F.col("amount")), _amount_figures(F.col("old_amount")))]
    steps = changed.groupBy("night").agg(count_where(known).alias("replaced"), *[v.alias(c) for v, c in zip([*counts, *sums], FIGURES)])
    read = bests.groupBy("night").agg(F.sum("rows").alias("rows_read"))
    nights = read.join(steps, "night", "left").fillna(0, ["replaced", "added"])
    so_far = Window.orderBy(F.asc_nulls_first("night"))  # a row for each night
    after = nights.unionByName(before, allowMissingColumns=True).select(
        "night", "rows_read", "added", "replaced", *[F.sum(c).over(so_far).alias(f"all_{c}") for c in FIGURES]
    )
    total = F.col("all_exact").cast("double") + F.when(F.col("all_huge") > 0, F.col("all_huge_sum")).otherwise(0.0)
    return after.where("night is not null").select(
        "night",
        "rows_read",
        "added",
        "replaced",
        F.col("all_added").alias("total"),
        F.col("all_completed").alias("completed"),
        F.col("all_failed").alias("failed"),
        F.try_divide(total, F.col("all_settled").cast("double")).alias("atv_usd"),
    )


def merged(held: DataFrame, bests: DataFrame) -> DataFrame:
    """The best row of every transfer among the stored rows and those of all nights."""
    rows = held.select(*STORED).unionByName(bests.where("transaction_id is not null").select(*STORED))
    best = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*STORED[1:]), advancement()).alias("best"))
    return best.select("transaction_id", "best.*")
