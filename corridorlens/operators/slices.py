"""Dashboard selections: facets, default bounds, and many saved selections in one pass.

A saved selection filters the fact table by corridor, payout method and status
lists (an empty list means no filter), an inclusive initiation-day range (only
when both ends are set) and an inclusive amount range (null amounts pass;
missing bounds default to the valid-amount range of the whole table).

Rather than scanning the fact table once per selection, the selections are
resolved against the distinct (corridor, payout_method, status) keys of the
table. That small key-to-selection mapping is joined to the facts by equality
on the three keys, so each fact row is paired with exactly the selections that
contain it, and the per-selection KPIs are ordinary aggregates grouped by
``request_id`` with map-side partial aggregation. The day and amount filters
run as a residual predicate in the same stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.operators.joins import broadcast_if_small
from corridorlens.operators.kpis import headline_aggregates

DEFAULT_AMOUNT_MIN = 0.0
DEFAULT_AMOUNT_MAX = 2500.0

# Largest number of selections broadcast to every task in one pass; more are
# processed in several passes of at most this many.
MAX_BROADCAST_SELECTIONS = 10_000
# Largest key-to-selection mapping broadcast for the equi-join.
MAX_BROADCAST_MAPPING_ROWS = 2_000_000

FACET_COLUMNS = ("corridor", "payout_method", "status")
SELECTION_COLUMNS = (
    "request_id",
    "corridors",
    "payout_methods",
    "statuses",
    "date_from",
    "date_to",
    "amount_min",
    "amount_max",
    "top_n",
)


def facet_values(facts: DataFrame) -> DataFrame:
    """Distinct non-null corridors, payout methods and statuses, as (facet, value) rows."""
    long = facts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in FACET_COLUMNS])
        ).alias("f")
    ).select("f.facet", "f.value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def facet_bounds(facts: DataFrame) -> DataFrame:
    """One row: first and last initiation day, least and greatest valid amount (0 and 2500 if none)."""
    valid_amount = F.when(F.col("amount_is_valid"), F.col("amount_usd"))
    return facts.agg(
        F.to_date(F.min("initiated_at")).alias("first_date"),
        F.to_date(F.max("initiated_at")).alias("last_date"),
        F.coalesce(F.min(valid_amount), F.lit(DEFAULT_AMOUNT_MIN)).alias("amount_min"),
        F.coalesce(F.max(valid_amount), F.lit(DEFAULT_AMOUNT_MAX)).alias("amount_max"),
    )


def _member(values: str, column: str) -> Column:
    """True when the selection's list is empty or holds the row's value exactly."""
    return (F.size(F.col(values)) == 0) | F.array_contains(F.col(values), F.col(column))


def _resolve_selections(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Selections with their amount bounds filled from the whole table's defaults."""
    bounds = facet_bounds(facts)
    return selections.select(
        *SELECTION_COLUMNS,
        F.coalesce(F.col("amount_min"), bounds.select("amount_min").scalar()).alias("_lo"),
        F.coalesce(F.col("amount_max"), bounds.select("amount_max").scalar()).alias("_hi"),
    )


def _pairs_for(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Fact rows paired with each selection (of a bounded set) that contains them."""
    keys = facts.select(*FACET_COLUMNS).distinct()
    sel = F.broadcast(selections)
    member = _member("corridors", "corridor") & _member("payout_methods", "payout_method") & _member(
        "statuses", "status"
    )
    mapping = keys.join(sel, member, "inner").select(
        *FACET_COLUMNS, "request_id", "date_from", "date_to", "_lo", "_hi", "top_n"
    )
    mapping = broadcast_if_small(mapping, MAX_BROADCAST_MAPPING_ROWS)
    joined = facts.join(mapping, on=list(FACET_COLUMNS), how="inner")
    ts = F.col("initiated_at")
    dated = F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
    in_days = ts.isNull() | (
        (ts >= F.col("date_from").cast("timestamp_ntz"))
        & (ts < F.date_add(F.col("date_to"), 1).cast("timestamp_ntz"))
    )
    amount = F.col("amount_usd")
    in_amounts = amount.isNull() | ((amount >= F.col("_lo")) & (amount <= F.col("_hi")))
    return joined.where((~dated | in_days) & in_amounts).drop("date_from", "date_to", "_lo", "_hi")


def selection_pairs(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Every (selection, fact row) pair where the row is in the selection's slice.

    The result holds the fact columns plus ``request_id`` and ``top_n``. The
    number of selections is counted first; they are broadcast in groups of at
    most ``MAX_BROADCAST_SELECTIONS``.
    """
    resolved = _resolve_selections(facts, selections)
    n = selections.count()
    if n <= MAX_BROADCAST_SELECTIONS:
        return _pairs_for(facts, resolved)
    groups = math.ceil(2 * n / MAX_BROADCAST_SELECTIONS)
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(groups))
    parts = [_pairs_for(facts, resolved.where(bucket == g)) for g in range(groups)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def selections_bounded(selections: DataFrame) -> bool:
    """True when the selections are few enough to broadcast per-selection results."""
    return selections.limit(MAX_BROADCAST_SELECTIONS + 1).count() <= MAX_BROADCAST_SELECTIONS


def slice_headline_kpis(pairs: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures per selection; a selection matching nothing gets zero counts and null shares."""
    per = pairs.groupBy("request_id").agg(*headline_aggregates())
    ids = selections.select("request_id")
    out = ids.join(per, on="request_id", how="left")
    return out.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "completed", "failed")],
        "completed_pct",
        "failed_pct",
        "atv_usd",
    ).orderBy("request_id")
