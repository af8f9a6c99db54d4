"""Cleaning of raw transfer snapshots into one fact row per transfer.

A raw snapshot is one row of text columns exported by the transfer service. The
cleaning steps are plain column expressions, so Spark runs them inside whole-stage
code generation. Only one step moves data: choosing the surviving snapshot per
transfer id, which is an aggregation keyed by id with map-side partial
aggregation. A single id holding a large share of the log (a replayed monitoring
transfer, say) is therefore reduced on every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.functions.columns import (
    CATEGORY_COLUMNS,
    FACT_COLUMNS,
    RAW_TEXT_COLUMNS,
    STAGE_COLUMNS,
)
from corridorlens.functions.parse import amount_is_valid, amount_of, parse_stage_time, stage_time_of, wall_micros
from corridorlens.functions.status import status_rank
from corridorlens.functions.text import (
    MISSING_TOKENS,
    blank_to_unknown,
    clean_text,
    null_if_missing_token,
    unknown_if_blank,
)
from corridorlens.sources.tables import require_columns

# ---------------------------------------------------------------- per-row steps


def scan_missing_tokens(
    raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Turn missing-value tokens into nulls in the given text columns; other text is kept byte for byte."""
    return raw.withColumns({c: null_if_missing_token(F.col(c), tokens) for c in columns})


def normalized_category(name: str) -> Column:
    """Clean category value of raw column ``name``: token-nulled, trimmed, 'unknown' when blank.

    The status alone is lower-cased, after the placeholder test, so ``NONE``
    becomes ``none`` (not ``unknown``) and ``usa`` stays distinct from ``USA``.
    """
    value = blank_to_unknown(null_if_missing_token(F.col(name)))
    return F.lower(value) if name == "status" else value


def clean_texts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null the missing-value tokens and trim the given text columns.

    A projection of its own: the later steps read each cleaned value several
    times, and Spark keeps a separate projection when collapsing it would
    repeat an expensive expression, so every value is trimmed once.
    """
    return raw.withColumns({c: clean_text(F.col(c)) for c in columns})


def normalize_categories(raw: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Trim the category columns, bucket blanks and placeholders as 'unknown', lower-case the status."""
    trimmed = clean_texts(raw, columns)
    out = {c: unknown_if_blank(F.col(c)) for c in columns}
    if "status" in out:
        out["status"] = F.lower(out["status"])
    return trimmed.withColumns(out)


def parse_stage_times(raw: DataFrame, columns: Sequence[str] = STAGE_COLUMNS) -> DataFrame:
    """Parse the stage-time texts into ``timestamp_ntz``; malformed values become null."""
    return clean_texts(raw, columns).withColumns({c: stage_time_of(F.col(c)) for c in columns})


def validate_amounts(raw: DataFrame, low: float = 0.01, high: float = 1_000_000.0) -> DataFrame:
    """Parse ``amount_usd`` to a double and add ``amount_is_valid`` (within [low, high])."""
    parsed = clean_texts(raw, ["amount_usd"]).withColumn("amount_usd", amount_of(F.col("amount_usd")))
    return parsed.withColumn("amount_is_valid", amount_is_valid(F.col("amount_usd"), low, high))


def stages_in_order(stages: Sequence[str] = STAGE_COLUMNS) -> Column:
    """False when some adjacent pair of stage times is present on both sides and runs backwards.

    Only neighbours are compared, so an inversion across a missing middle stage
    passes. Equal times pass. Never null.
    """
    checks = [
        F.coalesce(F.col(later) >= F.col(earlier), F.lit(True))
        for earlier, later in zip(stages, stages[1:])
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out


def completion_hours() -> Column:
    """Hours from initiation to completion for completed, consistently timed rows; else null."""
    seconds = (wall_micros(F.col("completed_at")) - wall_micros(F.col("initiated_at"))) / F.lit(1e6)
    ok = (
        (F.col("status") == F.lit("completed"))
        & F.col("timestamps_consistent")
        & F.col("initiated_at").isNotNull()
        & F.col("completed_at").isNotNull()
    )
    return F.when(ok, seconds / F.lit(3600.0))


def lifecycle_stage() -> Column:
    """Last lifecycle stage a snapshot reached; the first matching rule wins."""
    return (
        F.when(F.col("completed_at").isNotNull() | (F.col("status") == "completed"), F.lit("completed"))
        .when(F.col("status") != "failed", F.lit("unknown"))
        .when(F.col("in_transit_at").isNotNull(), F.lit("failed_in_transit"))
        .when(F.col("authorized_at").isNotNull(), F.lit("failed_authorized"))
        .otherwise(F.lit("failed_initiated"))
    )


def clean_snapshots(raw: DataFrame, low: float = 0.01, high: float = 1_000_000.0) -> DataFrame:
    """Apply every per-row cleaning and enrichment step to raw snapshots.

    The result has the 21 fact columns in order, followed by any other raw
    columns (such as ``channel``, ``event_seq``, ``received_at``) unchanged. The
    transaction id is kept as written.
    """
    extra = [c for c in raw.columns if c not in FACT_COLUMNS]
    typed = validate_amounts(parse_stage_times(normalize_categories(raw)), low, high)
    enriched = typed.withColumn("timestamps_consistent", stages_in_order()).withColumns(
        {
            "corridor": F.concat(F.col("send_country"), F.lit(" -> "), F.col("receive_country")),
            "is_completed": F.col("status") == F.lit("completed"),
            "is_failed": F.col("status") == F.lit("failed"),
        }
    )
    enriched = enriched.withColumns(
        {
            "is_dropped_off": ~F.col("is_completed"),
            "time_to_completion_hours": completion_hours(),
            "lifecycle_stage": lifecycle_stage(),
            "initiated_date": F.to_date(F.col("initiated_at")),
        }
    )
    return enriched.select(*FACT_COLUMNS, *extra)


# ---------------------------------------------------------------- deduplication


def has_id(tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the raw transaction id is present and not a missing-value token."""
    return F.col("transaction_id").isNotNull() & ~F.col("transaction_id").isin(*tokens)


def survivor_order(tie_breakers: Sequence[str]) -> list[Column]:
    """Sort key of a snapshot within its id: higher is better.

    Most advanced status first, then the latest initiation (a missing initiation
    counts as later than any time), then the tie-breakers, largest first.
    """
    initiated = parse_stage_time(F.col("initiated_at"))
    return [
        status_rank(normalized_category("status")).alias("_rank"),
        initiated.isNull().alias("_undated"),
        initiated.alias("_initiated"),
        *[F.col(c).alias(f"_tie_{i}") for i, c in enumerate(tie_breakers)],
    ]


def pick_survivors(
    raw: DataFrame,
    tie_breakers: Sequence[str] = ("event_seq",),
    count_column: str | None = None,
) -> DataFrame:
    """Keep one whole raw row per transaction id, fields never merged.

    Rows without an id are dropped. The surviving row has the highest status
    rank, then the latest initiation (null counting as latest), then the largest
    tie-breaker values; rows still tied are identical copies. Implemented as one
    ``max`` over a struct whose leading fields are the sort key, so Spark
    pre-aggregates each id on the map side and a hot id never lands whole on one
    task. With ``count_column`` the number of raw rows per id is added.
    """
    payload = [c for c in raw.columns if c != "transaction_id"]
    keyed = raw.where(has_id()).select(
        "transaction_id", F.struct(*survivor_order(tie_breakers), *[F.col(c) for c in payload]).alias("_row")
    )
    aggs = [F.max("_row").alias("_best")]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    best = keyed.groupBy("transaction_id").agg(*aggs)
    kept = [F.col(f"_best.{c}").alias(c) for c in payload]
    extra = [count_column] if count_column else []
    return best.select("transaction_id", *kept, *extra)


def build_facts(
    raw: DataFrame,
    tie_breakers: Sequence[str] = ("event_seq",),
    low: float = 0.01,
    high: float = 1_000_000.0,
) -> DataFrame:
    """Whole cleaning job: raw snapshots to one clean, flagged and enriched row per transfer.

    Checks that the twelve required columns exist, drops rows without an id,
    keeps the surviving snapshot per id and cleans it. Extra raw columns pass
    through after the 21 fact columns; the tie-breaker columns are kept too.
    """
    require_columns(raw, RAW_TEXT_COLUMNS, "raw transfer log")
    survivors = pick_survivors(raw, tie_breakers)
    return clean_snapshots(survivors, low, high)


# Raw columns each fact column is computed from.
FACT_SOURCES = {
    "corridor": ("send_country", "receive_country"),
    "amount_is_valid": ("amount_usd",),
    "is_completed": ("status",),
    "is_failed": ("status",),
    "is_dropped_off": ("status",),
    "timestamps_consistent": STAGE_COLUMNS,
    "time_to_completion_hours": ("status", *STAGE_COLUMNS),
    "lifecycle_stage": ("status", *STAGE_COLUMNS),
    "initiated_date": ("initiated_at",),
}


def raw_columns_for(fact_columns: Sequence[str], tie_breakers: Sequence[str] = ("event_seq",)) -> list[str]:
    """Raw columns needed to compute ``fact_columns``, plus the survivor sort key."""
    needed = ["transaction_id", "status", "initiated_at", *tie_breakers]
    for c in fact_columns:
        needed.extend(FACT_SOURCES.get(c, (c,)))
    return list(dict.fromkeys(needed))


def build_fact_columns(
    raw: DataFrame, fact_columns: Sequence[str], tie_breakers: Sequence[str] = ("event_seq",)
) -> DataFrame:
    """Only the named fact columns of ``build_facts``, computed from only the raw columns they need.

    The surviving snapshot carries just those raw columns through the
    deduplication shuffle, so a KPI over a few columns neither reads nor
    shuffles the rest (such as long junk labels). Raw columns that are not
    needed are absent until after the shuffle and never reach the output.
    """
    require_columns(raw, RAW_TEXT_COLUMNS, "raw transfer log")
    keep = [c for c in raw_columns_for(fact_columns, tie_breakers) if c in raw.columns]
    survivors = pick_survivors(raw.select(*keep), tie_breakers)
    absent = {c: F.lit(None).cast("string") for c in RAW_TEXT_COLUMNS if c not in keep}
    cleaned = clean_snapshots(survivors.withColumns(absent))
    return cleaned.select(*fact_columns)


def distinct_snapshots(raw: DataFrame, key: str = "event_seq") -> DataFrame:
    """One row per snapshot key; exact copies of a snapshot share the key and collapse to one."""
    return raw.dropDuplicates([key])
