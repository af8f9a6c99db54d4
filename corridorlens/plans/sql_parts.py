"""Shared fragments of the DuckDB reference SQL that states what the queries return.

The reference SQL runs over the tables registered as views under their own
names. It restates each cleaning rule as plain SQL, so that tests can compare a
Spark query with an independent computation of the same definition.
"""

from __future__ import annotations

from corridorlens.functions.parse import AMOUNT_PATTERN, STAGE_TIME_PATTERN
from corridorlens.functions.status import STATUS_RANKS
from corridorlens.functions.text import MISSING_TOKENS, PLACEHOLDERS, WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
PLACEHOLDER_LIST = ", ".join(_quote(p) for p in PLACEHOLDERS)


def tok(c: str) -> str:
    """Null when the text is a missing-value token."""
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def cat(c: str) -> str:
    """Normalized category value of raw column ``c``."""
    s = strip(tok(c))
    value = f"(CASE WHEN {s} IS NULL OR {s} IN ({PLACEHOLDER_LIST}) THEN 'unknown' ELSE {s} END)"
    return f"lower({value})" if c.endswith("status") else value


def ts(c: str) -> str:
    """Parsed stage time of raw column ``c``."""
    s = strip(tok(c))
    pattern = _quote(STAGE_TIME_PATTERN.strip("^$"))
    return (
        f"(CASE WHEN regexp_full_match({s}, {pattern}) "
        f"THEN TRY_CAST(regexp_replace(replace({s}, 'T', ' '), 'Z$', '') AS TIMESTAMP) END)"
    )


def amount(c: str) -> str:
    """Parsed amount of raw column ``c``."""
    s = strip(tok(c))
    pattern = _quote(AMOUNT_PATTERN.strip("^$"))
    return (
        f"(CASE WHEN regexp_full_match({s}, {pattern}) OR regexp_full_match({s}, '(?i)[+-]?inf(inity)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def rank(status: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {v}" for k, v in STATUS_RANKS.items())
    return f"(CASE {status} {whens} ELSE -1 END)"


def rnd(x: str, d: int) -> str:
    scale = f"{10**d}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def pct(a: str, b: str) -> str:
    return rnd(f"CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) * 100.0", 1)


def mean(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({x}), 0))"


HAS_ID = f"(transaction_id IS NOT NULL AND transaction_id NOT IN ({TOKENS}))"

# Raw snapshots, one per event_seq.
SNAP = "snap AS (SELECT DISTINCT ON (event_seq) * FROM transfer_events)"


def clean_columns(src: str, extra: str) -> str:
    """Per-row cleaning of raw rows in ``src`` into fact columns plus ``extra``."""
    return f"""
c1 AS (
  SELECT transaction_id, {cat('send_country')} AS send_country, {cat('receive_country')} AS receive_country,
         {cat('currency_pair')} AS currency_pair, {cat('payout_method')} AS payout_method,
         {cat('delivery_speed_label')} AS delivery_speed_label, {amount('amount_usd')} AS amount_usd,
         {cat('status')} AS status, {ts('initiated_at')} AS initiated_at, {ts('authorized_at')} AS authorized_at,
         {ts('in_transit_at')} AS in_transit_at, {ts('completed_at')} AS completed_at{extra}
  FROM {src}),
c2 AS (
  SELECT *, coalesce(amount_usd BETWEEN 0.01 AND 1000000, false) AS amount_is_valid,
         coalesce(authorized_at >= initiated_at, true) AND coalesce(in_transit_at >= authorized_at, true)
           AND coalesce(completed_at >= in_transit_at, true) AS timestamps_consistent,
         send_country || ' -> ' || receive_country AS corridor,
         status = 'completed' AS is_completed, status = 'failed' AS is_failed
  FROM c1),
c3 AS (
  SELECT transaction_id, send_country, receive_country, currency_pair, payout_method, delivery_speed_label,
         amount_usd, status, initiated_at, authorized_at, in_transit_at, completed_at, amount_is_valid,
         timestamps_consistent, corridor, is_completed, is_failed, NOT is_completed AS is_dropped_off,
         CASE WHEN status = 'completed' AND timestamps_consistent AND initiated_at IS NOT NULL
                   AND completed_at IS NOT NULL
              THEN (epoch_us(completed_at) - epoch_us(initiated_at)) / 1e6 / 3600.0 END
           AS time_to_completion_hours,
         CASE WHEN completed_at IS NOT NULL OR status = 'completed' THEN 'completed'
              WHEN status <> 'failed' THEN 'unknown'
              WHEN in_transit_at IS NOT NULL THEN 'failed_in_transit'
              WHEN authorized_at IS NOT NULL THEN 'failed_authorized'
              ELSE 'failed_initiated' END AS lifecycle_stage,
         CAST(initiated_at AS DATE) AS initiated_date{extra}
  FROM c2)"""


# The fact table of the raw log: CTE ``facts``.
FACTS = f"""WITH
ids AS (SELECT * FROM transfer_events WHERE {HAS_ID}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
            ORDER BY {rank(cat('status'))} DESC, ({ts('initiated_at')} IS NULL) DESC,
                     {ts('initiated_at')} DESC, event_seq DESC) AS rn
  FROM ids),
surv AS (SELECT * FROM ranked WHERE rn = 1),
{clean_columns('surv', ', channel, event_seq, received_at')[1:]},
facts AS (SELECT * FROM c3)
"""

SETTLED = "(is_completed AND amount_is_valid)"


def anchored(src: str) -> str:
    """CTE ``a``: rows of ``src`` with anchor and period starts."""
    return f"""a AS (
  SELECT *, anchor - INTERVAL 30 DAY AS last_start, anchor - INTERVAL 60 DAY AS prior_start
  FROM {src}, (SELECT max(initiated_at) FILTER (WHERE {SETTLED}) AS anchor FROM {src}))"""


def trend_body(src: str, keys: str) -> str:
    """Corridor ATV trend grouped by ``keys`` over CTE ``src`` that has the period starts."""
    last = f"{SETTLED} AND initiated_at >= last_start"
    prior = f"{SETTLED} AND initiated_at >= prior_start AND initiated_at < last_start"
    return f"""t AS (
  SELECT {keys},
         {mean(f'CASE WHEN {prior} THEN amount_usd END')} AS pm,
         {mean(f'CASE WHEN {last} THEN amount_usd END')} AS lm
  FROM {src} GROUP BY {keys})
SELECT {keys}, {rnd('pm', 2)} AS atv_prior_30d, {rnd('lm', 2)} AS atv_last_30d,
       {rnd('(lm - pm) / pm * 100.0', 1)} AS atv_change_pct
FROM t WHERE pm IS NOT NULL AND lm IS NOT NULL"""


def risk_body(src: str, keys: str) -> str:
    """Lane risk scores grouped by ``keys`` (which end with the lane) over ``src`` with period starts."""
    last = f"{SETTLED} AND initiated_at >= last_start"
    prior = f"{SETTLED} AND initiated_at >= prior_start AND initiated_at < last_start"
    return f"""l AS (
  SELECT {keys}, count(*) AS total, count(*) FILTER (WHERE is_failed) AS failed,
         count(*) FILTER (WHERE initiated_at >= last_start) AS initiated_volume,
         count(*) FILTER (WHERE {last}) AS volume,
         {mean(f'CASE WHEN {prior} THEN amount_usd END')} AS pm,
         {mean(f'CASE WHEN {last} THEN amount_usd END')} AS lm
  FROM {src} GROUP BY {keys}),
r AS (
  SELECT *, (lm - pm) / pm * 100.0 AS chg, {pct('failed', 'total')} AS failure_rate_pct
  FROM l WHERE pm IS NOT NULL AND lm IS NOT NULL)
SELECT {keys}, volume, {rnd('chg', 1)} AS atv_change_pct, failure_rate_pct, initiated_volume,
       {rnd('abs(least(chg, 0.0)) * initiated_volume * (1.0 + failure_rate_pct / 100.0)', 0)} AS risk_score,
       {rnd('greatest(pm - lm, 0.0) * volume', 0)} AS est_recoverable_monthly_usd
FROM r"""


def snapshots_cleaned(extra: str = ", event_seq") -> str:
    """WITH clause: raw snapshots (one per event_seq) cleaned into CTE ``c3``."""
    return f"WITH {SNAP},{clean_columns('snap', extra)}\n"


# Saved selections resolved against the fact table: CTE ``p`` of (request_id, top_n, fact columns).
PAIRS = f""", b AS (
  SELECT coalesce(min(amount_usd) FILTER (WHERE amount_is_valid), 0.0) AS dmin,
         coalesce(max(amount_usd) FILTER (WHERE amount_is_valid), 2500.0) AS dmax FROM facts),
q AS (SELECT r.*, coalesce(r.amount_min, b.dmin) AS lo, coalesce(r.amount_max, b.dmax) AS hi FROM slice_requests r, b),
p AS (
  SELECT q.request_id, q.top_n, f.* FROM facts f JOIN q ON
    (len(q.corridors) = 0 OR list_contains(q.corridors, f.corridor))
    AND (len(q.payout_methods) = 0 OR list_contains(q.payout_methods, f.payout_method))
    AND (len(q.statuses) = 0 OR list_contains(q.statuses, f.status))
    AND (q.date_from IS NULL OR q.date_to IS NULL OR f.initiated_at IS NULL
         OR CAST(f.initiated_at AS DATE) BETWEEN q.date_from AND q.date_to)
    AND (f.amount_usd IS NULL OR (f.amount_usd >= q.lo AND f.amount_usd <= q.hi))),
pa AS (
  SELECT p.*, m.anchor - INTERVAL 30 DAY AS last_start, m.anchor - INTERVAL 60 DAY AS prior_start
  FROM p LEFT JOIN (SELECT request_id, max(initiated_at) FILTER (WHERE {SETTLED}) AS anchor
                    FROM p GROUP BY request_id) m USING (request_id))
"""
