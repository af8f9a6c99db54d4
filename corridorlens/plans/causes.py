"""Fact history, restated daily figures, overdue transfers, and what preceded a fall in transaction values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.functions.columns import FACT_COLUMNS, LANE, RAW_TEXT_COLUMNS
from corridorlens.operators import causes, past_reports, versions
from corridorlens.operators.clean import clean_snapshots, raw_columns_for
from corridorlens.plans import reports
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.common import facts_of, materialize, raw_events

VALIDITY = ("version", "valid_from", "valid_to")
DAILY = ("corridor", "initiated_date", *reports.SETTLED_COLUMNS)


def _history(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Cleaned versions of the raw rows; raw text columns that ``raw`` lacks count as missing."""
    stored = versions.with_validity(materialize(spark, versions.better_snapshots(raw), "versions"))
    absent = {c: F.lit(None).cast("string") for c in RAW_TEXT_COLUMNS if c not in raw.columns}
    return clean_snapshots(stored.withColumns(absent) if absent else stored)


def fact_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state each transfer's fact row has had, with the time it was valid, written as a table."""
    raw = raw_events(spark, base_dir)
    extra = [c for c in ("channel", "event_seq") if c in raw.columns]
    facts = _history(spark, raw).select("transaction_id", *VALIDITY, *FACT_COLUMNS[1:], *extra)
    return materialize(spark, facts, "fact-history")


def daily_kpi_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each day's figures moved after the day had ended."""
    raw = raw_events(spark, base_dir).select(*raw_columns_for(("amount_usd",)), "received_at")
    return versions.daily_restatement(_history(spark, raw))


def past_corridor_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corridor report as it stood at the end of every day on which snapshots were received."""
    raw = raw_events(spark, base_dir)
    needed = raw.select(*raw_columns_for(("corridor", "amount_usd")), "received_at")
    known = materialize(spark, past_reports.known_days(_history(spark, needed)), "known-days")
    days = materialize(spark, raw.select(F.to_date("received_at").alias("report_date")).distinct(), "report-days")
    anchors = materialize(spark, past_reports.past_anchors(known, days), "past-anchors")
    return past_reports.past_corridor_reports(past_reports.past_totals(known, days), past_reports.past_trends(known, anchors))


def overdue_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers under way for longer than 99% of their lane's completed ones took, as of the latest snapshot."""
    columns = ("transaction_id", *LANE, "status", "amount_usd", "initiated_at", "time_to_completion_hours")
    now = raw_events(spark, base_dir).agg(F.max("received_at")).scalar()
    return causes.overdue_transfers(facts_of(spark, base_dir, columns, stored=True), now)


def atv_break_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day each corridor's average transaction value shifted."""
    return causes.atv_break_date(facts_of(spark, base_dir, DAILY))


def failure_before_atv_fall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a corridor's failure rate runs ahead of its average transaction value."""
    return causes.failure_before_atv_fall(facts_of(spark, base_dir, (*DAILY, "is_failed")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_INITIATED = sql.ts("initiated_at")
_HISTORY = f"""WITH ids AS (SELECT DISTINCT ON (event_seq) * FROM transfer_events WHERE {sql.HAS_ID}),
placed AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.rank(sql.cat('status'))},
  {_INITIATED} IS NULL, {_INITIATED}, event_seq) AS place FROM ids),
v AS (SELECT * FROM placed QUALIFY place = max(place) OVER (PARTITION BY transaction_id ORDER BY received_at
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
{sql.clean_columns('v', ', channel, event_seq, received_at')[1:]},
h AS (SELECT *, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to
  FROM c3 WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at))
"""

FACT_VERSION_HISTORY_SQL = (
    _HISTORY + f"SELECT transaction_id, {', '.join(VALIDITY)}, {', '.join(FACT_COLUMNS[1:])}, channel, event_seq FROM h"
)


def _known(figure: str) -> str:
    """``figure`` as of the end of the day and as of now."""
    return ", ".join(figure.format(at=at) for at in ("early", "final"))


DAILY_KPI_RESTATEMENT_SQL = _HISTORY + f""", k AS (SELECT *, valid_to IS NULL AS final,
    valid_from < initiated_date + INTERVAL 1 DAY
      AND coalesce(valid_to >= initiated_date + INTERVAL 1 DAY, true) AS early
  FROM h WHERE initiated_date IS NOT NULL)
SELECT initiated_date, {_known('count(*) FILTER ({at}) AS {at}_transfers')},
  {_known(sql.pct('count(*) FILTER ({at} AND is_dropped_off)', 'count(*) FILTER ({at})') + ' AS {at}_dropoff_pct')},
  {_known(sql.rnd(sql.mean('CASE WHEN {at} AND ' + sql.SETTLED + ' THEN amount_usd END'), 2) + ' AS {at}_atv_usd')}
FROM k WHERE early OR final GROUP BY initiated_date"""

OVERDUE_TRANSFERS_SQL = sql.FACTS + """, l AS (SELECT corridor, payout_method,
    quantile_disc(time_to_completion_hours, 0.99) AS limit_hours
  FROM facts WHERE time_to_completion_hours IS NOT NULL GROUP BY ALL),
o AS (SELECT *, (epoch_us((SELECT max(received_at) FROM transfer_events)) - epoch_us(initiated_at)) / 1e6 / 3600.0
    AS waiting_hours FROM facts WHERE status IN ('initiated', 'authorized', 'in_transit'))
SELECT transaction_id, corridor, payout_method, status, amount_usd, waiting_hours, limit_hours
FROM o JOIN l USING (corridor, payout_method) WHERE waiting_hours > limit_hours"""

_DAILY = f"""SELECT corridor, initiated_date, count(*) FILTER (is_failed) / count(*) AS rate,
  {sql.mean(f'CASE WHEN {sql.SETTLED} THEN amount_usd END')} AS atv
  FROM facts WHERE initiated_date IS NOT NULL GROUP BY ALL"""

ATV_BREAK_DATE_SQL = sql.FACTS + f""", d AS (SELECT * FROM ({_DAILY}) WHERE atv IS NOT NULL),
s AS (SELECT a.corridor, a.initiated_date AS break_date,
    avg(b.atv) FILTER (b.initiated_date < a.initiated_date) AS atv_before,
    avg(b.atv) FILTER (b.initiated_date >= a.initiated_date) AS atv_after,
    count(*) FILTER (b.initiated_date < a.initiated_date) AS n1,
    count(*) FILTER (b.initiated_date >= a.initiated_date) AS n2,
    1 - (coalesce(var_pop(b.atv) FILTER (b.initiated_date < a.initiated_date), 0) * n1
      + var_pop(b.atv) FILTER (b.initiated_date >= a.initiated_date) * n2) / nullif(var_pop(b.atv) * count(*), 0) AS explained
  FROM d a JOIN d b USING (corridor) GROUP BY a.corridor, a.initiated_date)
SELECT corridor, break_date, atv_before, atv_after, (atv_after - atv_before) / atv_before * 100 AS atv_change_pct, explained
FROM s WHERE n1 >= 7 AND n2 >= 7 AND explained IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY corridor ORDER BY round(explained, 12) DESC, break_date) = 1"""

FAILURE_BEFORE_ATV_FALL_SQL = sql.FACTS + f""", d AS ({_DAILY}),
p AS (SELECT c.corridor, lag_days, a.rate, b.atv FROM (SELECT DISTINCT corridor FROM d) c, range(15) r(lag_days)
  LEFT JOIN d b ON b.corridor = c.corridor AND b.atv IS NOT NULL
  LEFT JOIN d a ON a.corridor = c.corridor AND a.initiated_date = b.initiated_date - CAST(lag_days AS INTEGER))
SELECT corridor, lag_days, count(*) FILTER (rate IS NOT NULL AND atv IS NOT NULL) AS pairs,
  CASE WHEN min(rate) < max(rate) AND min(atv) FILTER (rate IS NOT NULL) < max(atv) FILTER (rate IS NOT NULL)
    THEN corr(rate, atv) END AS corr FROM p GROUP BY ALL"""

PAST_CORRIDOR_REPORTS_SQL = _HISTORY + f""", days AS (SELECT DISTINCT received_at::DATE AS report_date FROM transfer_events),
k AS (SELECT report_date, h.*, max(initiated_at) FILTER ({sql.SETTLED}) OVER (PARTITION BY report_date) AS anchor
  FROM days JOIN h ON valid_from < report_date + INTERVAL 1 DAY
    AND (valid_to IS NULL OR valid_to >= report_date + INTERVAL 1 DAY)),
a AS (SELECT *, anchor - INTERVAL 30 DAY AS last_start, anchor - INTERVAL 60 DAY AS prior_start FROM k),
trends AS (WITH {sql.trend_body('a', 'report_date, corridor')})
SELECT report_date, corridor, count(*) AS total_transactions,
  {sql.pct('count(*) FILTER (is_dropped_off)', 'count(*)')} AS dropoff_rate_pct,
  any_value(atv_prior_30d) AS atv_prior_30d, any_value(atv_last_30d) AS atv_last_30d, any_value(atv_change_pct) AS atv_change_pct
FROM k LEFT JOIN trends USING (report_date, corridor) GROUP BY report_date, corridor"""
