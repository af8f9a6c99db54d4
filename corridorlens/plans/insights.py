"""Analysis queries: sketches, funnels, completion times, daily trends, correlation, anomalies, propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corridorlens.operators import analysis, bridges, kpis, model
from corridorlens.plans import sql_parts as sql
from corridorlens.plans import reports
from corridorlens.plans.common import facts_of, new_work_path, raw_events

# Fact columns the failure model learns from.
MODEL_COLUMNS = (
    "transaction_id",
    "corridor",
    "payout_method",
    "delivery_speed_label",
    "amount_usd",
    "amount_is_valid",
    "is_failed",
)


def approx_distinct_ids_by_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows and estimated distinct transfers per corridor of the raw log."""
    return analysis.approx_distinct_ids_by_corridor(raw_events(spark, base_dir))


def approx_completion_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion-time percentiles per payout method."""
    return analysis.approx_completion_hours_quantiles(
        facts_of(spark, base_dir, ("payout_method", "time_to_completion_hours"))
    )


def approx_amount_quantiles_by_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled amount percentiles per corridor and 30-day period."""
    return analysis.approx_amount_quantiles_by_corridor(facts_of(spark, base_dir, reports.TREND, stored=True))


def lifecycle_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers per corridor by last lifecycle stage reached."""
    return kpis.lifecycle_funnel(facts_of(spark, base_dir, ("corridor", "lifecycle_stage")))


def completion_time_by_lane(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion-time statistics per lane."""
    return kpis.completion_time_by_lane(
        facts_of(spark, base_dir, ("corridor", "payout_method", "time_to_completion_hours"))
    )


def daily_corridor_atv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily settled count, value and ATV per corridor."""
    return kpis.daily_corridor_atv(facts_of(spark, base_dir, ("corridor", "initiated_date", *reports.SETTLED_COLUMNS)))


def speed_amount_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of amount with failure per delivery speed label."""
    return kpis.speed_amount_correlation(
        facts_of(spark, base_dir, ("delivery_speed_label", "is_failed", "amount_usd", "amount_is_valid"))
    )


def daily_atv_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corridor days whose ATV departs from the trailing four-week baseline."""
    return analysis.daily_atv_anomalies(
        facts_of(spark, base_dir, ("corridor", "initiated_date", *reports.SETTLED_COLUMNS))
    )


def value_change_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled value change per corridor, split into volume and ATV effects."""
    return bridges.value_change_bridge(facts_of(spark, base_dir, reports.TREND, stored=True))


def atv_change_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATV change per corridor, split into payout-mix and within-method rate effects."""
    return bridges.atv_change_decomposition(facts_of(spark, base_dir, reports.RISK, stored=True))


def lane_failure_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per lane, last 30 days against the 30 before, with a z statistic."""
    return bridges.lane_failure_drift(facts_of(spark, base_dir, reports.RISK, stored=True))


def corridor_weekly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly volume, drop-off, failure and ATV per corridor over the whole span."""
    columns = ("corridor", "initiated_at", "is_dropped_off", "is_failed", *reports.SETTLED_COLUMNS)
    return kpis.corridor_weekly_kpis(facts_of(spark, base_dir, columns))


def failure_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lanes ranked by the learned chance of failure, beside their observed failure share."""
    facts = facts_of(spark, base_dir, MODEL_COLUMNS, stored=True)
    fitted, rows = model.fit_failure_model(facts, new_work_path(spark, "failure-model"))
    return model.lane_failure_propensity(fitted, rows)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIFECYCLE_FUNNEL_SQL = sql.FACTS + f""", c AS (SELECT corridor, lifecycle_stage, count(*) AS transfers
  FROM facts GROUP BY corridor, lifecycle_stage)
SELECT corridor, lifecycle_stage, transfers,
  {sql.pct("transfers", "sum(transfers) OVER (PARTITION BY corridor)")} AS share_pct FROM c"""

COMPLETION_TIME_BY_LANE_SQL = sql.FACTS + """SELECT corridor, payout_method, count(*) AS completed_timed,
  avg(time_to_completion_hours) AS mean_hours, min(time_to_completion_hours) AS min_hours,
  max(time_to_completion_hours) AS max_hours
FROM facts WHERE time_to_completion_hours IS NOT NULL GROUP BY corridor, payout_method"""

DAILY_CORRIDOR_ATV_SQL = sql.FACTS + f"""SELECT corridor, initiated_date, count(*) AS settled,
  {sql.rnd("CAST(sum(CAST(amount_usd AS DECIMAL(38,6))) AS DOUBLE)", 2)} AS value_usd,
  {sql.rnd(sql.mean("amount_usd"), 2)} AS atv_usd
FROM facts WHERE {sql.SETTLED} AND initiated_date IS NOT NULL GROUP BY corridor, initiated_date"""

SPEED_AMOUNT_CORRELATION_SQL = sql.FACTS + """SELECT delivery_speed_label, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(amount_usd) > 0 AND var_pop(CAST(is_failed AS DOUBLE)) > 0
       THEN covar_pop(amount_usd, CAST(is_failed AS DOUBLE))
            / sqrt(var_pop(amount_usd) * var_pop(CAST(is_failed AS DOUBLE))) END AS corr
FROM facts WHERE amount_is_valid AND isfinite(amount_usd) GROUP BY delivery_speed_label"""

DAILY_ATV_ANOMALIES_SQL = sql.FACTS + f""", d AS (
  SELECT corridor, initiated_date, {sql.mean("amount_usd")} AS atv
  FROM facts WHERE {sql.SETTLED} AND initiated_date IS NOT NULL GROUP BY corridor, initiated_date),
b AS (
  SELECT x.corridor, x.initiated_date, x.atv, CAST(count(y.atv) AS INTEGER) AS baseline_days,
    avg(y.atv) AS baseline_mean, stddev_samp(y.atv) AS baseline_sd
  FROM d x JOIN d y ON x.corridor = y.corridor
    AND y.initiated_date >= x.initiated_date - INTERVAL 28 DAY AND y.initiated_date < x.initiated_date
  GROUP BY x.corridor, x.initiated_date, x.atv)
SELECT corridor, initiated_date, atv, baseline_days, baseline_mean, baseline_sd,
  CASE WHEN baseline_sd <> 0 THEN (atv - baseline_mean) / baseline_sd END AS z,
  coalesce(abs(CASE WHEN baseline_sd <> 0 THEN (atv - baseline_mean) / baseline_sd END) >= 3, false) AS is_anomaly
FROM b WHERE baseline_days >= 7"""

_BRIDGE_BASE = sql.FACTS + f", {sql.anchored('facts')},\n"
_SETTLED_PRIOR = f"{sql.SETTLED} AND initiated_at >= prior_start AND initiated_at < last_start"
_SETTLED_LAST = f"{sql.SETTLED} AND initiated_at >= last_start"


def _period_sums(keys: str) -> str:
    return f"""s AS (
  SELECT {keys}, count(*) FILTER (WHERE {_SETTLED_PRIOR}) AS n0,
    sum(CAST(CASE WHEN {_SETTLED_PRIOR} THEN amount_usd END AS DECIMAL(38,6))) AS sum0,
    count(*) FILTER (WHERE {_SETTLED_LAST}) AS n1,
    sum(CAST(CASE WHEN {_SETTLED_LAST} THEN amount_usd END AS DECIMAL(38,6))) AS sum1
  FROM a GROUP BY {keys})"""


VALUE_CHANGE_BRIDGE_SQL = _BRIDGE_BASE + _period_sums("corridor") + f"""
SELECT corridor, n0 AS prior_count, n1 AS last_count,
  {sql.rnd("CAST(sum0 AS DOUBLE)", 2)} AS prior_value_usd, {sql.rnd("CAST(sum1 AS DOUBLE)", 2)} AS last_value_usd,
  {sql.rnd("CAST(sum1 - sum0 AS DOUBLE)", 2)} AS value_change_usd,
  {sql.rnd("(n1 - n0) * (CAST(sum0 AS DOUBLE) / CAST(n0 AS DOUBLE))", 2)} AS volume_effect_usd,
  {sql.rnd("n1 * (CAST(sum1 AS DOUBLE) / CAST(n1 AS DOUBLE) - CAST(sum0 AS DOUBLE) / CAST(n0 AS DOUBLE))", 2)}
    AS atv_effect_usd
FROM s WHERE n0 > 0 AND n1 > 0"""

_A0 = "CAST(sum0 AS DOUBLE) / CAST(nullif(n0, 0) AS DOUBLE)"
_A1 = "CAST(sum1 AS DOUBLE) / CAST(nullif(n1, 0) AS DOUBLE)"
_BASE = f"coalesce({_A0}, {_A1})"

ATV_CHANGE_DECOMPOSITION_SQL = _BRIDGE_BASE + _period_sums("corridor, payout_method") + f""",
w AS (SELECT *, sum(n0) OVER (PARTITION BY corridor) AS tot0, sum(n1) OVER (PARTITION BY corridor) AS tot1,
        sum(sum0) OVER (PARTITION BY corridor) AS tsum0, sum(sum1) OVER (PARTITION BY corridor) AS tsum1 FROM s),
p AS (
  SELECT corridor, tot0, tot1, tsum0, tsum1,
    (CAST(n1 AS DOUBLE) / CAST(tot1 AS DOUBLE) - CAST(n0 AS DOUBLE) / CAST(tot0 AS DOUBLE)) * {_BASE} AS mix,
    CASE WHEN n1 > 0 THEN CAST(n1 AS DOUBLE) / CAST(tot1 AS DOUBLE) * ({_A1} - {_BASE}) ELSE 0.0 END AS rate
  FROM w WHERE tot0 > 0 AND tot1 > 0),
g AS (SELECT corridor, tot0, tot1, tsum0, tsum1, CAST(sum(CAST(mix AS DECIMAL(38,12))) AS DOUBLE) AS mix,
        CAST(sum(CAST(rate AS DECIMAL(38,12))) AS DOUBLE) AS rate FROM p GROUP BY corridor, tot0, tot1, tsum0, tsum1)
SELECT corridor,
  {sql.rnd("CAST(tsum0 AS DOUBLE) / CAST(tot0 AS DOUBLE)", 2)} AS atv_prior_30d,
  {sql.rnd("CAST(tsum1 AS DOUBLE) / CAST(tot1 AS DOUBLE)", 2)} AS atv_last_30d,
  {sql.rnd("CAST(tsum1 AS DOUBLE) / CAST(tot1 AS DOUBLE) - CAST(tsum0 AS DOUBLE) / CAST(tot0 AS DOUBLE)", 2)} AS atv_change_usd,
  {sql.rnd("mix", 2)} AS mix_effect_usd, {sql.rnd("rate", 2)} AS rate_effect_usd
FROM g"""

LANE_FAILURE_DRIFT_SQL = _BRIDGE_BASE + f"""l AS (
  SELECT corridor, payout_method,
    count(*) FILTER (WHERE initiated_at >= prior_start AND initiated_at < last_start) AS prior_total,
    count(*) FILTER (WHERE initiated_at >= prior_start AND initiated_at < last_start AND is_failed) AS prior_failed,
    count(*) FILTER (WHERE initiated_at >= last_start) AS last_total,
    count(*) FILTER (WHERE initiated_at >= last_start AND is_failed) AS last_failed
  FROM a GROUP BY corridor, payout_method),
z AS (
  SELECT *, CAST(prior_failed AS DOUBLE) / CAST(prior_total AS DOUBLE) AS p0,
    CAST(last_failed AS DOUBLE) / CAST(last_total AS DOUBLE) AS p1,
    CAST(prior_failed + last_failed AS DOUBLE) / CAST(prior_total + last_total AS DOUBLE) AS pooled
  FROM l WHERE prior_total > 0 AND last_total > 0),
zz AS (
  SELECT *, sqrt(pooled * (1.0 - pooled) * (1.0 / prior_total + 1.0 / last_total)) AS se FROM z)
SELECT corridor, payout_method, prior_total, prior_failed, last_total, last_failed,
  {sql.pct("prior_failed", "prior_total")} AS failure_rate_prior_pct,
  {sql.pct("last_failed", "last_total")} AS failure_rate_last_pct,
  {sql.rnd("(p1 - p0) * 100.0", 1)} AS change_pts,
  CASE WHEN se > 0 THEN (p1 - p0) / se END AS z,
  coalesce(abs(CASE WHEN se > 0 THEN (p1 - p0) / se END) >= 1.96, false) AS is_significant
FROM zz"""

CORRIDOR_WEEKLY_KPIS_SQL = sql.FACTS + f"""SELECT corridor, CAST(date_trunc('week', initiated_at) AS DATE) AS week_start,
  count(*) AS transfers, count(*) FILTER (WHERE is_dropped_off) AS dropped_off,
  count(*) FILTER (WHERE is_failed) AS failed,
  {sql.pct("count(*) FILTER (WHERE is_dropped_off)", "count(*)")} AS dropoff_rate_pct,
  {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failure_rate_pct,
  count(*) FILTER (WHERE {sql.SETTLED}) AS settled,
  {sql.rnd(sql.mean(f"CASE WHEN {sql.SETTLED} THEN amount_usd END"), 2)} AS atv_usd
FROM facts WHERE initiated_at IS NOT NULL GROUP BY 1, 2"""
