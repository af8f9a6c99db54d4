"""Dashboard queries: facets, default bounds and KPIs of every saved selection.

All saved selections are answered together: the fact table is materialized
once, each fact row is paired with the selections that contain it, and every
KPI is one aggregate grouped by ``request_id``. The per-selection anchor of the
30-day trend is an aggregate per selection, broadcast back because the number
of selections is checked first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.operators import kpis, periods, reshape, rollup, slices
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.common import SELECTIONS, facts_of, materialize
from corridorlens.sources.tables import read_table

BY = ("request_id",)

# Fact columns the dashboard views read.
DASHBOARD_COLUMNS = (
    "transaction_id",
    "corridor",
    "payout_method",
    "delivery_speed_label",
    "status",
    "amount_usd",
    "amount_is_valid",
    "initiated_at",
    "is_completed",
    "is_failed",
    "is_dropped_off",
)


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct corridors, payout methods and statuses on offer."""
    return slices.facet_values(facts_of(spark, base_dir, ("corridor", "payout_method", "status")))


def facet_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default day and amount ranges of the filters."""
    return slices.facet_bounds(facts_of(spark, base_dir, ("initiated_at", "amount_usd", "amount_is_valid")))


@dataclass
class SelectionInput:
    """Materialized facts, the saved selections and their pairs."""

    facts: DataFrame
    selections: DataFrame
    pairs: DataFrame
    bounded: bool


def selection_input(spark: SparkSession, base_dir: str) -> SelectionInput:
    """Materialize the fact table and pair it with the saved selections of ``base_dir``."""
    facts = facts_of(spark, base_dir, DASHBOARD_COLUMNS, stored=True)
    selections = read_table(spark, base_dir, SELECTIONS)
    pairs = slices.selection_pairs(facts, selections)
    return SelectionInput(facts, selections, pairs, slices.selections_bounded(selections))


def slice_headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of every saved selection."""
    s = selection_input(spark, base_dir)
    return slices.slice_headline_kpis(s.pairs, s.selections)


def slice_dropoff_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop-off rate per corridor within each saved selection."""
    return kpis.dropoff_rate_by_corridor(selection_input(spark, base_dir).pairs, BY)


def slice_atv_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-day ATV trend per corridor within each saved selection, anchored in the selection."""
    s = selection_input(spark, base_dir)
    return periods.atv_trend_by_corridor(s.pairs, BY, s.bounded)


def slice_top_problem_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each selection's highest-risk lanes, as many as it asks for."""
    s = selection_input(spark, base_dir)
    return _slice_top_lanes(s)


def _slice_top_lanes(s: SelectionInput) -> DataFrame:
    limits = s.selections.select("request_id", "top_n")
    if s.bounded:
        limits = F.broadcast(limits)
    scores = periods.lane_risk_scores(s.pairs, BY, s.bounded).drop("initiated_volume")
    scores = scores.join(limits, on="request_id", how="inner")
    order = [F.desc("risk_score"), F.asc("corridor"), F.asc("payout_method")]
    return kpis.ranked(scores, order, F.col("top_n"), BY).drop("top_n")


def slice_failure_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corridor by payout-method failure grid within each saved selection."""
    pairs = selection_input(spark, base_dir).pairs
    return reshape.failure_matrix(kpis.failure_rate_by_lane(pairs, BY), BY)


def dashboard_tables(s: SelectionInput) -> dict[str, DataFrame]:
    """Every view of the dashboard for every saved selection, keyed by view name.

    The views are rolled up from one grouped pass over the selection pairs
    (``operators.rollup``); the grain table is stored so that each view reads
    it rather than the facts.
    """
    spark = s.facts.sparkSession
    grain = materialize(spark, rollup.selection_grain(s.pairs, s.bounded), "dashboard-grain")
    rates = rollup.failure_rates(grain)
    trend = rollup.trend(grain)
    return {
        "headline_kpis": rollup.headline(grain, s.selections),
        "dropoff_rate_by_corridor": rollup.dropoff(grain),
        "atv_by_payout_method": rollup.atv_by_method(grain),
        "failure_rate_by_lane": rates,
        "speed_failure_profile": rollup.speed_profile(grain),
        "atv_trend_by_corridor": trend,
        "top_problem_lanes": rollup.top_lanes(grain, s.selections, s.bounded),
        "trend_long": reshape.trend_long(trend, BY),
        "failure_matrix": reshape.failure_matrix(rates, BY),
    }


def direct_dashboard_tables(s: SelectionInput) -> dict[str, DataFrame]:
    """The same views computed one by one from the selection pairs (each reads the facts again)."""
    rates = kpis.failure_rate_by_lane(s.pairs, BY)
    trend = periods.atv_trend_by_corridor(s.pairs, BY, s.bounded)
    return {
        "headline_kpis": slices.slice_headline_kpis(s.pairs, s.selections),
        "dropoff_rate_by_corridor": kpis.dropoff_rate_by_corridor(s.pairs, BY),
        "atv_by_payout_method": kpis.atv_by_payout_method(s.pairs, BY),
        "failure_rate_by_lane": rates,
        "speed_failure_profile": kpis.speed_failure_profile(s.pairs, BY),
        "atv_trend_by_corridor": trend,
        "top_problem_lanes": _slice_top_lanes(s),
        "trend_long": reshape.trend_long(trend, BY),
        "failure_matrix": reshape.failure_matrix(rates, BY),
    }


def dashboard_slice_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dashboard view of every saved selection, as one long table.

    Columns: request_id, view, row (the view's row as JSON). The narrow fact
    table is stored once; the selection pairs are aggregated as they stream
    out of the broadcast join (never written), once for the anchors and once
    into the grain table every view is rolled up from.
    """
    s = selection_input(spark, base_dir)
    parts = []
    for name, table in dashboard_tables(s).items():
        rest = [c for c in table.columns if c != "request_id"]
        parts.append(
            table.select("request_id", F.lit(name).alias("view"), F.to_json(F.struct(*rest)).alias("row"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("request_id", "view", "row")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACET_VALUES_SQL = sql.FACTS + """SELECT DISTINCT 'corridor' AS facet, corridor AS value FROM facts
UNION SELECT DISTINCT 'payout_method', payout_method FROM facts
UNION SELECT DISTINCT 'status', status FROM facts"""

FACET_BOUNDS_SQL = sql.FACTS + """SELECT CAST(min(initiated_at) AS DATE) AS first_date,
  CAST(max(initiated_at) AS DATE) AS last_date,
  coalesce(min(amount_usd) FILTER (WHERE amount_is_valid), 0.0) AS amount_min,
  coalesce(max(amount_usd) FILTER (WHERE amount_is_valid), 2500.0) AS amount_max FROM facts"""

SLICE_HEADLINE_KPIS_SQL = sql.FACTS + sql.PAIRS + f""", h AS (
  SELECT request_id, count(*) AS total, count(*) FILTER (WHERE is_completed) AS completed,
    count(*) FILTER (WHERE is_failed) AS failed,
    {sql.pct("count(*) FILTER (WHERE is_completed)", "count(*)")} AS completed_pct,
    {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failed_pct,
    {sql.rnd(sql.mean(f"CASE WHEN {sql.SETTLED} THEN amount_usd END"), 2)} AS atv_usd
  FROM p GROUP BY request_id)
SELECT r.request_id, coalesce(h.total, 0) AS total, coalesce(h.completed, 0) AS completed,
  coalesce(h.failed, 0) AS failed, h.completed_pct, h.failed_pct, h.atv_usd
FROM slice_requests r LEFT JOIN h USING (request_id)"""

SLICE_DROPOFF_RATE_SQL = sql.FACTS + sql.PAIRS + f"""SELECT request_id, corridor, count(*) AS total_transactions,
  count(*) FILTER (WHERE is_dropped_off) AS dropped_off,
  {sql.pct("count(*) FILTER (WHERE is_dropped_off)", "count(*)")} AS dropoff_rate_pct
FROM p GROUP BY request_id, corridor"""

SLICE_ATV_TREND_SQL = sql.FACTS + sql.PAIRS + ", " + sql.trend_body("pa", "request_id, corridor")

SLICE_TOP_PROBLEM_LANES_SQL = sql.FACTS + sql.PAIRS + ", s AS (WITH " + sql.risk_body(
    "pa", "request_id, corridor, payout_method"
) + """),
k AS (SELECT s.*, q.top_n, CAST(row_number() OVER (PARTITION BY s.request_id
        ORDER BY risk_score DESC, corridor, payout_method) AS INTEGER) AS rank
      FROM s JOIN slice_requests q USING (request_id))
SELECT request_id, rank, corridor, payout_method, volume, atv_change_pct, failure_rate_pct, risk_score,
  est_recoverable_monthly_usd FROM k WHERE rank <= top_n"""

SLICE_FAILURE_MATRIX_SQL = sql.FACTS + sql.PAIRS + f""", f AS (
  SELECT request_id, corridor, payout_method,
    {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failure_rate_pct
  FROM p GROUP BY request_id, corridor, payout_method)
SELECT request_id, corridor,
""" + ",\n".join(
    f"  max(failure_rate_pct) FILTER (WHERE payout_method = '{m}') AS {m}" for m in reshape.PAYOUT_METHODS
) + "\nFROM f GROUP BY request_id, corridor"
