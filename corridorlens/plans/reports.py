"""KPI queries over the fact table of a folder of tables, and the text KPI report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.operators import kpis, periods, reshape
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.common import facts_of

# Fact columns each family of queries reads.
SETTLED_COLUMNS = ("is_completed", "amount_is_valid", "amount_usd")
LANE_FAILURE = ("corridor", "payout_method", "is_failed")
TREND = ("corridor", "initiated_at", *SETTLED_COLUMNS)
RISK = ("corridor", "payout_method", "is_failed", "initiated_at", *SETTLED_COLUMNS)
REPORT_COLUMNS = (*RISK, "delivery_speed_label", "is_dropped_off")


def dropoff_rate_by_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of transfers per corridor that never completed."""
    return kpis.dropoff_rate_by_corridor(facts_of(spark, base_dir, ("corridor", "is_dropped_off")))


def atv_by_payout_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATV of settled transfers per payout method."""
    return kpis.atv_by_payout_method(facts_of(spark, base_dir, ("payout_method", *SETTLED_COLUMNS)))


def failure_rate_by_lane(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per corridor and payout method."""
    return kpis.failure_rate_by_lane(facts_of(spark, base_dir, LANE_FAILURE))


def worst_failing_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten lanes that fail most often."""
    return kpis.worst_failing_lanes(facts_of(spark, base_dir, LANE_FAILURE))


def speed_failure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate and ATV per delivery speed label."""
    return kpis.speed_failure_profile(facts_of(spark, base_dir, ("delivery_speed_label", "is_failed", *SETTLED_COLUMNS)))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard headline figures over the whole fact table."""
    return kpis.headline_kpis(facts_of(spark, base_dir, ("is_failed", *SETTLED_COLUMNS)))


def trend_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data anchor and the starts of both comparison periods."""
    return periods.trend_anchor(facts_of(spark, base_dir, ("initiated_at", *SETTLED_COLUMNS)))


def atv_trend_by_corridor(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATV per corridor, last 30 days against the 30 before."""
    return periods.atv_trend_by_corridor(facts_of(spark, base_dir, TREND, stored=True))


def lane_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk score and recoverable value of every lane with history in both periods."""
    return periods.lane_risk_scores(facts_of(spark, base_dir, RISK, stored=True))


def top_problem_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three lanes with the highest risk score."""
    return periods.top_problem_lanes(facts_of(spark, base_dir, RISK, stored=True))


def period_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison period of every transfer."""
    return periods.period_membership(facts_of(spark, base_dir, ("transaction_id", "initiated_at", *SETTLED_COLUMNS), stored=True))


def failure_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lane failure rates as a corridor by payout-method grid."""
    return reshape.failure_matrix(kpis.failure_rate_by_lane(facts_of(spark, base_dir, LANE_FAILURE)))


def trend_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corridor ATV trend as one row per corridor and period."""
    return reshape.trend_long(periods.atv_trend_by_corridor(facts_of(spark, base_dir, TREND, stored=True)))


def kpi_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """The sections of the KPI report, each a DataFrame in its intended order."""
    return {
        "dropoff_rate_by_corridor": kpis.dropoff_rate_by_corridor(facts),
        "atv_by_payout_method": kpis.atv_by_payout_method(facts),
        "worst_failing_lanes": kpis.worst_failing_lanes(facts),
        "speed_failure_profile": kpis.speed_failure_profile(facts),
        "atv_trend_by_corridor": periods.atv_trend_by_corridor(facts),
        "top_problem_lanes": periods.top_problem_lanes(facts),
    }


# What orders the lines of each report section, ascending.
SECTION_ORDER = {
    "dropoff_rate_by_corridor": "-dropoff_rate_pct",
    "atv_by_payout_method": "atv_usd",
    "worst_failing_lanes": "rank",
    "speed_failure_profile": "-failure_rate_pct",
    "atv_trend_by_corridor": "atv_change_pct",
    "top_problem_lanes": "rank",
}


def kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text KPI report over one fact table: one line per KPI row, by section.

    Sections: drop-off by corridor, ATV by payout method, the ten worst lanes,
    the speed profile, the 30-day ATV trend and the top problem lanes. The fact
    table is materialized once and every section reads it.
    """
    facts = facts_of(spark, base_dir, REPORT_COLUMNS, stored=True)
    return kpi_text(kpi_tables(facts))


def kpi_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Report lines (section_no, section, position, text), sorted by section, position and text.

    ``position`` is the measure that orders the lines of a section, negated where
    the largest comes first. Labels are unbounded text, so lines are sorted across
    tasks rather than numbered in one.
    """
    parts = []
    for number, (name, table) in enumerate(tables.items()):
        fields = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("n/a"))) for c in table.columns]
        parts.append(
            table.select(
                F.lit(number).alias("section_no"),
                F.lit(name).alias("section"),
                F.expr(SECTION_ORDER[name]).cast("double").alias("position"),
                F.concat_ws("  ", *fields).alias("text"),
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("section_no", "position", "text")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DROPOFF_RATE_BY_CORRIDOR_SQL = sql.FACTS + f"""SELECT corridor, count(*) AS total_transactions,
  count(*) FILTER (WHERE is_dropped_off) AS dropped_off,
  {sql.pct("count(*) FILTER (WHERE is_dropped_off)", "count(*)")} AS dropoff_rate_pct
FROM facts GROUP BY corridor"""

ATV_BY_PAYOUT_METHOD_SQL = sql.FACTS + f"""SELECT payout_method, count(*) AS completed_count,
  {sql.rnd(sql.mean("amount_usd"), 2)} AS atv_usd
FROM facts WHERE {sql.SETTLED} GROUP BY payout_method"""

FAILURE_RATE_BY_LANE_SQL = sql.FACTS + f"""SELECT corridor, payout_method, count(*) AS total,
  count(*) FILTER (WHERE is_failed) AS failed,
  {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failure_rate_pct
FROM facts GROUP BY corridor, payout_method"""

WORST_FAILING_LANES_SQL = sql.FACTS + f""", f AS ({FAILURE_RATE_BY_LANE_SQL[len(sql.FACTS):]})
SELECT CAST(row_number() OVER (ORDER BY failure_rate_pct DESC, corridor, payout_method) AS INTEGER) AS rank, *
FROM f ORDER BY rank LIMIT 10"""

SPEED_FAILURE_PROFILE_SQL = sql.FACTS + f"""SELECT delivery_speed_label,
  {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failure_rate_pct,
  {sql.rnd(sql.mean(f"CASE WHEN {sql.SETTLED} THEN amount_usd END"), 2)} AS atv_usd,
  count(*) AS count
FROM facts GROUP BY delivery_speed_label"""

HEADLINE_KPIS_SQL = sql.FACTS + f"""SELECT count(*) AS total,
  count(*) FILTER (WHERE is_completed) AS completed, count(*) FILTER (WHERE is_failed) AS failed,
  {sql.pct("count(*) FILTER (WHERE is_completed)", "count(*)")} AS completed_pct,
  {sql.pct("count(*) FILTER (WHERE is_failed)", "count(*)")} AS failed_pct,
  {sql.rnd(sql.mean(f"CASE WHEN {sql.SETTLED} THEN amount_usd END"), 2)} AS atv_usd
FROM facts"""

TREND_ANCHOR_SQL = sql.FACTS + f""", m AS (SELECT max(initiated_at) FILTER (WHERE {sql.SETTLED}) AS anchor FROM facts)
SELECT anchor, anchor - INTERVAL 30 DAY AS last_start, anchor - INTERVAL 60 DAY AS prior_start FROM m"""

ATV_TREND_BY_CORRIDOR_SQL = sql.FACTS + f", {sql.anchored('facts')},\n" + sql.trend_body("a", "corridor")

LANE_RISK_SCORES_SQL = sql.FACTS + f", {sql.anchored('facts')},\n" + sql.risk_body("a", "corridor, payout_method")

TOP_PROBLEM_LANES_SQL = (
    sql.FACTS
    + f", {sql.anchored('facts')},\n"
    + "s AS (WITH "
    + sql.risk_body("a", "corridor, payout_method")
    + """)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, corridor, payout_method) AS INTEGER) AS rank,
  corridor, payout_method, volume, atv_change_pct, failure_rate_pct, risk_score, est_recoverable_monthly_usd
FROM s ORDER BY rank LIMIT 3"""
)

PERIOD_MEMBERSHIP_SQL = sql.FACTS + f", {sql.anchored('facts')}\n" + """SELECT transaction_id,
  CASE WHEN initiated_at >= last_start THEN 'last'
       WHEN initiated_at >= prior_start AND initiated_at < last_start THEN 'prior' END AS period
FROM a"""

FAILURE_MATRIX_SQL = sql.FACTS + f""", f AS ({FAILURE_RATE_BY_LANE_SQL[len(sql.FACTS):]})
SELECT corridor,
""" + ",\n".join(
    f"  max(failure_rate_pct) FILTER (WHERE payout_method = '{m}') AS {m}" for m in reshape.PAYOUT_METHODS
) + "\nFROM f GROUP BY corridor"

TREND_LONG_SQL = sql.FACTS + f", {sql.anchored('facts')},\n" + "tr AS (WITH " + sql.trend_body("a", "corridor") + """)
SELECT corridor, 'Prior 30 days' AS period, atv_prior_30d AS atv_usd FROM tr
UNION ALL SELECT corridor, 'Last 30 days', atv_last_30d FROM tr"""
