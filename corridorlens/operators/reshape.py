"""Reshapes of KPI tables for charts: a long trend table and a failure-rate grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the failure grid, one per payout method, in this fixed order.
PAYOUT_METHODS = ("bank_transfer", "cash_pickup", "debit_card", "mobile_wallet", "unknown")

PERIOD_LABELS = {"atv_prior_30d": "Prior 30 days", "atv_last_30d": "Last 30 days"}


def trend_long(trend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per corridor and period ('Prior 30 days', 'Last 30 days') with that period's ATV."""
    long = trend.unpivot(
        [*by, "corridor"], list(PERIOD_LABELS), variableColumnName="_period", valueColumnName="atv_usd"
    )
    label = F.when(F.col("_period") == "atv_prior_30d", F.lit(PERIOD_LABELS["atv_prior_30d"])).otherwise(
        F.lit(PERIOD_LABELS["atv_last_30d"])
    )
    return long.select(*by, "corridor", label.alias("period"), "atv_usd").orderBy(*by, "corridor", F.desc("period"))


def failure_matrix(rates: DataFrame, by: Sequence[str] = (), methods: Sequence[str] = PAYOUT_METHODS) -> DataFrame:
    """Pivot lane failure rates to one row per corridor and one column per payout method.

    A corridor without a lane for a method gets null there, not 0. Methods
    outside ``methods`` fill no column, but their corridor still gets a row.
    """
    grid = rates.groupBy(*by, "corridor").pivot("payout_method", list(methods)).agg(F.first("failure_rate_pct"))
    return grid.select(*by, "corridor", *[F.col(m).cast("double").alias(m) for m in methods]).orderBy(
        *by, "corridor"
    )
