"""Index of the DuckDB reference SQL of each query, by query name."""

from __future__ import annotations

from corridorlens.streaming import jobs as streaming_jobs
from corridorlens.plans import causes, dashboard, history, insights, reports

ORACLE_SQL = {
    "dropoff_rate_by_corridor": reports.DROPOFF_RATE_BY_CORRIDOR_SQL,
    "atv_by_payout_method": reports.ATV_BY_PAYOUT_METHOD_SQL,
    "failure_rate_by_lane": reports.FAILURE_RATE_BY_LANE_SQL,
    "worst_failing_lanes": reports.WORST_FAILING_LANES_SQL,
    "speed_failure_profile": reports.SPEED_FAILURE_PROFILE_SQL,
    "headline_kpis": reports.HEADLINE_KPIS_SQL,
    "trend_anchor": reports.TREND_ANCHOR_SQL,
    "atv_trend_by_corridor": reports.ATV_TREND_BY_CORRIDOR_SQL,
    "lane_risk_scores": reports.LANE_RISK_SCORES_SQL,
    "top_problem_lanes": reports.TOP_PROBLEM_LANES_SQL,
    "period_membership": reports.PERIOD_MEMBERSHIP_SQL,
    "failure_matrix": reports.FAILURE_MATRIX_SQL,
    "trend_long": reports.TREND_LONG_SQL,
    "facet_values": dashboard.FACET_VALUES_SQL,
    "facet_bounds": dashboard.FACET_BOUNDS_SQL,
    "slice_headline_kpis": dashboard.SLICE_HEADLINE_KPIS_SQL,
    "slice_dropoff_rate": dashboard.SLICE_DROPOFF_RATE_SQL,
    "slice_atv_trend": dashboard.SLICE_ATV_TREND_SQL,
    "slice_top_problem_lanes": dashboard.SLICE_TOP_PROBLEM_LANES_SQL,
    "slice_failure_matrix": dashboard.SLICE_FAILURE_MATRIX_SQL,
    "upgrade_archive_facts": history.UPGRADE_ARCHIVE_FACTS_SQL,
    "upsert_fact_archive": history.UPSERT_FACT_ARCHIVE_SQL,
    "archive_atv_by_payout_method": history.ARCHIVE_ATV_BY_PAYOUT_METHOD_SQL,
    "combined_atv_trend": history.COMBINED_ATV_TREND_SQL,
    "late_update_audit": history.LATE_UPDATE_AUDIT_SQL,
    "lifecycle_funnel": insights.LIFECYCLE_FUNNEL_SQL,
    "completion_time_by_lane": insights.COMPLETION_TIME_BY_LANE_SQL,
    "daily_corridor_atv": insights.DAILY_CORRIDOR_ATV_SQL,
    "speed_amount_correlation": insights.SPEED_AMOUNT_CORRELATION_SQL,
    "daily_atv_anomalies": insights.DAILY_ATV_ANOMALIES_SQL,
    "stream_dropoff_by_corridor": reports.DROPOFF_RATE_BY_CORRIDOR_SQL,
    "stream_headline_kpis": reports.HEADLINE_KPIS_SQL,
    "stream_hourly_arrivals": streaming_jobs.STREAM_HOURLY_ARRIVALS_SQL,
    "value_change_bridge": insights.VALUE_CHANGE_BRIDGE_SQL,
    "atv_change_decomposition": insights.ATV_CHANGE_DECOMPOSITION_SQL,
    "lane_failure_drift": insights.LANE_FAILURE_DRIFT_SQL,
    "corridor_weekly_kpis": insights.CORRIDOR_WEEKLY_KPIS_SQL,
    "fact_version_history": causes.FACT_VERSION_HISTORY_SQL,
    "daily_kpi_restatement": causes.DAILY_KPI_RESTATEMENT_SQL,
    "overdue_transfers": causes.OVERDUE_TRANSFERS_SQL,
    "atv_break_date": causes.ATV_BREAK_DATE_SQL,
    "failure_before_atv_fall": causes.FAILURE_BEFORE_ATV_FALL_SQL,
    "past_corridor_reports": causes.PAST_CORRIDOR_REPORTS_SQL,
}
