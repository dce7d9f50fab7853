"""Each query against its DuckDB statement over the sf0.01 and odd tables."""

import importlib

import pytest

from tests.compare import assert_same

CASES = [
    ("failures", "ingest_failure_log", "INGEST_FAILURE_LOG_SQL"),
    ("failures", "failure_log_rejects", "FAILURE_LOG_REJECTS_SQL"),
    ("failures", "monthly_reliability_report", "MONTHLY_RELIABILITY_REPORT_SQL"),
    ("failures", "reliability_baseline", "RELIABILITY_BASELINE_SQL"),
    ("failures", "reliability_thresholds", "RELIABILITY_THRESHOLDS_SQL"),
    ("failures", "operating_hours", "OPERATING_HOURS_SQL"),
    ("failures", "mttr_by_area", "MTTR_BY_AREA_SQL"),
    ("failures", "reliability_by_site", "RELIABILITY_BY_SITE_SQL"),
    ("failures", "reliability_by_site_month", "RELIABILITY_BY_SITE_MONTH_SQL"),
    ("failures", "reliability_by_area_month", "RELIABILITY_BY_AREA_MONTH_SQL"),
    ("failures", "failure_types_by_area", "FAILURE_TYPES_BY_AREA_SQL"),
    ("failures", "failure_type_counts", "FAILURE_TYPE_COUNTS_SQL"),
    ("failures", "failure_dimension_values", "FAILURE_DIMENSION_VALUES_SQL"),
    ("failures", "filter_failures", "FILTER_FAILURES_SQL"),
    ("failures", "kpi_status_by_month", "KPI_STATUS_BY_MONTH_SQL"),
    ("failures", "overall_kpis", "OVERALL_KPIS_SQL"),
    ("failures", "executive_summary", "EXECUTIVE_SUMMARY_SQL"),
    ("work_orders", "ingest_work_order_exports", "INGEST_WORK_ORDER_EXPORTS_SQL"),
    ("work_orders", "work_orders_by_area", "WORK_ORDERS_BY_AREA_SQL"),
    ("work_orders", "filter_work_orders", "FILTER_WORK_ORDERS_SQL"),
    ("work_orders", "work_orders_with_total", "WORK_ORDERS_WITH_TOTAL_SQL"),
    ("work_orders", "work_order_area_share", "WORK_ORDER_AREA_SHARE_SQL"),
    ("work_orders", "work_orders_by_area_month", "WORK_ORDERS_BY_AREA_MONTH_SQL"),
    ("work_orders", "work_order_schedule_lag", "WORK_ORDER_SCHEDULE_LAG_SQL"),
    ("work_orders", "work_order_duplicate_lines", "WORK_ORDER_DUPLICATE_LINES_SQL"),
    ("tickets", "open_tickets", "OPEN_TICKETS_SQL"),
    ("tickets", "open_ticket_count", "OPEN_TICKET_COUNT_SQL"),
    ("tickets", "missing_close_date", "MISSING_CLOSE_DATE_SQL"),
    ("tickets", "ticket_ages", "TICKET_AGES_SQL"),
    ("tickets", "backlog_report", "BACKLOG_REPORT_SQL"),
    ("tickets", "owner_backlog_by_band", "OWNER_BACKLOG_BY_BAND_SQL"),
    ("tickets", "ticket_key_collisions", "TICKET_KEY_COLLISIONS_SQL"),
    ("tickets", "backfill_close_dates", "BACKFILL_CLOSE_DATES_SQL"),
    ("tickets", "close_tickets", "CLOSE_TICKETS_SQL"),
    ("tickets", "reopen_tickets", "REOPEN_TICKETS_SQL"),
    ("tickets", "apply_ticket_edits", "APPLY_TICKET_EDITS_SQL"),
    ("tickets", "assign_owners", "ASSIGN_OWNERS_SQL"),
    ("tickets", "open_parts_by_category", "OPEN_PARTS_BY_CATEGORY_SQL"),
    ("tickets", "export_tickets_json", "EXPORT_TICKETS_JSON_SQL"),
    ("exports", "ingest_ticket_export", "INGEST_TICKET_EXPORT_SQL"),
    ("exports", "export_preview", "EXPORT_PREVIEW_SQL"),
    ("exports", "vanished_tickets", "VANISHED_TICKETS_SQL"),
    ("exports", "carry_owner", "CARRY_OWNER_SQL"),
    ("exports", "sync_ticket_snapshot", "SYNC_TICKET_SNAPSHOT_SQL"),
    ("exports", "upsert_tickets", "UPSERT_TICKETS_SQL"),
    ("exports", "sync_summary", "SYNC_SUMMARY_SQL"),
    ("exports", "snapshot_key_rejects", "SNAPSHOT_KEY_REJECTS_SQL"),
    ("exports", "ticket_reappearances", "TICKET_REAPPEARANCES_SQL"),
    ("exports", "ticket_resolution_days", "TICKET_RESOLUTION_DAYS_SQL"),
    ("exports", "export_backlog_trend", "EXPORT_BACKLOG_TREND_SQL"),
    ("history", "load_corrective_history", "LOAD_CORRECTIVE_HISTORY_SQL"),
    ("history", "filter_history_period", "FILTER_HISTORY_PERIOD_SQL"),
    ("history", "history_status_counts", "HISTORY_STATUS_COUNTS_SQL"),
    ("history", "history_status_breakdown", "HISTORY_STATUS_BREAKDOWN_SQL"),
    ("history", "history_monthly_trend", "HISTORY_MONTHLY_TREND_SQL"),
    ("history", "history_yearly_monthly_trend", "HISTORY_YEARLY_MONTHLY_TREND_SQL"),
    ("history", "top_locations", "TOP_LOCATIONS_SQL"),
    ("history", "rows_in_top_locations", "ROWS_IN_TOP_LOCATIONS_SQL"),
    ("history", "description_categories", "DESCRIPTION_CATEGORIES_SQL"),
    ("history", "categories_by_location", "CATEGORIES_BY_LOCATION_SQL"),
    ("history", "part_demand_by_location_month", "PART_DEMAND_BY_LOCATION_MONTH_SQL"),
    ("history", "history_page", "HISTORY_PAGE_SQL"),
    ("history", "history_duplicate_orders", "HISTORY_DUPLICATE_ORDERS_SQL"),
    ("failures", "site_failure_pareto", "SITE_FAILURE_PARETO_SQL"),
    ("exports", "owner_workload_by_export", "OWNER_WORKLOAD_BY_EXPORT_SQL"),
    ("tickets", "ticket_owner_changes", "TICKET_OWNER_CHANGES_SQL"),
    ("exports", "export_backlog_aging", "EXPORT_BACKLOG_AGING_SQL"),
    ("history", "repeat_orders_by_asset", "REPEAT_ORDERS_BY_ASSET_SQL"),
]


def _case_ids():
    return [c[1] for c in CASES]


@pytest.mark.parametrize("module,func,sql", CASES, ids=_case_ids())
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_query_matches_sql(spark, request, module, func, sql, which):
    data_dir = request.getfixturevalue(which)
    mod = importlib.import_module(f"upkeep.plans.{module}")
    if not hasattr(mod, sql):
        pytest.skip(f"no statement {sql}")
    df = getattr(mod, func)(spark, data_dir)
    assert_same(df, data_dir, getattr(mod, sql))
