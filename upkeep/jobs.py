"""The catalogue of jobs by name, for programs and the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upkeep.plans import (exports, failures, history, models, rates, refresh, replay, selections, spelling, stops, summaries,
                          tickets, work_orders)
from upkeep.streaming import alerts, counts, tickets as ticket_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f for f in [
        failures.ingest_failure_log, failures.failure_log_rejects, failures.monthly_reliability_report,
        failures.reliability_baseline, failures.reliability_thresholds, failures.operating_hours,
        failures.overall_kpis, failures.executive_summary, failures.kpi_status_by_month, failures.mttr_by_area,
        failures.reliability_by_site, failures.reliability_by_site_month, failures.reliability_by_area_month,
        failures.failure_types_by_area, failures.failure_type_counts, failures.failure_dimension_values,
        failures.filter_failures, failures.approx_repair_quantiles_by_site, failures.site_failure_pareto,
        work_orders.ingest_work_order_exports, work_orders.work_orders_by_area, work_orders.work_orders_with_total,
        work_orders.work_order_area_share, work_orders.filter_work_orders, work_orders.work_orders_by_area_month,
        work_orders.work_order_schedule_lag, work_orders.work_order_duplicate_lines,
        work_orders.approx_distinct_work_orders_by_area,
        tickets.open_tickets, tickets.open_ticket_count, tickets.missing_close_date, tickets.ticket_ages,
        tickets.backlog_report, tickets.owner_backlog_by_band, tickets.open_parts_by_category,
        tickets.ticket_key_collisions, tickets.backfill_close_dates, tickets.close_tickets, tickets.reopen_tickets,
        tickets.assign_owners, tickets.apply_ticket_edits, tickets.export_tickets_json,
        exports.ingest_ticket_export, exports.export_preview, exports.vanished_tickets, exports.carry_owner,
        exports.upsert_tickets, exports.sync_ticket_snapshot, exports.sync_summary, exports.snapshot_key_rejects,
        exports.replay_ticket_exports, exports.export_backlog_trend, exports.ticket_reappearances,
        exports.ticket_resolution_days, exports.owner_workload_by_export,
        exports.export_backlog_aging, tickets.ticket_owner_changes,
        history.load_corrective_history, history.history_status_counts, history.history_status_breakdown,
        history.history_monthly_trend, history.history_yearly_monthly_trend, history.top_locations,
        history.rows_in_top_locations, history.description_categories, history.categories_by_location,
        history.part_demand_by_location_month, history.filter_history_period, history.history_page,
        history.history_duplicate_orders, history.approx_top_history_locations, history.history_analysis,
        history.repeat_orders_by_asset,
        replay.rebuild_ticket_table, replay.rebuild_ticket_table_rejects, replay.ticket_state_at_edit,
        refresh.refresh_dashboard_tables, alerts.ticket_age_alerts, summaries.repair_time_summaries,
        counts.stream_work_order_counts, counts.stream_history_monthly, ticket_streams.stream_ticket_exports,
        ticket_streams.stream_ticket_edits,
        selections.filtered_executive_summary, selections.filtered_reliability_report,
        stops.time_between_failures, stops.site_downtime_by_month, stops.failures_during_repairs,
        failures.repair_time_outliers, rates.rate_changes, spelling.misspelt_part_words,
        work_orders.current_work_orders, history.uncategorised_words, exports.tickets_as_of_export,
        tickets.time_to_close_curve,
        models.repair_time_model, models.failure_count_forecast, models.description_category_model,
    ]
}


def run(spark: SparkSession, name: str, data_dir: str, **parameters) -> DataFrame:
    """Run the job called ``name`` over the tables in ``data_dir``."""
    return JOBS[name](spark, data_dir, **parameters)
