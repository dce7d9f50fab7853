"""Physical plans: no Python evaluation in the query jobs, and pruned history reads."""

import pytest

from upkeep.plans import exports, failures, history, tickets, work_orders

JOBS = [failures.monthly_reliability_report, failures.executive_summary, failures.reliability_by_site,
        failures.failure_dimension_values, work_orders.work_orders_by_area_month, work_orders.work_order_schedule_lag,
        tickets.backlog_report, tickets.apply_ticket_edits, exports.replay_ticket_exports, exports.sync_summary,
        exports.ticket_resolution_days, history.history_analysis, history.categories_by_location, history.history_page]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_query_plans(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, node


def test_period_filter_prunes_stored_years(spark, sf_dir, tmp_path):
    target = str(tmp_path / "history")
    history.replace_history(history.read_history(spark, sf_dir), target)
    stored = history.read_stored_history(spark, target)
    df = history.period(stored, 2024, 1, 6)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert df.count() == history.filter_history_period(spark, sf_dir).count()


def test_failure_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(failures.monthly_reliability_report(spark, sf_dir))
    assert "ReadSchema: struct<month_name:string,repair_min:string>" in plan
