"""The nightly refresh publishes all tables together or none."""

import pytest

from upkeep.plans import exports, failures, history, refresh, replay, tickets

TABLES = ["failures", "work_orders", "history", "tickets", "backlog", "monthly_reliability", "executive_summary", "history_trend", "part_demand"]


def content(df):
    return sorted(map(str, df.collect()))


def test_refresh_publishes_all_or_nothing(spark, odd_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "dashboard")
    first = {r.table_name: r.rows for r in refresh.refresh_dashboard_tables(spark, odd_dir, target).collect()}
    assert sorted(first) == sorted(TABLES)
    published = dict(zip(TABLES, refresh.read_dashboard(spark, target, *TABLES)))
    assert {name: df.count() for name, df in published.items()} == first

    rebuilt = replay.rebuild_ticket_table(spark, odd_dir)
    expected = {"tickets": rebuilt, "backlog": tickets.backlog(rebuilt, tickets.DEFAULT_AS_OF),
                "monthly_reliability": failures.monthly_reliability_report(spark, odd_dir),
                "executive_summary": failures.executive_summary(spark, odd_dir),
                "history_trend": history.history_yearly_monthly_trend(spark, odd_dir),
                "part_demand": history.part_demand_by_location_month(spark, odd_dir)}
    for name, df in expected.items():
        assert content(published[name]) == content(df), name
    bad_failures, bad_keys = refresh.read_dashboard(spark, target, *refresh.REJECTS)
    assert content(bad_failures) == content(failures.failure_log_rejects(spark, odd_dir))
    assert content(bad_keys) == content(exports.snapshot_key_rejects(spark, odd_dir))

    def fail(*_):
        raise RuntimeError("no history")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "part_demand", fail)
        with pytest.raises(RuntimeError):
            refresh.refresh_dashboard_tables(spark, odd_dir, target)
    again, = refresh.read_dashboard(spark, target, "tickets")
    assert again.inputFiles() == published["tickets"].inputFiles()

    second = {r.table_name: r.rows for r in refresh.refresh_dashboard_tables(spark, odd_dir, target).collect()}
    assert second == first
