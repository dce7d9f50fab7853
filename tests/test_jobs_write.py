"""Write steps and reports of the ingestion and edit jobs."""

import pytest
from pyspark.sql import functions as F

from upkeep.plans import failures, tickets, work_orders
from upkeep.sources.tables import read_current, read_table


def test_failure_log_stores_rejects_apart(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "failure_log")
    clean, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    n_clean, n_rejects = failures.store_failure_log(raw, clean, rejects)
    assert read_current(spark, clean).count() == raw.count() == n_clean
    assert read_current(spark, rejects).count() == failures.failure_log_rejects(spark, odd_dir).count() == n_rejects
    reasons = {r[0] for r in read_current(spark, rejects).select("reason").distinct().collect()}
    assert reasons <= {"unknown_month", "missing_repair_time", "unreadable_repair_time", "negative_repair_time"}


def test_failure_log_needs_a_site_column(spark):
    # A failure row made up for the test, without its site column.
    raw = spark.createDataFrame([("ENERO", "COCINA")], "month_name string, area string")
    with pytest.raises(ValueError, match="month_name"):
        failures.clean_failures(raw)


def test_edits_with_unknown_keys_are_reported(spark, odd_dir):
    t = tickets.read_tickets(spark, odd_dir)
    e = tickets.read_edits(spark, odd_dir)
    unknown = tickets.unknown_edits(t, e)
    known_keys = {r[0].strip().upper() for r in t.select("ticket_no").collect()}
    expected = sum(1 for r in e.select("ticket_no").collect() if r[0].strip().upper() not in known_keys)
    assert unknown.count() == expected
    # Applying only the unknown edits changes nothing.
    before = sorted(tuple(r) for r in t.collect())
    assert sorted(tuple(r) for r in tickets.apply_edits(t, unknown).collect()) == before


def test_work_orders_store_by_file_year(spark, sf_dir, tmp_path):
    wo = work_orders.read_work_orders(spark, sf_dir)
    target = str(tmp_path / "wo")
    assert work_orders.store_work_orders(wo, target) == wo.count()
    stored = read_current(spark, target)
    assert stored.where(F.col("file_year") == 2024).count() == \
        work_orders.with_file_period(wo).where(F.col("file_year") == 2024).count()
