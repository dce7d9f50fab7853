"""Measured time between failures and down time, worked by hand and minute by minute."""

import datetime as dt

from upkeep.plans import history, stops, tickets, work_orders

SCHEMA = "site string, failed_at timestamp_ntz, repair_min double"


def at(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour)


def test_time_between_failures(spark, tmp_path):
    rows = [("a ", at(1)), ("A", at(1)), ("A", at(2)), ("A", at(5)), (" A", at(3)), ("B", at(1)), ("", at(1)), (None, at(2)), ("A", None)]
    spark.createDataFrame([(*r, 5.0) for r in rows], SCHEMA).write.parquet(str(tmp_path / "dated_failures.parquet"))
    row, = stops.time_between_failures(spark, str(tmp_path)).collect()
    assert tuple(row) == ("A", 4, 32.0, 24.0, 48.0, at(5))


def test_downtime_counts_overlaps_once(spark, tmp_path):
    rows = [("A", at(1), 120.0), ("A", at(1, 1), 120.0), ("A", at(1, 1), 30.0), ("A", at(31, 23), 180.0), ("A", at(28, 12, 2), 1e12),
            ("B", at(3), None), ("B", at(4), -5.0), ("B", at(5), float("nan"))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "dated_failures.parquet"))
    found = {(r.site, r.month.month): (r.month_hours, r.down_hours) for r in stops.site_downtime_by_month(spark, str(tmp_path)).collect()}
    assert found == {("A", 1): (744, 4.0), ("A", 2): (696, 38.0), ("B", 1): (744, 0.0), ("B", 2): (696, 0.0)}


def test_downtime_equals_minutes(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/dated_failures.parquet").select("site", "failed_at", "repair_min").collect()
    known = [(r.site.strip().upper(), r.failed_at, r.repair_min) for r in log if r.site and r.site.strip() and r.failed_at]
    site = min(s for s, _, _ in known)
    down = set()
    for s, moment, repair in known:
        if s == site and repair and repair > 0:
            first = int((moment - dt.datetime(2020, 1, 1)).total_seconds() // 60)
            down.update(range(first, first + round(min(repair, 3e6))))
    for r in stops.site_downtime_by_month(spark, odd_dir).where(f"site = '{site}'").collect():
        first = (r.month - dt.date(2020, 1, 1)).days * 1440
        minutes = sum(m in down for m in range(first, first + r.month_hours * 60))
        assert abs(r.down_hours * 60 - minutes) <= 60, r


def test_current_work_orders(spark):
    lines = [("OT_ENERO_2024_U1.xlsx", "1", "old"), ("OT_MARZO_2023_U1.xlsx", " 1", "older"), ("x.xlsx", "1 ", "unknown"), ("x.xlsx", "2", "only")]
    raw = spark.createDataFrame(lines, "source_file string, wonum string, description string")
    found = {r.wonum: (r.description, r.lines) for r in work_orders.latest_lines(work_orders.prepare_work_orders(raw)).collect()}
    assert found == {"1": ("old", 3), "2": ("only", 1)}


def test_uncategorised_words(spark, tmp_path):
    texts = ["reparar cosa cosa", "Reparar válvula", None, "123", "COSA"]
    rows = [("1", "CLOSE", None, None, None, t, None, None, None, None) for t in texts]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in history.HISTORY_COLUMNS)).write.parquet(str(tmp_path / "corrective_history.parquet"))
    found = {r.word: tuple(r)[1:] for r in history.uncategorised_words(spark, str(tmp_path)).collect()}
    assert found == {"REPARAR": (1, 1, 0.5), "COSA": (2, 0, 1.0)}


def test_time_to_close_curve(spark, tmp_path):
    """Four tickets: closed after 2 and 4 days, open for 3 and 32."""
    day = lambda d: dt.date(2024, 12, d)
    rows = [(1, "a", "x", 1, day(1), day(3), "REALIZADO", ""), (2, "b", "x", 1, day(1), day(5), "realizado", ""),
            (3, "c", "x", 1, day(30), None, "PENDIENTE", ""), (4, "d", "x", 1, day(1), day(2), None, ""),
            (5, "e", "x", 1, day(9), day(2), "REALIZADO", ""), (6, "f", "x", 1, None, day(2), "REALIZADO", "")]
    spark.createDataFrame(rows, "id long, ticket_no string, part string, quantity long, opened_on date, closed_on date, status string, owner string") \
        .write.parquet(str(tmp_path / "tickets.parquet"))
    found = [tuple(r)[1:] for r in tickets.time_to_close_curve(spark, str(tmp_path)).orderBy("days").collect()]
    assert found == [(2, 1, 4, 0.75), (4, 1, 2, 0.375)]
