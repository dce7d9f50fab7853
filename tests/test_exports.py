"""Replaying exports in closed form equals applying one sync per export in order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from upkeep.plans import exports, tickets
from upkeep.sources.tables import read_current, read_report


def sequential_replay(stored_rows, lines, clear_on_reopen=False, keep_close_dates=False):
    """Apply the sync rules export by export, as a person would, on plain rows."""
    state = [dict(r) for r in stored_rows]
    next_id = max([r["id"] for r in state], default=0)
    days = sorted({ln["export_day"] for ln in lines})
    for day in days:
        snap = {}
        for ln in lines:
            if ln["export_day"] != day or ln["ticket_no"] is None:
                continue
            snap.setdefault(ln["ticket_no"], set()).add((ln["part"], ln["quantity"], ln["opened_on"]))
        valid = {k: next(iter(v)) for k, v in snap.items() if len(v) == 1}
        seen = set()
        for r in state:
            k = r["ticket_no"].strip().upper()
            seen.add(k)
            if k not in snap:
                already = r["status"] is not None and r["status"].upper() == "REALIZADO"
                if not (keep_close_dates and already):
                    r["status"], r["closed_on"] = "REALIZADO", day
            elif k in valid:
                r["part"], r["quantity"], r["opened_on"] = valid[k]
                r["status"] = "PENDIENTE"
                r["owner"] = r["owner"] if r["owner"] is not None else ""
                if clear_on_reopen:
                    r["closed_on"] = None
        for k in sorted(valid):
            if k in seen:
                continue
            next_id += 1
            part, qty, opened = valid[k]
            state.append(dict(id=next_id, ticket_no=k, part=part, quantity=qty, opened_on=opened,
                              closed_on=None, status="PENDIENTE", owner=""))
    return state


def _strip_unicode(s):
    return s.strip() if s is not None else None


@pytest.mark.parametrize("which,clear,keep", [("sf_dir", False, False), ("odd_dir", False, False),
                                              ("odd_dir", True, False), ("sf_dir", False, True),
                                              ("odd_dir", True, True)])
def test_replay_equals_sequential_syncs(spark, request, which, clear, keep):
    data_dir = request.getfixturevalue(which)
    stored = [r.asDict() for r in tickets.read_tickets(spark, data_dir).collect()]
    lines = [r.asDict() for r in exports.read_export_lines(spark, data_dir).collect()]
    expected = sequential_replay(stored, lines, clear, keep)
    got = [r.asDict() for r in exports.apply_exports(tickets.read_tickets(spark, data_dir),
                                                     exports.read_export_lines(spark, data_dir),
                                                     clear, keep).collect()]
    cols = ["ticket_no", "part", "quantity", "opened_on", "closed_on", "status", "owner"]
    # Ids of inserted tickets are any unused ids; compare stored ids and the rest by key.
    exp = sorted(tuple(r[c] for c in cols) for r in expected)
    act = sorted(tuple(r[c] for c in cols) for r in got)
    assert len(exp) == len(act)
    assert exp == act
    stored_ids = {r["id"] for r in stored}
    new_ids = [r["id"] for r in got if r["id"] not in stored_ids]
    assert len(set(new_ids)) == len(new_ids)
    assert all(i > max(stored_ids) for i in new_ids)


def test_sync_of_a_small_snapshot(spark):
    # Tickets and export lines made up for the test.
    d = dt.date
    stored = spark.createDataFrame(
        [(1, "CM1", "Valvula", 1, d(2024, 5, 31), None, "PENDIENTE", "PROVEEDOR"),
         (2, "CM2", "Foco", 4, d(2024, 6, 15), None, "PENDIENTE", None),
         (3, "CM3", "Bisagra", 2, d(2024, 4, 1), d(2024, 4, 10), "REALIZADO", "CLIENTE"),
         (4, "CM4", "Sensor", 1, d(2024, 5, 1), d(2024, 5, 5), "REALIZADO", "CONTRATISTA"),
         (5, " cm5 ", "Tubo", 1, d(2024, 5, 1), None, "PENDIENTE", "CLIENTE")],
        "id long, ticket_no string, part string, quantity long, opened_on date, closed_on date, "
        "status string, owner string")
    raw = spark.createDataFrame(
        [("open_cm_20240630.csv", " cm1 ", "Valvula pz: 2", "May 31, 2024 8:05 AM"),
         ("open_cm_20240630.csv", "CM4", "Sensor", "May\u00a0 1,  2024 9:00 AM"),
         ("open_cm_20240630.csv", "CM8", None, "Jun 1, 2024 1:00 PM"),
         ("open_cm_20240630.csv", "CM9", "Cortina PZAS=3", "Ene 5, 2024"),
         ("open_cm_20240630.csv", "CM5", "Tubo", None),
         ("open_cm_20240630.csv", "CM5", "Tubo pz 2", None),
         ("open_cm_20240630.csv", "  ", "sin clave", None)],
        "export_file string, wonum string, longdesc string, rptdate string")
    lines = exports.prepare_export_lines(raw)
    out = {r["ticket_no"]: r.asDict() for r in exports.sync(stored, lines).collect()}
    assert out["CM1"]["quantity"] == 2 and out["CM1"]["owner"] == "PROVEEDOR"
    assert out["CM1"]["status"] == "PENDIENTE"
    assert out["CM2"]["status"] == "REALIZADO" and out["CM2"]["closed_on"] == d(2024, 6, 30)
    assert out["CM3"]["closed_on"] == d(2024, 6, 30)
    assert out["CM4"]["status"] == "PENDIENTE" and out["CM4"]["closed_on"] == d(2024, 5, 5)
    assert out["CM4"]["opened_on"] == d(2024, 5, 1)
    assert out[" cm5 "]["status"] == "PENDIENTE" and out[" cm5 "]["quantity"] == 1  # quarantined: unchanged
    assert out["CM8"]["part"] == "" and out["CM8"]["owner"] == "" and out["CM8"]["id"] == 6
    assert out["CM9"]["opened_on"] is None and out["CM9"]["quantity"] == 3 and out["CM9"]["id"] == 7
    summary = exports.summarize_sync(stored, lines).collect()[0].asDict()
    assert summary == dict(rows_loaded=4, new_tickets=2, refreshed_tickets=2, closed_tickets=2,
                           quarantined_lines=3)


def test_replay_resumes_without_applying_twice(spark, sf_dir, tmp_path):
    stored = tickets.read_tickets(spark, sf_dir)
    lines = exports.read_export_lines(spark, sf_dir)
    days = sorted(r[0] for r in lines.select("export_day").distinct().collect())
    state = str(tmp_path / "state")
    first = exports.replay_into(spark, stored, lines.where(lines.export_day <= days[5]), state)
    assert first.count() >= stored.count()
    final = exports.replay_into(spark, stored, lines, state)
    again = exports.replay_into(spark, stored, lines, state)
    expected = exports.replay_ticket_exports(spark, sf_dir)
    cols = ["ticket_no", "part", "quantity", "opened_on", "closed_on", "status", "owner"]
    rows = lambda df: sorted(tuple(r) for r in df.select(*cols).collect())
    assert rows(final) == rows(expected) == rows(again)


def test_write_sync_reports_and_writes_once(spark, sf_dir, tmp_path):
    stored = tickets.read_tickets(spark, sf_dir)
    snap = exports.latest_export(exports.read_export_lines(spark, sf_dir))
    target = str(tmp_path / "next")
    written = exports.write_sync(stored, snap, target)
    report = read_report(spark, target)
    assert report.pop("rows") == written.count() == stored.count() + report["new_tickets"]
    assert report == exports.summarize_sync(stored, snap).collect()[0].asDict()
    before = sorted(map(tuple, written.collect()))
    # A table with a row that cannot be stored is refused whole, and the last one stays.
    with pytest.raises(Exception, match="without id or number"):
        exports.write_sync(stored.withColumn("id", F.when(F.col("id") != 5, F.col("id"))), snap, target)
    assert sorted(map(tuple, read_current(spark, target).collect())) == before


def test_empty_snapshot_changes_nothing(spark, sf_dir):
    stored = tickets.read_tickets(spark, sf_dir)
    empty = exports.read_export_lines(spark, sf_dir).limit(0)
    assert sorted(tuple(r) for r in exports.sync(stored, empty).collect()) == \
        sorted(tuple(r) for r in stored.collect())
