"""Exports and edits replayed together, against a replay of one event after the other."""

import datetime as dt

import pytest

from upkeep.plans import replay
from upkeep.plans.exports import read_export_lines
from upkeep.plans.tickets import TICKET_COLUMNS, read_edits, read_tickets
from upkeep.sources.tables import read_report

SPACES = " \t\n\u000b\f\r\u0085    　"


def key_of(number):
    return number.strip(SPACES).upper()


def one_by_one(tickets, lines, edits):
    """Final tickets (without ids), rejected edits and what each edit found."""
    table = [dict(t) for t in tickets]
    by_key = {}
    for t in table:
        by_key.setdefault(key_of(t["ticket_no"]), []).append(t)
    exports, listed = {}, set()
    for line in lines:
        keys = exports.setdefault(line["export_day"], {})
        if line["ticket_no"] is not None:
            keys.setdefault(line["ticket_no"], set()).add((line["part"], line["quantity"], line["opened_on"]))
            listed.add(line["ticket_no"])
    events = [((day, 0), day, None) for day in exports]
    events += [((e["acted_at"].date(), 1, e["acted_at"], e["edit_id"]), None, e) for e in edits]
    inserted, missed, found = {}, [], []
    for _, day, edit in sorted(events, key=lambda event: event[0]):
        if day:
            for key, contents in exports[day].items():
                if len(contents) == 1 and key not in by_key:
                    inserted[key] = day
                    by_key[key] = [{"ticket_no": key, "owner": "", "closed_on": None}]
                    table += by_key[key]
                for t in by_key.get(key, []) if len(contents) == 1 else []:
                    t["part"], t["quantity"], t["opened_on"] = next(iter(contents))
                    t["status"], t["owner"] = "PENDIENTE", t["owner"] if t["owner"] is not None else ""
            for key, members in by_key.items():
                for t in members if key not in exports[day] else []:
                    t["status"], t["closed_on"] = "REALIZADO", day
            continue
        if key_of(edit["ticket_no"]) not in by_key:
            missed.append(edit)
        for t in by_key.get(key_of(edit["ticket_no"]), []):
            before = t["status"], t["closed_on"], t["owner"]
            if edit["action"] == "ASSIGN":
                t["owner"] = edit["owner"]
            else:
                closes = edit["action"] == "CLOSE"
                t["status"], t["closed_on"] = ("REALIZADO", edit["acted_at"].date()) if closes else ("PENDIENTE", None)
            found.append((edit["edit_id"], t["ticket_no"], edit["action"], edit["owner"], edit["acted_at"], *before,
                          before != (t["status"], t["closed_on"], t["owner"])))
    rejects = []
    for e in missed:
        key = key_of(e["ticket_no"])
        reason = "not_yet_listed" if key in inserted else "only_quarantined" if key in listed else "unknown_ticket"
        rejects.append((e["edit_id"], e["ticket_no"], e["action"], e["owner"], e["acted_at"], reason, inserted.get(key)))
    return [tuple(t[c] for c in TICKET_COLUMNS[1:]) for t in table], rejects, found


def order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def check(tickets, lines, edits):
    rows = [[r.asDict() for r in df.collect()] for df in (tickets, lines, edits)]
    final, rejects, found = one_by_one(*rows)
    prepared = replay.prepare(tickets, lines, edits)
    rebuilt = replay.rebuild(tickets, prepared)
    assert rebuilt.columns == TICKET_COLUMNS
    result = rebuilt.collect()
    assert order(r[1:] for r in result) == order(final)
    assert len({r.id for r in result}) == len(result)
    assert {(t["id"], t["ticket_no"]) for t in rows[0]} <= {(r.id, r.ticket_no) for r in result}
    assert order(replay.unmatched_edits(prepared).collect()) == order(rejects)
    assert order(replay.states_at_edits(tickets, lines, prepared).collect()) == order(found)
    return result, rejects, found


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stored_tables(spark, folder, request):
    data = request.getfixturevalue(folder)
    _, rejects, found = check(read_tickets(spark, data), read_export_lines(spark, data), read_edits(spark, data))
    assert rejects and found


def day(n):
    return dt.date(2024, 1, n)


def at(n, hour=9):
    return dt.datetime(2024, 1, n, hour)


LINES = "export_day date, export_file string, ticket_no string, part string, quantity long, opened_on date"
TICKETS = "id long, ticket_no string, part string, quantity long, opened_on date, closed_on date, status string, owner string"
EDITS = "edit_id long, ticket_no string, action string, owner string, acted_at timestamp_ntz"


def test_worked_case(spark):
    # Made up: A is stored, B comes with the second export, C is only ever listed with two contents.
    tickets = spark.createDataFrame([(7, " a ", "tap", 1, day(1), None, None, None)], TICKETS)
    lines = spark.createDataFrame(
        [(d, "f", k, p, 1, day(1)) for d, k, p in [
            (day(5), "A", "tap"), (day(5), "C", "x"), (day(5), "C", "y"), (day(10), "B", "door"), (day(15), "A", "tap"),
            (day(15), "B", "door")]], LINES)
    edits = spark.createDataFrame(
        [(1, "B", "CLOSE", None, at(6)), (2, "C", "CLOSE", None, at(6)), (3, "D", "ASSIGN", "x", at(6)),
         (4, "A", "ASSIGN", "CLIENTE", at(6)), (5, "a", "CLOSE", None, at(12)), (6, "b", "CLOSE", None, at(15)),
         (7, "b", "CLOSE", None, at(15, 10))], EDITS)
    result, rejects, found = check(tickets, lines, edits)
    assert [tuple(r) for r in sorted(result)] == [
        # Closed by hand on the 12th, listed again on the 15th: open, with the close date it had.
        (7, " a ", "tap", 1, day(1), day(12), "PENDIENTE", "CLIENTE"),
        (8, "B", "door", 1, day(1), day(15), "REALIZADO", "")]
    assert [(r[0], *r[-2:]) for r in order(rejects)] == [
        (1, "not_yet_listed", day(10)), (2, "only_quarantined", None), (3, "unknown_ticket", None)]
    assert [(r[0], *r[5:]) for r in order(found)] == [
        (4, "PENDIENTE", None, "", True), (5, "REALIZADO", day(10), "CLIENTE", True),
        (6, "PENDIENTE", None, "", True), (7, "REALIZADO", day(15), "", False)]


def test_without_exports_edits_act_alone(spark):
    tickets = spark.createDataFrame([(1, "A", None, None, None, None, "PENDIENTE", None)], TICKETS)
    edits = spark.createDataFrame([(1, "A", "CLOSE", None, at(3)), (2, "A", "ASSIGN", None, at(2))], EDITS)
    check(tickets, spark.createDataFrame([], LINES), edits)


def test_report_counts_what_was_left_out(spark, odd_dir, tmp_path):
    table = replay.rebuild_ticket_table(spark, odd_dir, str(tmp_path / "tickets"))
    report = read_report(spark, str(tmp_path / "tickets"))
    assert report["rows"] == table.count()
    assert report["unmatched_edits"] == replay.rebuild_ticket_table_rejects(spark, odd_dir).count()
    assert report["quarantined_lines"] > 0
