"""Age alerts against a look at every ticket on every day, and summaries against exact figures."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from upkeep.plans import summaries
from upkeep.plans.exports import read_export_lines
from upkeep.plans.failures import read_failures, select_failures
from upkeep.plans.tickets import read_tickets
from upkeep.sources.tables import read_table
from upkeep.streaming import alerts
from tests.test_replay import key_of


def day_by_day(tickets, lines):
    """Alerts found by syncing each export on its day and looking at every ticket every day."""
    table = defaultdict(list)
    for t in tickets:
        table[key_of(t["ticket_no"])].append(dict(t))
    exports = defaultdict(lambda: defaultdict(set))
    for line in lines:
        exports[line["export_day"]][line["ticket_no"]].add((line["part"], line["quantity"], line["opened_on"]))
    found = {}
    day, last = min(exports), max(exports)
    while day <= last:
        if day in exports:
            for key, contents in exports[day].items():
                if key is None or len(contents) > 1:
                    continue
                if key not in table:
                    table[key] = [{"ticket_no": key, "owner": "", "closed_on": None}]
                for t in table[key]:
                    t["part"], t["quantity"], t["opened_on"] = next(iter(contents))
                    t["status"], t["owner"] = "PENDIENTE", t["owner"] or ("" if t["owner"] is None else t["owner"])
            for key in table.keys() - exports[day].keys():
                for t in table[key]:
                    t["status"], t["closed_on"] = "REALIZADO", day
        for t in (t for members in table.values() for t in members):
            if (t["status"] or "").upper() != "REALIZADO" and t["opened_on"]:
                age = ((t["closed_on"] or day) - t["opened_on"]).days
                for limit in (15, 30):
                    if age >= limit:
                        found.setdefault((t["ticket_no"], limit), (day, age, t["part"], t["owner"]))
        day += dt.timedelta(1)
    return sorted(((*key, *value) for key, value in found.items()), key=str)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_alerts_equal_daily_look(spark, folder, request):
    data = request.getfixturevalue(folder)
    expected = day_by_day(*[[r.asDict() for r in df.collect()] for df in (read_tickets(spark, data), read_export_lines(spark, data))])
    result = alerts.ticket_age_alerts(spark, data)
    assert result.columns == alerts.ALERT_COLUMNS
    assert sorted(map(tuple, result.collect()), key=str) == expected and expected


def test_alerts_do_not_depend_on_batches_and_are_not_repeated(spark, odd_dir, tmp_path):
    source, run = str(tmp_path / "exports"), str(tmp_path / "run")
    raw, stored = read_table(spark, odd_dir, "ticket_export"), read_tickets(spark, odd_dir)
    files = [r[0] for r in raw.select("export_file").distinct().orderBy("export_file").collect()]
    counts = []
    for part in (files[:1], files[1:9], files[9:]):
        raw.where(F.col("export_file").isin(part)).write.mode("append").parquet(source)
        counts.append(alerts.keep_alerts(spark, stored, source, run).count())
    final = alerts.keep_alerts(spark, stored, source, run)
    assert counts == sorted(counts) and counts[0] < counts[-1] == final.count()
    assert sorted(map(tuple, final.collect()), key=str) == \
        sorted(map(tuple, alerts.ticket_age_alerts(spark, odd_dir).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_summaries_answer_any_choice(spark, folder, request, tmp_path):
    data, path = request.getfixturevalue(folder), str(tmp_path / "summaries")
    choices = [dict(months=["ENERO", "FEBRERO", "MARZO", "ABRIL"], areas=["COCINA", "LAVADO", "NAN"], sites=["TODOS"]),
               dict(), dict(areas=["no such area"])]
    answers = [summaries.repair_time_summaries(spark, data, target=path)]
    answers += [summaries.ask_summaries(spark, path, **choice) for choice in choices[1:]]
    for choice, answer in zip(choices, answers, strict=True):
        exact = defaultdict(list)
        for r in select_failures(read_failures(spark, data), **choice).collect():
            exact[r.failure_type].append(r)
            exact[None].append(r)
        found = {r.failure_type: r for r in answer.collect()}
        assert found.keys() == exact.keys() | {None}
        for kind, row in found.items():
            minutes = sorted(r.repair_min for r in exact[kind] if r.repair_min is not None)
            assert row.failures == len(exact[kind]) and math.isclose(row.total_repair_min, sum(minutes), abs_tol=1e-6)
            for share, value in ((0.5, row.p50_min), (0.9, row.p90_min)):
                low, high = (max(1, min(len(minutes), math.ceil((share + d) * len(minutes)))) for d in (-0.02, 0.02))
                assert (value is None) if not minutes else minutes[low - 1] <= value <= minutes[high - 1]
            technicians = len({r.technician for r in exact[kind]} - {"NAN"})
            assert abs(row.technicians - technicians) <= 0.05 * technicians
