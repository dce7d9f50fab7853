"""Hand-worked cases: small made-up tables with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from upkeep.plans import failures, history, tickets, work_orders

FAILURE_ROWS = [
    (" enero ", "cocina", "norte", "electrica", "30"),
    ("ENERO", "COCINA", "SUR", "MECANICA", "60"),
    ("Enero", "LAVADO", "NORTE", "ELECTRICA", None),
    ("FEBRERO", "COCINA", "NORTE", "ELECTRICA", "120"),
    ("ABRIL", "LAVADO", "SUR", "HIDRAULICA", "45"),
    ("ABRIL", "COCINA", "SUR", "MECANICA", "20"),
    ("MAYO", "LAVADO", None, "ELECTRICA", None),
    ("SETIEMBRE", "COCINA", "NORTE", "MECANICA", "25"),
]
SCHEMA = "month_name string, area string, site string, failure_type string, repair_min string"


@pytest.fixture
def fail(spark):
    return failures.clean_failures(spark.createDataFrame(FAILURE_ROWS, SCHEMA))


def test_monthly_report(fail):
    rows = {r["month_name"]: r for r in failures.monthly_report(fail, 2024).collect()}
    assert list(rows) and set(rows) == {"ENERO", "FEBRERO", "ABRIL", "MAYO"}
    e, a, m = rows["ENERO"], rows["ABRIL"], rows["MAYO"]
    assert (e["failures"], e["total_repair_min"], e["mttr_min"], e["mttr_hr"], e["mtbf_hr"], e["mtbf_min"]) == \
        (3, 90, 30, 0.5, 248, 14880)
    assert e["mttr_trend"] is None and rows["FEBRERO"]["mtbf_trend"] is None
    assert (a["mttr_min"], a["mttr_hr"], a["mtbf_hr"], a["mttr_trend"], a["mtbf_trend"]) == (32.5, 0.54, 360, 60.83, 26080)
    assert (m["mttr_min"], m["mtbf_min"], m["mttr_trend"], m["mtbf_trend"]) == (0, 44640, 50.83, 36000)


def test_thresholds_kpis_and_breakdowns(spark, fail):
    th = failures.thresholds(fail, 2024).collect()[0]
    assert (th["mttr_p50"], th["mttr_p75"], th["mtbf_p25"], th["mtbf_p50"]) == (31.25, 54.375, 19920, 31680)
    p = failures.pooled(fail, 2024).collect()[0]
    assert (p["hours"], p["failures"]) == (2904, 8)
    assert (p["worst_mttr_month"], p["highest_mtbf_month"], p["lowest_mtbf_month"]) == ("FEBRERO", "MAYO", "ENERO")
    wo = work_orders.prepare_work_orders(spark.createDataFrame(
        [("OTS_ENERO.xlsx", "1", "P1-IFSI-01", "2024-01-15 08:00:00")],
        "source_file string, wonum string, location_code string, scheduled_finish string"))
    ex = failures.executive(fail, wo, 2024).collect()[0]
    assert (ex["mttr_min"], ex["mtbf_min"], ex["work_orders"]) == (37.5, 21780, 1)
    assert (ex["mttr_status"], ex["mtbf_status"]) == ("medium", "medium")
    sites = {r["site"]: (r["failures"], r["mttr_min"], r["mtbf_min"]) for r in failures.site_reliability(fail, 2024).collect()}
    assert sites == {"NORTE": (4, 43.75, 43560), "SUR": (3, 41.67, 58080), "NAN": (1, 0, 174240)}


def test_work_orders_with_total(spark, fail):
    rows = [("OTS_ENERO.xlsx", "P1-IFSI-01", "2024-01-15 08:00:00"), ("OTS_ENERO.xlsx", "ifco-2", "2024-02-01 00:00:00"),
            ("OTS_ENERO.xlsx", "IFCO/IFSI", "pendiente"), ("ots_abril.xlsx", "IFDE-9", None),
            ("ots_abril.xlsx", None, None), ("OTS_MAYO_FEBRERO.xlsx", "IFTE-3", None),
            ("OTS_MARZO.xlsx", "IFFA-1", None), ("export.xlsx", "XYZ", None)]
    wo = work_orders.prepare_work_orders(spark.createDataFrame(rows, "source_file string, location_code string, scheduled_finish string"))
    assert [r["month_name"] for r in wo.collect()] == ["ENERO"] * 3 + ["ABRIL"] * 2 + ["FEBRERO", "MARZO", "SIN_MES"]
    assert [r["area"] for r in wo.collect()] == ["SCI", "COMEDORES", "SCI", "DESASOLVE", "VIAS", "TECHOS", "CONSERVACION", "VIAS"]
    kept = failures.work_orders_in_failure_months(wo, fail)
    got = {r["area"]: r["orders"] for r in work_orders.with_total(work_orders.area_counts(kept)).collect()}
    assert got == {"SCI": 2, "COMEDORES": 1, "DESASOLVE": 1, "TECHOS": 1, "VIAS": 1, "TOTAL": 6}
    empty = work_orders.with_total(work_orders.area_counts(kept.limit(0))).collect()
    assert [tuple(r) for r in empty] == [("TOTAL", 0)]


def test_backlog_and_backfill(spark):
    d = dt.date
    t = spark.createDataFrame(
        [(1, "CM1", "Valvula", 1, d(2024, 5, 31), None, "PENDIENTE", "PROVEEDOR"),
         (2, "CM2", "Foco", 4, d(2024, 6, 15), None, "PENDIENTE", None),
         (3, "CM3", "Bisagra", 2, d(2024, 4, 1), d(2024, 4, 10), "REALIZADO", "CLIENTE"),
         (4, "CM4", "Sensor", 1, d(2024, 5, 1), d(2024, 5, 5), "REALIZADO", "CONTRATISTA"),
         (5, "CM5", "Llave", 1, d(2024, 6, 1), None, "REALIZADO", None),
         (6, "CM6", "Manguera", 1, d(2024, 6, 1), None, "realizado", None),
         (7, "CM7", "Plafon", 3, d(2024, 6, 16), None, None, None),
         (8, "CM8", "Foco", 1, None, None, " Realizado ", "proveedor")],
        "id long, ticket_no string, part string, quantity long, opened_on date, closed_on date, status string, owner string")
    b = [(r["ticket_no"], r["days_open"], r["age_band"], r["rank"], r["is_proveedor"])
         for r in tickets.backlog(t, "2024-06-30").orderBy("rank").collect()]
    assert b == [("CM1", 30, "critical", 1, True), ("CM2", 15, "warning", 2, False),
                 ("CM7", 14, "recent", 3, False), ("CM8", None, "recent", 4, True)]
    stamped = {r["ticket_no"]: r["closed_on"] for r in tickets.backfill(t, "2024-06-30").collect()}
    assert stamped["CM5"] == d(2024, 6, 30) and stamped["CM6"] is None
    assert tickets.backfill(tickets.backfill(t, "2024-06-30"), "2024-07-01").collect() == \
        tickets.backfill(t, "2024-06-30").collect()


def test_history_analysis_pieces(spark):
    rows = [("H1", "CLOSE", "Jan 5, 2023 7:00 AM", "Cambio de asiento wc", "Nave A"),
            ("H2", "close", "Jan 9, 2024", "Boton de fluxometro", "Nave A"),
            ("H3", "COMP", "Feb 29, 2024", "Pintura de pilar", "Nave A"),
            ("H4", None, "Mar 1, 2024", "Fuga en tuberia", "Nave B"),
            ("H5", "CAN", "Mar 2, 2024", "Cambio de lámpara", "Nave B"),
            ("H6", "CLOSE", "Feb 30, 2024", None, "Nave B"),
            ("H7", "WAPPR", "Dec 24, 2024", "Válvula rota", None)]
    raw = spark.createDataFrame(rows, "wonum string, status string, cdate string, description string, ldesc string")
    for c in ["location", "adesc", "worktype", "lead", "owner"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    h = history.clean_history(raw)
    assert tuple(history.status_counts(h).collect()[0]) == (7, 4, 3)
    assert tuple(history.status_counts(history.period(h, 2024, 1, 2)).collect()[0]) == (2, 1, 1)
    trend = [(r["month_abbr"], r["orders"]) for r in history.monthly_trend(h).collect()]
    assert trend == [("ENE", 2), ("FEB", 1), ("MAR", 2), ("DIC", 1)]
    cats = {r["wonum"]: r["category"] for r in history.with_category(h).collect()}
    assert cats == {"H1": "ASIENTOS WC", "H2": "FLUXÓMETROS", "H3": "BATERIAS", "H4": "tuberias",
                    "H5": "OTROS", "H6": None, "H7": "VALVULAS"}
    top = [(r["location"], r["orders"]) for r in history.busiest(h).orderBy("rank").collect()]
    assert top == [("Nave A", 3), ("Nave B", 3), ("SIN UBICACION", 1)]
    by_loc = history.categories_at(history.in_top_locations(h)).collect()
    assert sorted((r["location"], r["category"]) for r in by_loc) == [
        ("Nave A", "ASIENTOS WC"), ("Nave A", "BATERIAS"), ("Nave A", "FLUXÓMETROS"),
        ("Nave B", "OTROS"), ("Nave B", "tuberias")]
    with pytest.raises(ValueError):
        history.period(h, 2024, 6, 1)
    a = history.analysis(h)
    status = {r["item"]: r["orders"] for r in a.where("section = 'status'").collect()}
    assert status == {"Cerradas": 3, "Abiertas": 4}
    assert a.where("section = 'category'").count() == 5
