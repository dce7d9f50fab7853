"""Column functions on small made-up values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from upkeep.functions.classify import classify_area
from upkeep.functions.metrics import round2, round2_exact
from upkeep.functions.months import month_from_filename, month_number, year_from_filename
from upkeep.functions.parse import (coerce_number, extract_date, extract_quantity, parse_timestamp, plain_number,
                                    strip_quantity)
from upkeep.functions.text import norm, normalize_key
from upkeep.operators.cleaning import clean_cells, distinct_values, normalize_text, union_exports
from upkeep.operators.ranking import row_positions, scan_range, share_of_total


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_quantity_markers(spark):
    texts = ["Foco pieza 12", "Foco piezas 3", "4 pz foco", "Tubo pz 2.5", "Foco PZ: 2 y base pz 5",
             "Empaque pz0", None, "Foco pz = 7", "x PZAS=3"]
    got = one_col(spark, texts).select(strip_quantity("x"), extract_quantity("x")).collect()
    assert [tuple(r) for r in got] == [("Foco", 12), ("Foco piezas 3", 1), ("4 pz foco", 1), ("Tubo .5", 2),
                                       ("Foco  y base", 2), ("Empaque", 0), ("", 1), ("Foco", 7), ("x", 3)]


def test_months_and_files(spark):
    names = ["OT_MARZO_2024_U0007.xlsx", "ot_abril.xlsx", "OTS_MAYO_FEBRERO.xlsx", "OT_SETIEMBRE.xlsx",
             "export_202403_u0007.xlsx", "dir_enero/OT_JULIO (1).xlsx", None]
    got = one_col(spark, names).select(month_from_filename("x"), year_from_filename("x")).collect()
    assert [tuple(r) for r in got] == [("MARZO", 2024), ("ABRIL", None), ("FEBRERO", None), ("SIN_MES", None),
                                       ("SIN_MES", 2024), ("JULIO", None), ("SIN_MES", None)]
    m = one_col(spark, [" enero ", " Septiembre", "SETIEMBRE", None]).select(month_number(norm("x"))).collect()
    assert [r[0] for r in m] == [1, 9, None, None]


def test_area_rules(spark):
    codes = ["P3-IFDE-002", "pc-ifco-001", "IFCO/IFSI-002", "IFTE", "x-iffa", "PATIO", None]
    got = [r[0] for r in one_col(spark, codes).select(classify_area("x")).collect()]
    assert got == ["DESASOLVE", "COMEDORES", "SCI", "TECHOS", "CONSERVACION", "VIAS", "VIAS"]


def test_dates_numbers_and_rounding(spark):
    texts = ["May 31, 2024 8:05 AM", "May  1,  2024", "Ene 5, 2024", "Feb 30, 2024", "reportado jan 05, 2023",
             "2024-01-01", "sin fecha", None]
    got = [r[0] for r in one_col(spark, texts).select(extract_date("x")).collect()]
    assert got == [dt.date(2024, 5, 31), dt.date(2024, 5, 1), None, None, dt.date(2023, 1, 5), None, None, None]
    nums = ["45", "45.5", " 30 ", "45,5", "45 min", "N/A", "", "-3", "100000", None, ".5", "5."]
    assert [r[0] for r in one_col(spark, nums).select(plain_number("x")).collect()] == \
        [45.0, 45.5, 30.0, None, None, None, None, -3.0, 100000.0, None, None, None]
    assert [r[0] for r in one_col(spark, ["2.9", "x"]).select(coerce_number("x", 1, True)).collect()] == [2, 1]
    ts = ["2024-03-05 10:11:12", "2024-03-05", "05/03/2024 10:11", "45306.3333", "pendiente", "2024-02-30"]
    got = [r[0] for r in one_col(spark, ts).select(parse_timestamp("x")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5), None, None, None, None]
    got = [r[0] for r in one_col(spark, ts[2:3]).select(parse_timestamp("x", ["dd/MM/yyyy HH:mm"])).collect()]
    assert got == [dt.datetime(2024, 3, 5, 10, 11)]
    r = one_col(spark, [2.675, 1.015, 0.125, 1.005], "double").select(round2("x"), round2_exact("x")).collect()
    assert [tuple(x) for x in r] == [(2.68, 2.67), (1.01, 1.01), (0.12, 0.12), (1.0, 1.0)]


def test_keys_and_cells(spark):
    keys = [" cm1 ", "CM1 ", "", "  ", None, "007"]
    assert [r[0] for r in one_col(spark, keys).select(normalize_key("x")).collect()] == \
        ["CM1", "CM1", None, None, None, "007"]
    df = spark.createDataFrame([(" a ", float("nan"), None), ("b", 1.5, " x ")], "s string, f double, t string")
    assert [tuple(r) for r in clean_cells(df).collect()] == [("a", None, None), ("b", "1.5", "x")]
    assert [tuple(r) for r in normalize_text(df, ["s", "t", "missing"]).select("s", "t").collect()] == \
        [("A", "NAN"), ("B", "X")]
    assert [r[0] for r in distinct_values(one_col(spark, ["b", None, "a", "b"]), "x").collect()] == ["a", "b"]
    u = union_exports(spark.createDataFrame([(1,)], "a long"), spark.createDataFrame([(2, "z")], "a long, b string"))
    assert sorted(tuple(r) for r in u.collect()) == [(1, None), (2, "z")]


def test_positions_and_pages(spark):
    df = spark.range(0, 1000).withColumn("g", F.col("id") % 7).repartition(5)
    order = [F.col("g").desc(), F.col("id").asc()]
    pos = {r["id"]: r["position"] for r in row_positions(df, order).collect()}
    expected = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert [pos[i] for i in expected] == list(range(1, 1001))
    page = sorted(scan_range(df, order, 10, 20).collect())
    assert page == sorted(scan_range(df, order, 10, 20, early=0).collect())
    assert [tuple(r) for r in page] == [(i, expected[i], expected[i] % 7) for i in range(10, 21)]
    s = share_of_total(spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long"), "n").collect()
    assert [r["pct"] for r in s] == [25.0, 75.0]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_over_many_partitions(spark, tmp_path, coalesce):
    """Every row appears once with its own position when the result is written whole."""
    n, name = 200_000, "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, coalesce)
    try:
        df = spark.range(0, n, 1, 16).select("id", (F.col("id") * 7919 % 1000).alias("g"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
        path = str(tmp_path / "positions")
        row_positions(df, [F.col("g").desc(), F.col("id").asc()]).write.parquet(path)
    finally:
        spark.conf.set(name, before)
    got = spark.read.parquet(path).select("id", "position").toPandas().sort_values("position")
    assert got.position.tolist() == list(range(1, n + 1))
    assert got.id.tolist() == sorted(range(n), key=lambda i: (-(i * 7919 % 1000), i))


CATEGORY_CASES = [
    ("tapa de wc", "ASIENTOS WC"), ("asiento baÃ\u0091os", "ASIENTOS WC"), ("taza wc", "ASIENTOS WC"),
    ("wc sucio", "OTROS"), ("wc tapado", "ASIENTOS WC"), ("fluxometro", "FLUXÓMETROS"), ("fluxómetro roto", "FLUXÓMETROS"),
    ("plafon", "PLAFONES"), ("plafón", "PLAFONES"), ("valvula", "VALVULAS"), ("válvula", "VALVULAS"),
    ("bateria", "BATERIAS"), ("pilar", "BATERIAS"), ("cortina", "CORTINAS"),
    ("refrigerador", "REFACCIONES PARA REFRIGERADOR"), ("manguera", "MANGUERAS"),
    ("boton", "BOTONES DE FLUXOMETRO"), ("botón", "BOTONES DE FLUXOMETRO"), ("selenoide", "SELENOIDE"),
    ("llave", "LLAVE PARA LAVAMANOS"), ("sonda", "SENSOR O SONDA"), ("sensor", "SENSOR O SONDA"),
    ("termostato", "TERMOSTATOS / TERMISTORES"), ("termistor", "TERMOSTATOS / TERMISTORES"),
    ("resistencia", "RESISTENCIAS"), ("bisagra", "CHAPAS Y BISAGRAS"), ("chapa", "CHAPAS Y BISAGRAS"),
    ("jabonera", "JABONERAS"), ("foco", "LAMPARAS Y FOCOS"), ("lampara", "LAMPARAS Y FOCOS"),
    ("luminaria", "LAMPARAS Y FOCOS"), ("lámpara", "OTROS"), ("pintura", "REPARACIONES MAYORES"),
    ("pintado", "REPARACIONES MAYORES"), ("resane", "REPARACIONES MAYORES"),
    ("reparaciones", "REPARACIONES MAYORES"), ("tuberia", "tuberias"), ("", "OTROS"), (None, None),
    ("valvula de la manguera", "VALVULAS"), ("foco del refrigerador", "REFACCIONES PARA REFRIGERADOR"),
]


def test_every_part_category_rule(spark):
    from upkeep.functions.classify import classify_description
    df = spark.createDataFrame(CATEGORY_CASES, "text string, expected string")
    got = [(r["text"], r["c"], r["expected"]) for r in df.select("text", "expected",
                                                                 classify_description("text").alias("c")).collect()]
    assert [(t, c) for t, c, e in got if c != e] == []
