"""Workbook and CSV readers, JSON records, history replacement and table versions."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from upkeep.operators.updates import upsert
from upkeep.plans import history, tickets, work_orders
from upkeep.plans.exports import read_export_files
from upkeep.sources.csv_exports import read_csv_export
from upkeep.sources.records import invalid_records, write_json_records
from upkeep.sources.versions import VersionedTable
from upkeep.sources.workbooks import read_workbook, read_workbook_folder

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, rows, inline=False, second_sheet=None):
    """A minimal workbook: rows of text or numbers; None leaves the cell out."""
    shared, sheets = [], []
    for data in [rows] + ([second_sheet] if second_sheet else []):
        xml_rows = []
        for r, row in enumerate(data, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif inline:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheets.append(f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>'
                       for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, s in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", s)
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                       + "</sst>")


def test_workbook_folder_unions_files_by_header(spark, tmp_path):
    # Work-order rows made up for the test.
    folder = tmp_path / "exports"
    folder.mkdir()
    write_xlsx(folder / "OTS_ENERO.xlsx",
               [["WONUM", " Location_Code ", "Scheduled Finish"],
                ["007", "P1-IFSI-01", "2024-01-15 08:00:00"],
                ["8", None, 45306.3333]],
               second_sheet=[["WONUM"], ["999"]])
    write_xlsx(folder / "ots_mayo_febrero.xlsx",
               [["location_code", "wonum", "status"], ["IFTE-3", "9", "CLOSE"]], inline=True)
    (folder / "nested").mkdir()
    write_xlsx(folder / "nested" / "OTS_MARZO.xlsx", [["wonum"], ["1"]])
    raw = read_workbook_folder(spark, str(folder))
    assert set(raw.columns) == {"source_file", "wonum", "location_code", "scheduled_finish", "status"}
    got = sorted((tuple(r) for r in work_orders.prepare_work_orders(raw)
                  .select("source_file", "month_name", "wonum", "area", "scheduled_finish", "status").collect()),
                 key=str)
    assert got == sorted([
        ("OTS_ENERO.xlsx", "ENERO", "007", "SCI", dt.datetime(2024, 1, 15, 8), None),
        ("OTS_ENERO.xlsx", "ENERO", "8", "VIAS", None, None),
        ("ots_mayo_febrero.xlsx", "FEBRERO", "9", "TECHOS", None, "CLOSE"),
    ], key=str)
    one = read_workbook(spark, str(folder / "OTS_ENERO.xlsx"))
    assert one.count() == 2


def test_csv_exports_keep_text_and_multiline_fields(spark, tmp_path):
    # Export lines made up for the test: a quoted line break, a doubled quote, a BOM,
    # a key with leading zeros and a narrow no-break space in the date.
    text = ('\ufeffWONUM , LongDesc,RPTDATE,siteid\n'
            '007,"Valvula pz: 2\ncon ""rosca""","May\u202f31, 2024 8:05\u202fAM",S01\n'
            ' cm1 ,NA,sin fecha,S02\n'
            'NA,NAVE,N/A,null\n')
    path = tmp_path / "open_cm_20240601.csv"
    path.write_bytes(text.encode("utf-8"))
    lines = read_export_files(spark, str(tmp_path))
    got = sorted((tuple(r) for r in lines.select("export_day", "ticket_no", "part", "quantity", "opened_on").collect()),
                 key=str)
    assert got == sorted([
        (dt.date(2024, 6, 1), "007", 'Valvula \ncon "rosca"', 2, dt.date(2024, 5, 31)),
        (dt.date(2024, 6, 1), "CM1", "", 1, None),
        (dt.date(2024, 6, 1), None, "NAVE", 1, None),  # tokens for missing values are no keys or parts
    ], key=str)
    raw = read_csv_export(spark, str(tmp_path))
    assert "wonum" in raw.columns and "longdesc" in raw.columns


def test_latin1_history_upload_classifies_misdecoded_text(spark, tmp_path):
    # History rows made up for the test; the first is UTF-8 text saved as is, so reading it
    # as Latin-1 turns Ñ into two characters, as in real uploads.
    header = "wonum,status,location,adesc,cdate,description,worktype,lead,owner,ldesc\n"
    utf8_row = "H1, close ,L1,A,\"Jan 5, 2023 7:00 AM\",TAPA BAÑOS,CM,S,T,Nave A\n".encode("utf-8")
    latin_row = "H2,COMP,L2,A,\"Feb 30, 2024\",TAPA BAÑOS,CM,S,T,\n".encode("latin-1")
    (tmp_path / "h.csv").write_bytes(header.encode("latin-1") + utf8_row + latin_row)
    h = history.with_category(history.read_history_upload(spark, str(tmp_path / "h.csv")))
    got = {r["wonum"]: r for r in h.collect()}
    assert got["H1"]["category"] == "ASIENTOS WC" and got["H1"]["cdate"] == "2023-01-05"
    assert got["H1"]["status"] == "close"
    assert got["H2"]["category"] == "OTROS" and got["H2"]["cdate"] is None and got["H2"]["year"] is None


def test_history_load_replaces_the_table(spark, sf_dir, tmp_path):
    target = str(tmp_path / "history")
    cleaned = history.read_history(spark, sf_dir)
    n = history.replace_history(cleaned, target)
    assert n == cleaned.count()
    half = cleaned.limit(10)
    assert history.replace_history(half, target) == 10
    stored = history.read_stored_history(spark, target)
    assert stored.count() == 10
    versions = [d for d in os.listdir(target) if d.startswith("v=")]
    assert len(versions) == 2
    assert all(any(n.startswith("year=") for n in os.listdir(os.path.join(target, v))) for v in versions)


def test_history_requires_all_columns(spark):
    df = spark.createDataFrame([("1", "CLOSE")], "wonum string, status string")
    with pytest.raises(ValueError, match="present"):
        history.clean_history(df)


def test_json_records_round_trip_and_refuse_non_finite(spark, sf_dir, tmp_path):
    out = tickets.export_tickets_json(spark, sf_dir, str(tmp_path / "json"))
    stored = tickets.read_tickets(spark, sf_dir)
    assert out.count() == stored.count()
    line = open(next((tmp_path / "json").glob("part-*.json"))).readline()
    assert '"closed_on":' in line and '"owner":' in line
    bad = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "id long, x double")
    assert invalid_records(bad).count() == 1
    with pytest.raises(Exception):
        write_json_records(bad, str(tmp_path / "bad"))
    assert not (tmp_path / "bad" / "_SUCCESS").exists()


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([("A", "x", 1), ("B", "y", 2)], "k string, part string, q long")
    source = spark.createDataFrame([("A", None), ("C", "z")], "k string, part string")
    got = sorted(tuple(r) for r in upsert(target, source, "k", ["part"]).collect())
    assert got == [("A", None, 1), ("B", "y", 2), ("C", "z", None)]


def test_versioned_table_keeps_last_commit(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.latest() == (None, {})
    t.commit(spark.range(3), 0, {"note": "first"})
    t.commit(spark.range(5), 1, {"note": "second"})
    v, meta = t.latest()
    assert v == 1 and meta["note"] == "second" and t.read().count() == 5


def test_empty_workbook_folder_gives_an_empty_typed_table(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    raw = read_workbook_folder(spark, str(tmp_path / "empty"))
    wo = work_orders.prepare_work_orders(raw)
    assert wo.count() == 0
    assert wo.columns[:6] == ["source_file", "month_name", "wonum", "location_code", "area", "scheduled_finish"]


def test_source_system_headers_are_understood(spark):
    # Rows made up for the test, with the headers the maintenance system writes.
    raw = spark.createDataFrame([(" enero ", "cocina", "norte", "electrica", "30", "x", None, "T1")],
                                "MES string, AREA string, COMEDOR string, TIPO_DE_FALLA string, "
                                "`TIEMPO_REPARACION_(MIN)` string, DESCRIPCION string, RESPONSABLE string, TECNICO string")
    from upkeep.plans import failures
    row = failures.clean_failures(raw).collect()[0]
    assert (row["month_name"], row["month_num"], row["site"], row["repair_min"], row["owner"]) == \
        ("ENERO", 1, "NORTE", 30.0, "NAN")
    wo = spark.createDataFrame([("OTS_ENERO.xlsx", "P1-IFSI-01", "2024-01-15 08:00:00")],
                               "source_file string, `PCON LOCATION` string, `SCHEDULED FINISH` string")
    w = work_orders.prepare_work_orders(wo).collect()[0]
    assert (w["area"], w["scheduled_finish"]) == ("SCI", dt.datetime(2024, 1, 15, 8))
    t = spark.createDataFrame([(1, "CM1", "Foco", 2, dt.date(2024, 1, 1), None, "PENDIENTE", "CLIENTE")],
                              "id long, numero_cm string, refaccion_solicitada string, cantidad long, "
                              "fecha_inicio date, fecha_cierre date, estatus string, responsable string")
    assert tickets.ticket_table(t).columns == tickets.TICKET_COLUMNS


def test_large_workbook_comes_back_whole(spark, tmp_path):
    # A workbook of made-up order numbers, larger than one Arrow batch of the decoder.
    folder = tmp_path / "big"
    folder.mkdir()
    n = 25_000
    write_xlsx(folder / "OTS_MARZO_2024.xlsx", [["wonum", "location_code"]] +
               [[str(i), "P1-IFCO-01" if i % 3 else None] for i in range(n)])
    raw = read_workbook_folder(spark, str(folder))
    agg = raw.agg(F.count(F.lit(1)), F.count_distinct("wonum"), F.count("location_code")).collect()[0]
    assert tuple(agg) == (n, n, n - len(range(0, n, 3)))


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("wonum,longdesc,status\n007,pump,INPRG\n")
    (tmp_path / "b.csv").write_text("\ufeffStatus, WONUM\r\nWAPPR,008\r\n", newline="")
    rows = read_csv_export(spark, str(tmp_path)).select("export_file", "wonum", "longdesc", "status").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "007", "pump", "INPRG"), ("b.csv", "008", None, "WAPPR")]


def test_empty_history_upload_leaves_a_readable_table(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/corrective_history.parquet")
    target = str(tmp_path / "history")
    columns = history.load_corrective_history(spark, odd_dir, target).dtypes
    # Made up: an upload without rows, and one of which no date can be read.
    for name, rows in (("none", raw.limit(0)), ("undated", raw.withColumn("cdate", F.lit("sin fecha")))):
        rows.write.parquet(str(tmp_path / name / "corrective_history.parquet"))
        loaded = history.load_corrective_history(spark, str(tmp_path / name), target)
        assert loaded.dtypes == columns and dict(columns)["year"] == "int"
        assert loaded.count() == history.read_stored_history(spark, target).count() == rows.count()
