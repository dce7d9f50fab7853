"""Hand-worked selections: their own figures, thresholds of the whole log."""

import pytest

from upkeep.plans import failures, selections

# Failures made up for the test: (month, area, site, type, repair minutes).
LOG = ([("ENERO", "COCINA", "A", "X", "100")] * 2 + [("FEBRERO", "COCINA", "A", "X", "10")] * 4
       + [("MARZO", "LAVADO", "B", "Y", "20")] * 4 + [(None, "LAVADO", "B", "Y", "50")])


@pytest.fixture
def tables(spark, tmp_path):
    log = spark.createDataFrame(LOG, "month_name string, area string, site string, failure_type string, repair_min string")
    log.write.parquet(str(tmp_path / "failure_log.parquet"))
    orders = [(f"OT_{m}_2024_U1.xlsx", str(i), "P1-IFCO-001") for i, m in enumerate(["ENERO", "ENERO", "MARZO", "ABRIL"])]
    spark.createDataFrame(orders, "source_file string, wonum string, location_code string").write.parquet(str(tmp_path / "work_orders.parquet"))
    return str(tmp_path)


def test_ratings_use_the_whole_log(spark, tables):
    """Monthly MTTR is 100, 10 and 20, so its median is 20 and its 75th percentile 60. January
    alone would rate its own 100 as usual; against the whole log it is high."""
    row, = selections.filtered_executive_summary(spark, tables, selections={"january": {"months": ["enero "]}}).collect()
    assert (row.failures, row.mttr_min, row.mtbf_min, row.work_orders) == (2, 100.0, 31 * 24 * 60 / 2, 2)
    assert row.mttr_status == "high" and row.worst_mttr_month is None


def test_everything_equals_executive_summary(spark, tables):
    chosen = {"all": {}, "todos": {"months": ["TODOS"]}, "none": {"sites": ["C"]},
              "named": {"months": ["ENERO", "FEBRERO", "MARZO", "NAN"]}}
    rows = {r.selection: tuple(r)[1:] for r in selections.filtered_executive_summary(spark, tables, selections=chosen).collect()}
    expected = tuple(failures.executive_summary(spark, tables).first())
    assert rows == {"all": expected, "todos": expected, "named": expected}


def test_report_sections(spark, tables):
    report = selections.filtered_reliability_report(spark, tables, months=["ENERO", "FEBRERO", "ABRIL"], areas=[], sites=["A"])
    found = {(r.section, r.item): (r.total, r.mttr_min, r.mtbf_min) for r in report.collect()}
    assert found == {
        ("month", "ENERO"): (2, 100.0, 22320.0), ("month", "FEBRERO"): (4, 10.0, 10440.0), ("area", "COCINA"): (6, 40.0, None),
        ("site", "A"): (6, 40.0, 14400.0), ("failure_type", "X"): (6, None, None),
        ("work_orders", "COMEDORES"): (2, None, None), ("work_orders", "TOTAL"): (2, None, None)}
    empty = selections.filtered_reliability_report(spark, tables, sites=["C"])
    assert {r.section for r in empty.collect()} == {"work_orders"}


def test_repair_time_outliers(spark, tmp_path):
    # Repair times made up for the test: a canteen with 3 failures, its area and type with 5.
    rows = [("ENERO", "COCINA", "A", "X", t) for t in ("10", "10", "101")] + [("ENERO", "COCINA", "B", "X", t) for t in ("9", "500")]
    spark.createDataFrame(rows, "month_name string, area string, site string, failure_type string, repair_min string") \
        .write.parquet(str(tmp_path / "failure_log.parquet"))
    found = lambda least: sorted((r.site, r.repair_min, r.expected_min, r.compared_failures)
                                 for r in failures.repair_time_outliers(spark, str(tmp_path), least).collect())
    assert found(3) == [("A", 101.0, 10.0, 3), ("B", 500.0, 10.0, 5)]
    assert found(9) == [("A", 101.0, 10.0, 5), ("B", 500.0, 10.0, 5)]
