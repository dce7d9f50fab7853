"""Models checked on held-out data and the forecast against a plain recurrence."""

import math

from pyspark.sql import functions as F

from upkeep.functions.rules import DEFAULT_CATEGORY
from upkeep.plans import failures, history, models


def test_forecast_matches_smoothing_recurrence(spark, sf_dir):
    f = failures.read_failures(spark, sf_dir)
    got = {(r["site"], r["area"]): r["forecast"] for r in models.forecast_failures(f, alpha=0.3).collect()}
    counts = {}
    for r in f.where(F.col("month_num").isNotNull()).select("site", "area", "month_num").collect():
        key = (r["site"], r["area"])
        counts.setdefault(key, {}).setdefault(r["month_num"], 0)
        counts[key][r["month_num"]] += 1
    last = max(m for c in counts.values() for m in c)
    assert set(got) == set(counts)
    for key, by_month in counts.items():
        level = None
        for m in range(min(by_month), last + 1):
            y = by_month.get(m, 0)
            level = y if level is None else 0.3 * y + 0.7 * level
        assert math.isclose(got[key], level, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_beats_last_value_on_held_out_month(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    f = failures.read_failures(spark, d).withColumn("area", F.lit("ALL"))
    fc = {(r["site"]): r for r in models.forecast_failures(f, through_month=11).collect()}
    actual = {r["site"]: r["n"] for r in f.where(F.col("month_num") == 12).groupBy("site")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    err_model = sum(abs(fc[s]["forecast"] - actual.get(s, 0)) for s in fc)
    err_naive = sum(abs(fc[s]["last_count"] - actual.get(s, 0)) for s in fc)
    assert err_model <= err_naive


def test_repair_model_no_worse_than_global_median_on_held_out_rows(spark, sf_dir):
    f = failures.read_failures(spark, sf_dir)
    train, test = f.randomSplit([0.8, 0.2], seed=7)
    model, spread = models.fit_repair_time(train)
    scored = models.expected_repair(test, model, spread).where(F.col("repair_min").between(0, 1000))
    median = train.where(F.col("repair_min") >= 0).agg(F.percentile("repair_min", 0.5)).collect()[0][0]
    err = scored.agg(
        # The middle of what is expected; the expected minutes themselves are a mean.
        F.avg(F.abs(F.log1p("repair_min") - F.log1p("expected_min") + spread ** 2 / 2)).alias("model"),
        F.avg(F.abs(F.log1p("repair_min") - math.log1p(median))).alias("base")).collect()[0]
    assert err["model"] <= err["base"] * 1.01
    flagged = models.expected_repair(f, model, spread).where("unusual").select("repair_min").collect()
    assert any(r[0] < 0 or r[0] > 1000 for r in flagged)


def test_category_model_accuracy_on_held_out_texts(spark, sf_dir):
    h = history.with_category(history.read_history(spark, sf_dir)).where(F.col("description").isNotNull())
    labelled = h.where(F.col("category") != DEFAULT_CATEGORY)
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_categories(train)
    p = models.predict_categories(model, test)
    acc = p.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_category_model_output(spark, sf_dir):
    out = models.description_category_model(spark, sf_dir)
    rows = out.collect()
    assert all(r["category"] is not None for r in rows)
    assert all(r["category"] == r["rule_category"] for r in rows if r["rule_category"] != DEFAULT_CATEGORY)
    assert any(r["rule_category"] == DEFAULT_CATEGORY and r["category"] != DEFAULT_CATEGORY for r in rows)


def test_categories_of_texts_that_the_rules_miss(spark, sf_dir):
    """Labelled by hand: accents hide two keywords from the rules, and a switch has no category."""
    h = history.with_category(history.read_history(spark, sf_dir)).where(F.col("description").isNotNull())
    model = models.fit_categories(models.training_categories(h))
    expected = {"revisar lámpara": "LAMPARAS Y FOCOS", "tubería pvc": "tuberias", "revisar apagador": DEFAULT_CATEGORY, "zzz": DEFAULT_CATEGORY}
    texts = spark.createDataFrame([(t,) for t in expected], "description string")
    assert {r.description: r.predicted_category for r in models.predict_categories(model, texts).collect()} == expected


def test_expected_minutes_add_up_on_held_out_rows(spark, sf_dir):
    f = failures.read_failures(spark, sf_dir.replace("sf0.01", "sf0.1"))
    part = F.pmod(F.xxhash64(*failures.FAILURE_COLUMNS), F.lit(5))
    model, spread = models.fit_repair_time(f.where(part != 0))
    held_out = models.expected_repair(f.where(part == 0), model, spread).where(F.col("repair_min").between(0, 1000))
    expected, recorded = held_out.agg(F.sum("expected_min"), F.sum("repair_min")).first()
    assert abs(expected / recorded - 1) <= 0.1


def test_repair_effects_are_recovered(spark):
    """Made up for the test: canteen B takes twice as long as A, whatever else holds."""
    rows = [("ENERO", 1, "COCINA", site, "X", base * (2.0 if site == "B" else 1.0), "", "", "")
            for site in "AB" for base in (20, 30, 40, 45, 50, 60, 80) for _ in range(60)]
    f = spark.createDataFrame(rows, "month_name string, month_num int, area string, site string, failure_type string, "
                                    "repair_min double, description string, owner string, technician string")
    model, spread = models.fit_repair_time(f, reg=0.0)
    found = {r.site: r.m for r in models.expected_repair(f, model, spread).groupBy("site").agg(F.avg("expected_min").alias("m")).collect()}
    assert 1.8 <= found["B"] / found["A"] <= 2.2


def test_nothing_to_learn_from(spark, tmp_path):
    text = lambda names: ", ".join(f"{c} string" for c in names)
    failures_columns = text(["month_name", "area", "site", "failure_type", "repair_min", "description", "owner", "technician"])
    unreadable = [("ENERO", "A", "S", "GAS", t, None, None, None) for t in ("N/A", "-5")]
    for name, rows in {"empty": [], "unreadable": unreadable}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, failures_columns).write.parquet(f"{folder}/failure_log.parquet")
        spark.createDataFrame([], text(history.HISTORY_COLUMNS)).write.parquet(f"{folder}/corrective_history.parquet")
        found = models.repair_time_model(spark, folder)
        assert sorted(((r.repair_min, r.expected_min, r.unusual) for r in found.collect()), key=str) == (
            [(-5.0, None, True), (None, None, None)] if rows else [])
        categories = models.description_category_model(spark, folder)
        assert categories.columns == ["wonum", "description", "rule_category", "predicted_category", "confidence", "category"]
        assert categories.collect() == []
