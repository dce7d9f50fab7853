"""The history analysis agrees, section by section, with the individual reports."""

import pytest

from upkeep.plans import history


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_analysis_sections_match_reports(spark, request, which):
    d = request.getfixturevalue(which)
    a = history.history_analysis(spark, d)
    rows = a.collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    counts = history.history_status_counts(spark, d).collect()[0]
    assert {r["item"]: r["orders"] for r in by["status"]} == {"Cerradas": counts["closed"], "Abiertas": counts["open"]}
    trend = history.history_monthly_trend(spark, d).collect()
    assert sorted((r["position"], r["item"], r["orders"]) for r in by["month"]) == \
        sorted((t["month_num"], t["month_abbr"], t["orders"]) for t in trend)
    top = history.top_locations(spark, d).collect()
    assert sorted((r["item"], r["orders"], r["position"]) for r in by["location"]) == \
        sorted((t["location"], t["orders"], t["rank"]) for t in top)
    cats = history.categories_by_location(spark, d).collect()
    assert sorted((r["item"], r["detail"], r["orders"], r["position"]) for r in by["category"]) == \
        sorted((c["location"], c["category"], c["orders"], c["rank"]) for c in cats)


def test_analysis_of_a_period_matches_the_period_filter(spark, sf_dir):
    a = history.history_analysis(spark, sf_dir, year=2024, first_month=1, last_month=6)
    total = sum(r["orders"] for r in a.where("section = 'status'").collect())
    assert total == history.filter_history_period(spark, sf_dir).count()


def test_repeat_orders_by_asset_against_plain_python(spark, odd_dir):
    import datetime as dt
    h = history.read_history(spark, odd_dir).where("cdate IS NOT NULL AND adesc IS NOT NULL")
    groups = {}
    for r in h.select(history.location_of().alias("loc"), "adesc", "cdate").collect():
        groups.setdefault((r["loc"], r["adesc"]), []).append(dt.date.fromisoformat(r["cdate"]))
    expected = {}
    for key, days in groups.items():
        days.sort()
        repeats = sum(1 for prev, cur in zip(days, days[1:]) if (cur - prev).days <= 30)
        if repeats:
            expected[key] = (len(days), repeats)
    got = {(r["location"], r["adesc"]): (r["orders"], r["repeat_orders"])
           for r in history.repeat_orders_by_asset(spark, odd_dir).collect()}
    assert got == expected
