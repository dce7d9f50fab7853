"""Estimating queries stay within their stated tolerance of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from upkeep.functions.text import strip
from upkeep.plans import failures, history, work_orders


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_distinct_orders_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    est = {r["area"]: r for r in work_orders.approx_distinct_work_orders_by_area(spark, d).collect()}
    exact = (work_orders.read_work_orders(spark, d).groupBy("area")
             .agg(F.count_distinct(strip("wonum")).alias("n"), F.count(F.lit(1)).alias("lines")).collect())
    assert set(est) == {r["area"] for r in exact}
    for r in exact:
        assert abs(est[r["area"]]["distinct_orders_estimate"] - r["n"]) <= 0.05 * r["n"]
        assert est[r["area"]]["lines"] == r["lines"]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_repair_quantiles_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    est = {r["site"]: r for r in failures.approx_repair_quantiles_by_site(spark, d).collect()}
    rows = failures.read_failures(spark, d).where(F.col("repair_min").isNotNull()) \
        .select("site", "repair_min").collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r["site"], []).append(r["repair_min"])
    assert set(est) == set(by_site)
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        assert est[site]["failures"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(math.ceil(p * n), 1) - 1]
            assert abs(est[site][name] - exact) <= 0.05 * abs(exact) + 1e-9, (site, name, exact)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_busiest_locations_share_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["location"]: r["orders_estimate"] for r in history.approx_top_history_locations(spark, d).collect()}
    h = history.read_history(spark, d)
    n = h.count()
    exact = {r["location"]: r["orders"] for r in history.location_counts(h).collect()}
    for loc, c in exact.items():
        if c >= 0.02 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, e in got.items():
        assert abs(e - exact[loc]) <= 0.005 * n
