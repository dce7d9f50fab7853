"""Changes of rate: planted ones, none in steady series, and the best split by trying every day."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from upkeep.plans import rates


def cost(runs, penalty=10.0):
    return sum(-k * math.log(k / (stop - first)) for first, stop, k in runs if k) + penalty * (len(runs) - 1)


def least_cost(counts, penalty=10.0):
    total, best = np.concatenate([[0], np.cumsum(counts)]), [-penalty]
    for stop in range(1, len(counts) + 1):
        best.append(min(best[first] + penalty + cost([(first, stop, int(total[stop] - total[first]))]) for first in range(stop)))
    return best[-1]


def test_best_of_all_splits():
    rng = np.random.default_rng(5)
    for case in range(40):
        counts = np.concatenate([rng.poisson(rng.choice([0, 0.05, 0.5, 3, 9]), rng.integers(1, 40)) for _ in range(3)])
        days = np.flatnonzero(counts)
        runs = rates.steady_runs(days, counts[days], len(counts), 10.0)
        assert [r[0] for r in runs] == [0] + [r[1] for r in runs[:-1]] and runs[-1][1] == len(counts), case
        assert [r[2] for r in runs] == [counts[a:b].sum() for a, b, _ in runs]
        assert math.isclose(cost(runs), least_cost(counts), abs_tol=1e-6)


def test_planted_change(spark):
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(n)
    rows = [("a", "steady", day(n)) for n in range(200)]
    rows += [("a", "busier", day(n)) for n in range(200) for _ in range(1 if n < 120 else 5)]
    rows += [("a", "once", day(7)), ("b", "once", day(3))]
    random.Random(1).shuffle(rows)
    found = rates.find_rate_changes(spark.createDataFrame(rows, "kind string, name string, day date")).orderBy("kind", "name", "starts_on")
    assert list(map(tuple, found.collect())) == [
        ("a", "busier", day(0), day(119), 120, 1.0), ("a", "busier", day(120), day(199), 400, 5.0),
        ("a", "once", day(0), day(199), 1, 0.005), ("a", "steady", day(0), day(199), 200, 1.0), ("b", "once", day(3), day(3), 1, 1.0)]


def test_reads_both_logs(spark, odd_dir):
    found = rates.rate_changes(spark, odd_dir).collect()
    days = Counter()
    for r in found:
        days[r.kind, r.name] += (r.ends_on - r.starts_on).days + 1
    assert {kind for kind, _ in days} == {"failures", "orders"}
    assert all(len({n for (k, _), n in days.items() if k == kind}) == 1 for kind in ("failures", "orders"))
