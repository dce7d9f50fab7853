"""When the rate of failures or orders changed, and from what to what."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.plans.history import location_of, read_history
from upkeep.plans.stops import read_stops


def steady_runs(days: np.ndarray, events: np.ndarray, length: int, penalty: float) -> list[tuple[int, int, int]]:
    """(first day, day after the last, events) of the runs that best explain a series of daily counts.

    ``days`` are the days with events, ascending from 0; the series has ``length`` days. The runs
    minimise the sum of -k * ln(k / d), for k events in d days, plus ``penalty`` for each cut: the
    likeliest split for random arrivals at steady rates. Between two days with events, a run does best
    to end right after the first or right before the second, so only those places are tried.
    """
    places = np.unique(np.concatenate([[0, length], days, days + 1]))
    before = np.concatenate([[0], np.cumsum(events)])[np.searchsorted(days, places)]
    best, cut = np.full(len(places), -penalty), np.zeros(len(places), int)
    for i in range(1, len(places)):
        k, d = before[i] - before[:i], places[i] - places[:i]
        cost = best[:i] + penalty - k * np.log(np.maximum(k, 1) / d)
        cut[i] = cost.argmin()
        best[i] = cost[cut[i]]
    runs, i = [], len(places) - 1
    while i > 0:
        runs.append((int(places[cut[i]]), int(places[i]), int(before[i] - before[cut[i]])))
        i = cut[i]
    return runs[::-1]


def find_rate_changes(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """(kind, name, starts_on, ends_on, events, per_day): the steady runs of every series.

    ``events`` has one row per event: kind, name, day. All series of a kind cover the days from its
    first event to its last. Events are counted per day first, so that a series is never longer
    than the days observed, however busy it is.
    """
    @F.pandas_udf("array<struct<first: int, stop: int, events: long>>")
    def cut(counts: pd.Series, length: pd.Series) -> pd.Series:
        found = []
        for series, days in zip(counts, length):
            day, number = np.array(sorted((c["day"], c["events"]) for c in series)).T
            found.append([dict(zip(("first", "stop", "events"), run)) for run in steady_runs(day, number, days, penalty)])
        return pd.Series(found)

    daily = events.groupBy("kind", "name", "day").agg(F.count(F.lit(1)).alias("events"))
    span = events.groupBy("kind").agg(F.min("day").alias("start"), F.max("day").alias("end"))
    series = (daily.join(F.broadcast(span), "kind")
              .groupBy("kind", "name", "start", (F.date_diff("end", "start") + 1).alias("length"))
              .agg(F.collect_list(F.struct(F.date_diff("day", "start").alias("day"), "events")).alias("counts")))
    return (series.select("kind", "name", "start", F.explode(cut("counts", "length")).alias("run"))
            .select("kind", "name", F.date_add("start", F.col("run.first")).alias("starts_on"),
                    F.date_add("start", F.col("run.stop") - 1).alias("ends_on"), "run.events",
                    (F.col("run.events") / (F.col("run.stop") - F.col("run.first"))).alias("per_day")))


def rate_changes(spark: SparkSession, data_dir: str, penalty: float = 10.0) -> DataFrame:
    """Steady runs of failures per canteen and of corrective orders per location.

    A canteen's failures of one moment count as one. Orders count on their completion date.
    """
    failures = read_stops(spark, data_dir).select(F.lit("failures").alias("kind"), F.col("site").alias("name"),
                                                  F.col("failed_at").cast("date").alias("day"))
    orders = (read_history(spark, data_dir).where(F.col("cdate").isNotNull())
              .select(F.lit("orders").alias("kind"), location_of().alias("name"), F.col("cdate").cast("date").alias("day")))
    return find_rate_changes(failures.unionByName(orders), penalty)
