"""A session builder with the settings the jobs are designed for.

The jobs never change the session they are given; this helper is for programs that
create their own session. Every setting can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions, and turn joins into broadcasts when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (distinct orders per period, latest edit per ticket) grows with the
    # data; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "upkeep", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``RECOMMENDED`` settings plus ``overrides`` (dots as given)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
