"""Reading the stored tables and checking their columns."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``, whole or chosen columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def normalize_headers(df: DataFrame, case: str = "lower") -> DataFrame:
    """Trim column names, fold their case and join inner blanks with '_'."""
    names = [re.sub(r"\s+", "_", c.replace("\ufeff", "").strip()) for c in df.columns]
    return df.toDF(*[n.upper() if case == "upper" else n.lower() for n in names])


def replace_table(df: DataFrame, target: str, partition_by=None) -> int:
    """Make ``df`` the content of the table at ``target`` and return the rows written.

    The rows are written in one job as a new version of a ``VersionedTable``; once it is
    committed, readers of the table (``read_current``) see exactly these rows. Earlier
    versions are left in place, unread. The count is observed while writing, so the
    data is not read twice.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from upkeep.sources.versions import VersionedTable
    obs = Observation("rows_written")
    table = VersionedTable(df.sparkSession, target)
    table.commit(df.observe(obs, F.count(F.lit(1)).alias("rows")), table.next_version(),
                 partition_by=partition_by)
    return int(obs.get["rows"])


def publish(df: DataFrame, target: str, partition_by=None, report: dict | None = None, **counts) -> DataFrame:
    """Write ``df`` as the content of the table at ``target`` and return the table.

    The rows are written in one job and become current together. ``rows`` and the named counts
    (aggregate columns) are taken while writing and kept with the version, beside ``report``;
    ``read_report`` returns them.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from upkeep.sources.versions import VersionedTable
    obs = Observation("written")
    table = VersionedTable(df.sparkSession, target)
    version = table.next_version()
    table.commit(df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in counts.items()]),
                 version, lambda: {"report": (report or {}) | obs.get}, partition_by)
    return table.read(version)


def read_report(spark: SparkSession, target: str) -> dict:
    """What the last ``publish`` to ``target`` counted."""
    from upkeep.sources.versions import VersionedTable
    return VersionedTable(spark, target).latest()[1].get("report", {})


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current content of a table written by ``replace_table``."""
    from upkeep.sources.versions import VersionedTable
    return VersionedTable(spark, target).read()


def require_columns(df: DataFrame, names) -> DataFrame:
    """Fail, listing the columns present, when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s) {missing}; present: {df.columns}")
    return df


def with_optional_columns(df: DataFrame, names) -> DataFrame:
    """Add absent optional string columns as nulls so the schema stays fixed."""
    from pyspark.sql import functions as F
    for n in names:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("string"))
    return df


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: ``spark.checkpoint.dir``, or the warehouse in a
    session that sets none. Both must be on a file system that all executors reach."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work directory for one run of a job."""
    return f"{work_dir(spark)}/upkeep/{job}-{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, written to a new folder and read back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
