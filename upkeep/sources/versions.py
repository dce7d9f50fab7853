"""A table kept as versions under one folder, each made current by a commit record.

A version is written in one job to a new folder ``<root>/v=<n>-<tag>``; a record written
afterwards under ``<root>/_commits`` names that folder and makes it current. Readers take
the highest committed version, so a writer stopped between the two steps leaves the
previous version current, and a retry writes a new folder instead of touching the old
one. Nothing is ever deleted: replacing a table means committing a new version. Versions
also cut the lineage of iterative jobs: each step starts from files, not from the plan
of the step before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


RECORD_SCHEMA = "version long, folder string, meta string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self, version: int | None = None) -> dict | None:
        """The newest commit record, or the newest of one version; only that one is collected."""
        try:
            records = (self.spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
                       .json(f"{self.root}/_commits"))
        except AnalysisException:
            return None
        if version is not None:
            records = records.where(F.col("version") == version)
        best = records.agg(F.max(F.struct("version", "folder", "meta"))).first()[0]
        return best and json.loads(best["meta"]) | {"version": int(best["version"]), "folder": best["folder"]}

    def latest(self) -> tuple[int | None, dict]:
        """Highest committed version and its metadata, or (None, {}) before the first."""
        best = self._newest()
        return (best["version"], best) if best else (None, {})

    def read(self, version: int | None = None) -> DataFrame:
        best = self._newest(version)
        if not best:
            raise FileNotFoundError(f"no committed version {version} under {self.root}")
        reader = self.spark.read
        if "schema" in best:  # a version without rows may have no file to tell its columns from
            reader = reader.schema(StructType.fromJson(best["schema"]))
        return reader.parquet(f"{self.root}/{best['folder']}")

    def commit(self, df: DataFrame, version: int, meta=None, partition_by=None) -> None:
        """Write ``df`` as ``version`` in one job to a new folder, then record the commit.

        ``meta`` is a dictionary, or a function that gives one once the rows are written.
        """
        tag = uuid.uuid4().hex[:12]
        folder = f"v={version}-{tag}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        columns = sorted(df.schema, key=lambda field: field.name in (partition_by or ()))  # as they are read back
        described = {"schema": StructType(columns).jsonValue()} | ((meta() if callable(meta) else meta) or {})
        record = self.spark.createDataFrame([(version, folder, json.dumps(described, default=str))], RECORD_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/c{version}-{tag}")

    def next_version(self) -> int:
        version, _ = self.latest()
        return 0 if version is None else version + 1
