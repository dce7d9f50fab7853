"""Reading CSV exports: header names lower-cased and trimmed, every field kept as text.

Quoted fields may span lines and contain doubled quotes, so files are parsed whole
(``multiLine``); a file then cannot be split, and parallelism is one task per file.
Schema inference is off, so a key such as 007 stays the text 007.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.operators.cleaning import union_exports

#: Fields that stand for a missing value when they hold nothing else.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null"]


def _clean_header(name: str) -> str:
    return name.replace("\ufeff", "").strip().lower()


def files_by_header(spark: SparkSession, path: str, encoding: str) -> list[list[str]]:
    """The files at ``path`` in groups with the same first line."""
    start = F.decode(F.substring("content", 1, 1 << 16), encoding)
    files = (spark.read.format("binaryFile").load(path)
             .select("path", F.rtrim(F.substring_index(start, "\n", 1), F.lit("\r")).alias("header")))
    return [sorted(r["paths"]) for r in files.groupBy("header").agg(F.collect_list("path").alias("paths"))
            .orderBy("header").collect()]


def read_csv_export(spark: SparkSession, path: str, encoding: str = "UTF-8",
                    file_column: str | None = "export_file") -> DataFrame:
    """CSV files at ``path`` (a file, folder or glob) with text columns and, when
    ``file_column`` is set, each row's file name.

    Columns go by name: files may order them differently, and one that lacks a column has nulls.
    Tokens such as ``NA`` are read as null, in keys too.
    """
    tables = []
    for files in files_by_header(spark, path, encoding):
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("encoding", encoding).csv(files))
        named = df.toDF(*[_clean_header(c) for c in df.columns]).replace(MISSING, None)
        tables.append(named.withColumn(file_column, F.col("_metadata.file_name")) if file_column else named)
    if not tables:
        raise FileNotFoundError(f"no CSV files at {path}")
    return union_exports(*tables)


def read_csv_latin1(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """The same, decoded as Latin-1 (ISO-8859-1), as history uploads are written."""
    return read_csv_export(spark, path, "ISO-8859-1", file_column)
