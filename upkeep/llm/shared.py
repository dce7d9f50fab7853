"""Helpers that the corpus operators have in common."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Words are runs of ASCII letters, digits and non-ASCII characters; the rest separates them.
WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """A text's words in UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder name that the driver and every executor can reach.

    It lies in ``spark.checkpoint.dir``, or in the warehouse where a session sets none.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, and steps that use the
    rows twice do not compute them twice.
    """
    path = shared_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return what is no longer used to the system: workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that long texts and what is made of them
    are never held for many rows at once.

    What earlier tasks left is given back before the first one, and what the batches took after the last."""
    give_back_memory()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    give_back_memory()


class WordCache:
    """What ``encode`` makes of words, kept for reuse; new words are encoded together."""

    def __init__(self, encode: Callable[[list[str]], Iterable], size: int = 1 << 16):
        self.encode, self.size, self.kept, self.long = encode, size, {}, []

    def look_up(self, texts: list[list[str]]) -> dict[str, object]:
        """Every word of the texts with its encoding, among others, until the next call."""
        if len(self.kept) > self.size:
            self.kept.clear()
        else:
            for word in self.long:
                del self.kept[word]
        new = list(set().union(*texts).difference(self.kept))
        self.kept.update(zip(new, self.encode(new), strict=True))
        self.long = [word for word in new if len(word) > 64]
        return self.kept


#: Bits of a ``key_filter``: 16 MB, however many keys there are.
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame, key: str) -> Broadcast[np.ndarray]:
    """A filter that tells tasks which long keys may be in a table, before any row moves.

    Its size is fixed: the more keys, the more others pass by chance, so what passes still has
    to be joined or compared.
    """
    bit = F.pmod(key, F.lit(FILTER_BITS))
    words = (keys.groupBy(F.floor(bit / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({key}, {FILTER_BITS}) % 64 AS int))")).alias("bits"))).toArrow()
    marked = np.zeros(FILTER_BITS // 64, np.int64)
    marked[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(marked)


def may_hold(marked: Broadcast[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Which keys pass a ``key_filter``."""
    bit = keys % FILTER_BITS
    return (marked.value[bit // 64] >> (bit % 64) & 1).astype(bool)


#: Bits of ``split_by_keys``: at most 262,144 rows of 64 bits reach an executor, however many keys there are.
SPLIT_BITS = 1 << 24


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in ``keys``, and the others.

    No row moves for this. The others are all that are in ``keys`` and, by chance, some that are
    not, so they still have to be joined.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(SPLIT_BITS)).cast("int")
    marked = (keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, _bit % 64)")).alias("_bits")))
    found = rows.withColumn("_bit", bit).join(F.broadcast(marked), F.shiftright("_bit", 6) == F.col("_word"), "left")
    passed = F.coalesce(F.getbit("_bits", F.col("_bit") % 64) == 1, F.lit(False))
    return found.where(~passed).select(rows.columns), found.where(passed).select(rows.columns)


def single_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
