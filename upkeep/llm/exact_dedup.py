"""Exact duplicates of whole texts, found through an extendible-hash index on shared files.

Texts count as equal when they are identical after every run of white space became one space.
A directory of the texts' keys comes first: it doubles until none of its buckets holds more keys
than its capacity. Texts then meet in their key's bucket, where those of one key are compared
byte by byte and different ones are chained. Equal texts are counted before they are moved, so
that a text with very many copies costs no more than any other. Documents find their text in the
index by bucket, key and digest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, single_spaced, split_by_keys, stored

BUCKET_CAPACITY = 1 << 16


class Directory(NamedTuple):
    """(slot, depth, bucket) of every slot in use, and how many leading bits of a key make a slot."""

    slots: DataFrame
    bits: int


def directory(keys: DataFrame, capacity: int) -> Directory:
    """The directory of distinct keys.

    A bucket's number is the first ``depth`` bits of its keys. Starting from one bucket, those
    with more than ``capacity`` keys are split in two, down to the directory's last bit.
    """
    bits = max(1, math.ceil(math.log2(max(1, keys.count()) / capacity)) + 2)
    slots = keys.groupBy(slot_of(F.col("key"), bits).alias("slot")).count()
    ways = (slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
            .withColumn("bucket", F.expr(f"shiftright(slot, {bits} - depth)")))
    fitting = (ways.groupBy("depth", "bucket").agg(F.sum("count").alias("held"))
               .where((F.col("held") <= capacity) | (F.col("depth") == bits)))
    first = F.min(F.struct("depth", "bucket")).alias("first")
    return Directory(ways.join(fitting, ["depth", "bucket"]).groupBy("slot").agg(first).select("slot", "first.*"), bits)


def slot_of(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def with_bucket(rows: DataFrame, found: Directory) -> DataFrame:
    """``rows`` with the depth and bucket that the directory has for their ``key``.

    Every task looks keys up in the directory as one array of depths, a few numbers for each full bucket.
    """
    every = rows.sparkSession.range(1 << found.bits).withColumnRenamed("id", "slot").join(found.slots, "slot", "left")
    depth = F.struct("slot", F.coalesce("depth", F.lit(0)).alias("depth"))
    depths = every.agg(F.array_sort(F.collect_list(depth))["depth"]).scalar()
    slot = slot_of(F.col("key"), found.bits)
    return (rows.withColumn("depth", F.get(depths, slot.cast("int"))).withColumn("slot", slot)
            .withColumn("bucket", F.expr(f"shiftright(slot, {found.bits} - depth)")).drop("slot"))


def build_index(documents: DataFrame, found: Directory) -> DataFrame:
    """(bucket, depth, key, text_sha256, keep_id, group_size): one stored entry per distinct text."""
    text = single_spaced(F.col("text"))
    texts = with_bucket(documents.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text")), found)
    chained = (texts.groupBy("bucket", "depth", "key", "text")
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "depth", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Stored before it is ordered: choosing the key ranges reads the rows once more.
    return stored(stored(chained, "text-groups").repartitionByRange("key").sortWithinPartitions("key"), "text-index")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` (bucket, depth, key, text_sha256, ...) with the index entry of their text."""
    return rows.join(index, ["bucket", "depth", "key", "text_sha256"])


def find_copies(documents: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: the document that stays for its text, and how many share it.

    Of equal texts the smallest ``doc_id`` stays. A null text counts as empty. Repeated rows
    count one by one and are kept or dropped together.
    """
    text = single_spaced(F.col("text"))
    rows = stored(documents.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "text-keys")
    found = directory(rows.select("key").distinct(), capacity)
    found = found._replace(slots=stored(found.slots, "text-directory"))
    return (look_up(with_bucket(rows, found), build_index(documents, found))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for every text: that of the smallest ``doc_id``.

    Rows are told apart by id and text, so that one of several texts under the same id can go
    without the others.
    """
    copies = stored(find_copies(documents).where("group_size > 1").groupBy("doc_id", "kept", "text_sha256")
                    .agg(F.count(F.lit(1)).alias("times")).where("NOT kept OR times > 1"), "copies")
    # Stored on its own: it is mostly empty, and then no document moves to find its rows.
    repeated = stored(copies.where("kept"), "repeated-rows")
    # Documents without copies, which are most, do not move.
    others, rows = split_by_keys(documents, copies, "doc_id")
    rows = rows.select(F.struct("*").alias("document"), "doc_id",
                       F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256"))

    def same(other: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(other["doc_id"]) & (rows["text_sha256"] == other["text_sha256"])

    single = rows.join(copies, same(copies), "left_anti")
    one_each = rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["text_sha256"])
    return others.unionByName(single.unionByName(one_each).select("document.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text."""
    return find_copies(read_columns(spark, data_dir, "documents", "doc_id", "text"))
