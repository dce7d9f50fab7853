"""Byte strings of a given length that occur earlier, removed wherever they stand.

Positions are sorted into buckets by the bytes that follow them. A bucket's identifier for 2n
bytes is made from the identifiers for n bytes at a position and n bytes later, so each round
reuses the last. Only positions whose bucket is the smallest of some window of the given length
are followed: equal strings have them at equal places, and every string has one. Those that
share a bucket are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.near_duplicates import sorted_groups
from upkeep.llm.shared import key_filter, may_hold, read_columns, small_batches

#: Bytes that buckets are made from, a power of two.
GRAM = 32
_FIRST, _LATER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def bucket_ids(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A bucket identifier for the ``gram`` bytes from every position on."""
    ids = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < gram:
        ids = ids[:-size] * _FIRST + ids[size:] * _LATER
        ids ^= ids >> np.uint64(31)
        size *= 2
    return ids


def sliding(choose, values: np.ndarray, width: int) -> np.ndarray:
    """The chosen value (smallest or largest) of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with the smallest bucket of some ``length`` bytes around them, and their buckets."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = bucket_ids(data)
    width = length - GRAM + 1
    least = sliding(np.minimum, ids, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(sliding(np.maximum, around, width) == ids)
    return at, ids[at].view(np.int64)


def text_bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)


def shared_buckets(documents: DataFrame, length: int) -> DataFrame:
    """Buckets that hold more than one position."""
    def run(batches):
        for batch in small_batches(batches):
            found = [anchors(text_bytes(text), length)[1] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["bucket"])

    return documents.select("text").mapInArrow(run, "bucket long").groupBy("bucket").count().where("count > 1")


def common_start(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from the start."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def common_end(a: bytes, b: bytes) -> int:
    """How many bytes two strings share up to the end."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[len(a) - size:], "little") ^ int.from_bytes(b[len(b) - size:], "little")
    return size - (differing.bit_length() + 7) // 8


class Bucket:
    """Contexts of one bucket so far, to find what a new one shares with any of them.

    A context is what stands before and from the position on. Equal strings hold their position
    at the same place, so contexts are compared side by side from there. Beyond a few contexts
    all their strings are kept by digest instead, with where each was first seen, which takes the
    same time for any number.
    """

    FEW = 32

    def __init__(self, length: int):
        self.length = length
        self.contexts: dict[tuple[bytes, bytes], tuple[int, int]] = {}
        self.strings: dict[bytes, tuple[int, int]] = {}

    def seen_strings(self, doc_id: int, place: int, before: bytes, after: bytes) -> list[int]:
        """Keep the strings of a context; tells which of them also start somewhere earlier."""
        whole, start = before + after, place - len(before)
        return [i for i in range(len(whole) - self.length + 1)
                if self.strings.setdefault(xxhash.xxh3_128_digest(whole[i:i + self.length]), (doc_id, start + i))
                != (doc_id, start + i)]

    def add(self, doc_id: int, place: int, before: bytes, after: bytes) -> tuple[int, int] | None:
        """Bytes before and from the position on that belong to strings seen earlier."""
        if first := self.contexts.get((before, after)):
            # A row that stands twice in the table is no earlier occurrence of itself.
            return (len(before), len(after)) if first != (doc_id, place) else None
        left = right = 0
        if len(self.contexts) < self.FEW:
            for (other_before, other_after), origin in self.contexts.items():
                if origin == (doc_id, place):
                    continue
                shared = common_end(before, other_before), common_start(after, other_after)
                if sum(shared) >= self.length:
                    left, right = max(left, shared[0]), max(right, shared[1])
        else:
            if not self.strings:
                for context, origin in self.contexts.items():
                    self.seen_strings(*origin, *context)
            if seen := self.seen_strings(doc_id, place, before, after):
                left, right = len(before) - seen[0], seen[-1] + self.length - len(before)
        self.contexts[before, after] = doc_id, place
        return (left, right) if right else None


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop): byte spans that consist of strings which occur earlier."""
    marked = key_filter(shared_buckets(documents, length), "bucket")
    reach = length - GRAM

    def follow(batches):
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = text_bytes(text)
                at, buckets = anchors(data, length)
                passed = np.flatnonzero(may_hold(marked, buckets))
                content = data.tobytes()
                for place, bucket in zip(at[passed].tolist(), buckets[passed].tolist(), strict=True):
                    rows.append((bucket, doc_id, place, content[max(0, place - reach):place], content[place:place + length]))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["bucket", "doc_id", "place", "before", "after"])

    followed = (documents.where("doc_id IS NOT NULL").select("doc_id", "text")
                .mapInArrow(follow, "bucket long, doc_id long, place int, before binary, after binary")
                .repartition("bucket").sortWithinPartitions("bucket", "doc_id", "place"))

    def compare(batches):
        spans = []
        for group in sorted_groups(batches, "bucket"):
            if group.num_rows > 1:
                bucket = Bucket(length)
                for doc_id, place, before, after in zip(*(column.to_pylist() for column in group.columns[1:]), strict=True):
                    if shared := bucket.add(doc_id, place, before, after):
                        spans.append((doc_id, place - shared[0], place + shared[1]))
            if len(spans) >= 1 << 14:
                yield spans_batch(spans)
                spans = []
        yield spans_batch(spans)

    return followed.mapInArrow(compare, "doc_id long, start int, stop int")


def spans_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    table = np.array(spans, np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1].astype(np.int32)),
                                       pa.array(table[:, 2].astype(np.int32))], names=["doc_id", "start", "stop"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(stop, runs[-1][1])
        else:
            runs.append((start, stop))
    return runs


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every text in UTF-8 without what occurred before.

    A byte is removed if it lies in a string of ``length`` bytes that also starts earlier: in a
    document with a smaller doc_id, or before in the same one. ``removed`` lists the spans in the
    original bytes, ``kept`` is the rest, which may cut through a character. Matches never cross
    documents. A null text is empty. Rows that share a doc_id count as one document;
    those without one are left whole.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches):
        for batch in small_batches(batches):
            sizes, removed, kept = [], [], []
            for text, own in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = text_bytes(text).tobytes()
                runs = merged([(s["start"], s["stop"]) for s in own or []])
                borders = [0, *(at for run in runs for at in run), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")


def document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurred before, and a digest of what is left."""
    result = remove_repeated_bytes(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return result.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                         F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
