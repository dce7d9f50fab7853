"""Byte-level BPE encoding and decoding of whole texts of any length.

Texts longer than a chunk are cut into overlapping chunks that are split into pieces in
parallel. Where two neighbouring chunks see the same piece boundary in their overlap, they
are stitched there; the stretches between stitches are then encoded in parallel too. A
stretch without any boundary, such as a very long word, stays whole.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, small_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text is split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space characters, which \s stands for in the split pattern.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Runs of the split pattern's matches that hold one word or one gap. Every match of the
#: split pattern lies inside one such piece, so pieces can be encoded one by one.
PIECES = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
GAP = re.compile(f"[{SPACES}]+")
CACHED_PIECES = 1 << 16


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary's rank file, by default the one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes()


@lru_cache(maxsize=1)
def token_bytes(ranks_file: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks_file.splitlines())}


class PieceEncoder(dict):
    """Token ids of each piece as little-endian unsigned 32-bit integers, kept for reuse."""

    def __init__(self, ranks_file: bytes):
        super().__init__()
        self.ranks = {token: rank for rank, token in token_bytes(ranks_file).items()}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def gap(self) -> tiktoken.Encoding:
        """For gaps beyond the cache: each is a single match however long it is, and matching it
        with the look-ahead of the split pattern would exhaust the pattern engine's stack."""
        return tiktoken.Encoding("gap", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        encoding = self.gap if len(piece) > 64 and GAP.fullmatch(piece) else self.split
        ids = np.array(encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text or "")))


def decode_ids(ids: bytes, ranks_file: bytes) -> bytes:
    """The bytes of every token, one after the other."""
    return b"".join(map(token_bytes(ranks_file).__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(ranks_file: bytes) -> PieceEncoder:
    return PieceEncoder(ranks_file)


def _map_column(df: DataFrame, source: str, target: str, convert, keep_source: bool = False) -> DataFrame:
    """``df`` with the binary column ``target`` in place of the column ``source``, or beside it."""
    kept = [c for c in df.columns if keep_source or c != source]

    def run(batches):
        for batch in small_batches(batches):
            values = [convert(v.as_py()) for v in batch.column(source)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(values, pa.binary())],
                                             names=[*kept, target])

    schema = df.select(*kept, F.lit(b"").alias(target)).schema
    return df.mapInArrow(run, schema)


def chunk_seams(text: str, overlap: int, step: int) -> tuple[list[int], list[int]]:
    """Piece boundaries in the first ``overlap`` characters of a chunk, and in those from
    ``step`` on. A boundary at the end of the chunk is left out: more text may move it."""
    ends = [m.end() for m in PIECES.finditer(text)]
    return ([e for e in ends if e < min(overlap, len(text))],
            [e - step for e in ends if step <= e < len(text)])


def stretches(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, part, text): each long text cut at boundaries that neighbouring chunks agree on."""
    n = F.ceil(F.length("text") / chunk).cast("int")
    chunks = (long_texts
              .select("row", "text", F.explode(F.sequence(F.lit(0), n - 1)).alias("part"))
              .select("row", "part", F.expr(f"substring(text, part * {chunk} + 1, {chunk + overlap})").alias("text"))
              .repartition("row", "part"))

    def seams(frames):
        for frame in frames:
            found = [chunk_seams(t, overlap, chunk) for t in frame["text"]]
            yield frame.assign(head=[h for h, _ in found], tail=[t for _, t in found])

    order = Window.partitionBy("row").orderBy("part")
    seen = chunks.mapInPandas(seams, "row long, part int, text string, head array<int>, tail array<int>")
    cut = (seen.withColumn("seam", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
           .withColumn("start", F.coalesce(F.lag("seam").over(order), F.lit(0)))
           .withColumn("end", F.coalesce("seam", F.lit(0)) + chunk)
           # Chunks without a common boundary stay in one stretch.
           .withColumn("stretch", F.coalesce(F.count("seam").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0))))
    pieces = cut.select("row", "stretch", "part", F.expr("substring(text, start + 1, end - start)").alias("text"))
    together = F.array_sort(F.collect_list(F.struct("part", "text")))
    return (pieces.groupBy("row", "stretch").agg(together.alias("parts"))
            .select("row", F.col("stretch").alias("part"), F.array_join("parts.text", "").alias("text")))


def encode(documents: DataFrame, ranks_file: bytes, chunk: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """(doc_id, ids) of every row's ``text``; ids are little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows are encoded one by one: repeated rows give
    repeated results, and other columns are not read.
    """
    rows = documents.select("doc_id", "text")
    convert = lambda text: encoder(ranks_file).encode(text)
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = _map_column(rows.where(~is_long), "text", "ids", convert)
    # The row number tells repeated doc_ids apart.
    long_rows = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    parts = _map_column(stretches(long_rows, chunk, overlap), "text", "ids", convert)
    joined = (parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select("row", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids")))
    return short.unionByName(long_rows.select("row", "doc_id").join(joined, "row").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for as ``decoded``."""
    # Ids go to Python once: whole batches of them are held outside the JVM's heap on their way there.
    return _map_column(encoded, "ids", "decoded", lambda ids: decode_ids(ids, ranks_file), keep_source=True)


def token_digests(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count of every text, and digests of its ids and of the bytes they decode to."""
    ranks_file = read_ranks(ranks_path)
    return decode(encode(documents, ranks_file), ranks_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded, decoded again, and summed up by digests."""
    return token_digests(read_columns(spark, data_dir, "documents", "doc_id", "text"))
