"""Which tokens of two tokenizers stand for the same bytes, and how common each pair is.

Both tokenizers cut a text of their own accord. Where tokens of both end at the same byte, the text
falls into groups; within them, tokens with bytes in common are linked. How many documents hold a
pair of token ids is counted by external merging:

1. While documents are encoded, each task gathers which document holds which pair and writes that as
   compressed runs, dealt by the first tokenizer's ids and sorted by pair.
2. Runs of one deal are merged, a bounded number at a time, summing the documents of equal pairs.
   The pairs of one first id follow each other, so its most common partner is known as they pass.
3. The counts go back to the runs, where they are added up by document.

A pair that most documents hold is one entry of a run, whatever the number of documents, and runs of
one deal are read by many tasks when their counts come back.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections import Counter
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from upkeep.llm.shared import WordCache, read_columns, small_batches, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Texts are encoded from one such space to the next: no token of either tokenizer reaches across it.
SEAM = re.compile(r"(?<=\S) ")
DEALS = 16
#: Entries of a run, and runs merged at a time.
RUN_ENTRIES = 1 << 21
RUN_DOCUMENTS = 1 << 16
FAN_IN = 64
#: A document's row has no ``deal``; a run's has no document.
RUN_SCHEMA = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "deal int, pairs binary, holders binary, documents binary, times binary")


def byte_alphabet() -> dict[str, int]:
    """Bytes by the characters that byte-level vocabularies write for them: printable ones stand for
    themselves, the rest for characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def align(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> tuple[list[str], list[int]]:
    """Groups as ``a1,a2|b1``, and the linked pairs as ``a << 16 | b``, for tokens of the given byte lengths."""
    groups, links = [], []
    rest_a, rest_b = iter(a), iter(b)
    i, j = next(rest_a), next(rest_b)
    end_a, end_b = sizes_a[i], sizes_b[j]
    left, right = str(i), str(j)
    while True:
        links.append(i << 16 | j)
        if end_a < end_b:
            i = next(rest_a)
            end_a += sizes_a[i]
            left += f",{i}"
        elif end_b < end_a:
            j = next(rest_b)
            end_b += sizes_b[j]
            right += f",{j}"
        else:
            groups.append(f"{left}|{right}")
            i = next(rest_a, None)
            if i is None:
                return groups, links
            j = next(rest_b)
            end_a += sizes_a[i]
            end_b += sizes_b[j]
            left, right = str(i), str(j)


class Aligner:
    """Aligns texts word by word; what is known of a word is kept for reuse.

    That is its groups, its numbers of tokens, groups and links, and its linked pairs. A word whose
    bytes either tokenizer doesn't give back has no groups (None).
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.by_bytes = Tokenizer.from_str(tokenizer_json)
        self.by_bytes.encode_special_tokens = True  # their strings in a text are ordinary text
        self.by_piece = piece = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        tokens = sorted((i, token) for token, i in self.by_bytes.get_vocab().items())
        self.bytes_a = [bytes(alphabet.get(c, 0x3F) for c in token) for _, token in tokens]
        self.bytes_b = [bytes([int(piece.id_to_piece(i)[3:-1], 16)]) if piece.is_byte(i)
                        else piece.id_to_piece(i).replace("▁", " ").encode() for i in range(piece.get_piece_size())]
        self.sizes_a, self.sizes_b = [*map(len, self.bytes_a)], [*map(len, self.bytes_b)]
        self.space = piece.piece_to_id("▁")
        self.words = WordCache(self.align_words, 1 << 18)

    def encode_by_bytes(self, words: list[str]) -> list[list[int]]:
        """Ids of each word after a space. They are encoded as one text, which is cut by the tokens' bytes."""
        ids = self.by_bytes.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids
        ends = np.cumsum(np.array(self.sizes_a)[ids])
        cuts = np.searchsorted(ends, np.cumsum([len(word.encode()) + 1 for word in words])) + 1
        return [ids[start:end] for start, end in zip([0, *cuts.tolist()], cuts.tolist())]

    def align_words(self, words: list[str]):
        # After white space at a word's end the next one would be split differently.
        plain = [word for word in words if word and not word[-1].isspace()]
        by_bytes = dict(zip(plain, self.encode_by_bytes(plain), strict=True)) if plain else {}
        for word, b in zip(words, self.by_piece.encode(words, num_threads=1), strict=True):
            a = by_bytes.get(word) or self.encode_by_bytes([word])[0]
            b, whole = b or [self.space], b" " + word.encode()
            if b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b]):
                groups, links = align(a, b, self.sizes_a, self.sizes_b)
                yield ";".join(groups), (len(a), len(b), len(groups), len(links)), array("I", links).tobytes()
            else:
                yield None, (0, 0, 0, 0), b""

    def align_texts(self, texts: list[str | None]):
        """Groups, their counts, linked pairs and how often each is linked; a pair may stand there repeatedly."""
        split = [SEAM.split(text) if text else [] for text in texts]
        known = self.words.look_up(split)
        for words in split:
            counted = Counter(words)
            found = [known[word] for word in counted]
            if not words or any(groups is None for groups, _, _ in found):
                yield "", (0, 0, 0, 0), np.empty(0, np.uint32), np.empty(0, np.int64)
                continue
            times = np.fromiter(counted.values(), np.int64, len(counted))
            counts = np.array([numbers for _, numbers, _ in found], np.int64)
            pairs = np.frombuffer(b"".join([links for _, _, links in found]), np.uint32)
            yield (";".join([known[word][0] for word in words]), tuple((times @ counts).tolist()), pairs,
                   np.repeat(times, counts[:, 3]))


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def shrink(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def restore(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class Run:
    """Which of a task's documents hold which pairs, until there are enough for a run."""

    def __init__(self, number: int):
        self.number, self.documents, self.entries, self.parts = number, 0, 0, []

    def add(self, pairs: np.ndarray, times: np.ndarray) -> int:
        self.parts.append((pairs.astype(np.uint64) << np.uint64(32) | np.uint64(self.documents), times))
        self.documents += 1
        self.entries += len(pairs)
        return self.documents - 1

    def deals(self):
        """(deal, pairs, documents that hold each, those documents, times) sorted by pair."""
        keys, times = (np.concatenate(column) for column in zip(*self.parts, strict=True))
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, times = keys[first], np.add.reduceat(times, first)
        pairs = (keys >> np.uint64(32)).astype(np.uint32)
        for deal in range(DEALS):
            own = (pairs >> 16) % DEALS == deal
            if own.any():
                distinct, holders = np.unique(pairs[own], return_counts=True)
                yield (deal, shrink(distinct), shrink(holders.astype(np.uint32)),
                       shrink(keys[own].astype(np.uint16)), shrink(times[own]))


def align_documents(documents: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Rows of RUN_SCHEMA: every document with its groups, and runs of the pairs that documents hold."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizer_json = Path(tokenizer_path or os.path.join(folder, BYTE_TOKENIZER)).read_text(encoding="utf-8")
    piece_model = Path(model_path or os.path.join(folder, PIECE_TOKENIZER)).read_bytes()
    names = [field.split()[0] for field in RUN_SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in RUN_SCHEMA.split(", ")]

    def rows_of(rows):
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def run(batches):
        model = aligner(tokenizer_json, piece_model)
        current = Run(TaskContext.get().partitionId() << 33)

        def written():
            for part in current.deals():
                yield rows_of([(current.number, *[None] * 7, *part)])

        for batch in small_batches(batches, 128):
            rows = []
            found = model.align_texts(batch.column("text").to_pylist())
            for doc_id, (groups, counts, pairs, times) in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                rows.append((current.number, current.add(pairs, times), doc_id, *counts, groups, *[None] * 5))
                if current.entries >= RUN_ENTRIES or current.documents == RUN_DOCUMENTS:
                    yield from written()
                    current = Run(current.number + 1)
            yield rows_of(rows)
        if current.documents:
            yield from written()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUN_SCHEMA)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sorted runs (pairs, holders), each once, with the sum of its holders."""
    streams = [zip(pairs.tolist(), holders.tolist(), strict=True) for pairs, holders in runs]
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*streams), key=itemgetter(0))]
    pairs, holders = zip(*merged, strict=True)
    return np.array(pairs, np.uint32), np.array(holders, np.int64)


def count_pairs(runs: DataFrame, number_of_runs: int) -> DataFrame:
    """(deal, pairs, holders, best): one row per deal with all of its pairs in order.

    ``best`` tells whether no other pair of the same first id is held by more documents.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        width = np.int64 if rows["merged"].iloc[0] else np.uint32
        pairs, holders = merge_runs([(restore(p, np.uint32), restore(h, width)) for p, h in zip(rows["pairs"], rows["holders"], strict=True)])
        first = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        most = np.repeat(np.maximum.reduceat(holders, first), np.diff(first, append=len(pairs)))
        return pd.DataFrame({"deal": rows["deal"].iloc[:1], "run": rows["heap"].iloc[:1], "pairs": [shrink(pairs)],
                             "holders": [shrink(holders)], "best": [shrink(holders == most)]})

    merged = False
    while True:
        heaps = max(1, math.ceil(number_of_runs / FAN_IN))
        runs = stored(runs.select("deal", F.pmod(F.xxhash64("run"), F.lit(heaps)).alias("heap"), "pairs", "holders",
                                  F.lit(merged).alias("merged"))
                      .groupBy("deal", "heap").applyInPandas(merge, "deal int, run long, pairs binary, holders binary, best binary"),
                      "merged-runs")
        if heaps == 1:
            return runs.drop("run")
        number_of_runs, merged = heaps, True


def add_counts(runs: DataFrame, counts: DataFrame, number_of_runs: int) -> DataFrame:
    """(run, place, n_best, count_sum) for every document of every run."""
    shares = max(1, math.ceil(number_of_runs / FAN_IN))
    totals = counts.select("deal", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                           F.col("pairs").alias("all_pairs"), F.col("holders").alias("all_holders"), "best")

    def run(batches):
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            at = np.searchsorted(restore(row["all_pairs"], np.uint32), restore(row["pairs"], np.uint32))
            holders = restore(row["holders"], np.uint32)
            documents, times = restore(row["documents"], np.uint16), restore(row["times"], np.int64)
            count_sum, n_best = np.zeros((2, RUN_DOCUMENTS), np.int64)
            np.add.at(count_sum, documents, times * np.repeat(restore(row["all_holders"], np.int64)[at], holders))
            np.add.at(n_best, documents, times * np.repeat(restore(row["best"], bool)[at], holders))
            places = np.flatnonzero(count_sum)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), row["run"])), pa.array(places.astype(np.int32)), pa.array(n_best[places]),
                 pa.array(count_sum[places])], names=["run", "place", "n_best", "count_sum"])

    return (runs.withColumn("share", F.pmod(F.xxhash64("run"), F.lit(shares))).join(totals, ["deal", "share"])
            .select("run", "pairs", "holders", "documents", "times", "all_pairs", "all_holders", "best")
            .mapInArrow(run, "run long, place int, n_best long, count_sum long")
            .groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def pair_counts(counts: DataFrame) -> DataFrame:
    """(a, b, documents, best) of every pair of ids, from the rows of ``count_pairs``."""
    def run(batches):
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            pairs = restore(row["pairs"], np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs >> 16).astype(np.int32)), pa.array((pairs & 0xFFFF).astype(np.int32)),
                 pa.array(restore(row["holders"], np.int64)), pa.array(restore(row["best"], bool))],
                names=["a", "b", "documents", "best"])

    return counts.select("pairs", "holders", "best").mapInArrow(run, "a int, b int, documents long, best boolean")


def align_and_count(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of stored ``align_documents`` rows with n_best and count_sum, and all pairs with their counts."""
    runs = aligned.where(F.col("deal").isNotNull())
    number_of_runs = runs.select("run").distinct().count()
    counts = count_pairs(runs, number_of_runs)
    summed = add_counts(runs, counts, number_of_runs)
    documents = aligned.where(F.col("deal").isNull()).drop("deal", "pairs", "holders", "documents", "times")
    return documents.join(summed, ["run", "place"], "left").fillna(0, ["n_best", "count_sum"]).drop("run", "place"), pair_counts(counts)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' tokens of every document line up, and how common its links are.

    Texts that are null, empty or not given back by both tokenizers have no tokens. Repeated rows
    count as documents of their own.
    """
    aligned = align_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).when(F.col("deal").isNull(), F.lit(""))
    documents, _ = align_and_count(stored(aligned.withColumn("groups", digest), "alignment"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
