"""Passages that repeat within or across documents, removed but for their first occurrence.

Texts are cut into units (sentences, lines or paragraphs). Units with the same words share a
digest, and the first document that holds a digest is found for all units at once. What repeats
is removed where enough repeated words stand together, so that phrases of a few words which many
texts happen to use are left alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, small_batches, stored, words_of

#: What separates units of each kind.
SEPARATORS = {"sentence": re.compile(r"\s*\n\s*|(?<=[.!?])\s+"), "line": re.compile(r"\s*\n\s*"),
              "paragraph": re.compile(r"\s*\n\s*\n\s*")}
#: A sentence with fewer words says little about where it comes from.
SHORT_WORDS = 5
UNIT_SCHEMA = "doc_id long, number int, start int, stop int, words int, high long, low long"


def units_of(text: str, separator: re.Pattern) -> list[tuple[int, int]]:
    """Start and end of every unit, in characters.

    Short sentences that stand together in a line are one unit: alone they are in many texts,
    so that only all of them together tell a repeated passage.
    """
    borders = [0, *(at for gap in separator.finditer(text) for at in gap.span()), len(text)]
    units, after_short = [], False
    for start, end in zip(borders[::2], borders[1::2], strict=True):
        if start == end:
            continue
        short = len(words_of(text[start:end])) < SHORT_WORDS
        if short and after_short and "\n" not in text[units[-1][1]:start]:
            units[-1] = units[-1][0], end
        else:
            units.append((start, end))
        after_short = short
    return units


def digest_units(documents: DataFrame, unit: str) -> DataFrame:
    """One row per unit that has words, with a 128-bit digest of them. Only these are numbered."""
    def run(batches):
        for batch in small_batches(batches):
            places, digests = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                number = 0
                for start, end in units_of(text or "", SEPARATORS[unit]):
                    if words := words_of(text[start:end]):
                        places.append((doc_id, number, start, end, len(words)))
                        digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                        number += 1
            table = np.array(places, np.int64).reshape(-1, 5)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(table[:, 0]), *(pa.array(table[:, i].astype(np.int32)) for i in range(1, 5)),
                 pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["doc_id", "number", "start", "stop", "words", "high", "low"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, UNIT_SCHEMA)


def repeated_spans(units: list[dict], doc_id: int, least_words: int) -> list[tuple[int, int, int]]:
    """Spans of a document to remove, and which document keeps the longest unit of each.

    ``units`` are those whose words occur more than once anywhere. A unit is kept where it
    occurs first. Repeats are removed in runs of at least ``least_words`` words without a kept
    unit between them.
    """
    seen, runs = set(), []
    for unit in sorted({u["number"]: u for u in units}.values(), key=lambda u: u["number"]):
        digest = unit["high"], unit["low"]
        first = unit["first_id"] == doc_id and digest not in seen
        seen.add(digest)
        if first:
            continue
        if runs and runs[-1][-1]["number"] == unit["number"] - 1:
            runs[-1].append(unit)
        else:
            runs.append([unit])
    return [(run[0]["start"], run[-1]["stop"], max(run, key=lambda u: u["words"])["first_id"])
            for run in runs if sum(u["words"] for u in run) >= least_words]


def remove_repeats(documents: DataFrame, unit: str = "sentence", least_words: int = 5) -> DataFrame:
    """(doc_id, text, removed): every text without its repeated passages.

    ``removed`` lists the cut spans as start and end characters in the original text, each with
    the document that keeps the passage. The occurrence with the smallest doc_id, and in it the
    earliest, stays. A null text stays null.
    Rows that share a doc_id count as one document; those without one are left whole.
    """
    counted = (digest_units(documents, unit).groupBy("high", "low")
               .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("times")))
    # Stored, so that Spark can split a very common unit over several tasks of the join.
    repeated = stored(counted.where("times > 1").drop("times"), "repeated-units")
    fields = ["number", "start", "stop", "words", "high", "low", "first_id"]
    found = (digest_units(documents, unit).join(repeated, ["high", "low"])
             .groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("units")))

    def cut(batches):
        for batch in small_batches(batches):
            texts, removed = [], []
            for doc_id, text, units in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "units")), strict=True):
                spans = repeated_spans(units or [], doc_id, least_words)
                borders = [0, *(at for span in spans for at in span[:2]), len(text or "")]
                texts.append(text and "".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                removed.append([{"start": a, "stop": b, "first_id": first} for a, b, first in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("first_id", pa.int64())])))],
                names=["doc_id", "text", "removed"])

    return documents.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, removed array<struct<start:int,stop:int,first_id:long>>")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    cut = remove_repeats(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", removed.cast("long").alias("n_removed"), "removed", "text")
