"""Texts whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Texts with the same words are one from the start. The others are found through a forest of
MinHash signatures: in each tree, texts that share a prefix of their signature are compared.
Prefixes are shortened until a pair just at the threshold meets in some tree with the wanted
probability. What meets is gathered into candidate groups, in which every pair is compared
exactly. Both comparisons go block by block, so that no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.components import components
from upkeep.llm.shared import key_filter, may_hold, read_columns, small_batches, split_by_keys, stored, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEEPEST = 12
#: Texts on either side of one exact comparison.
BLOCK = 256
#: Texts on either side of one comparison of signatures.
SKETCH_BLOCK = 2048
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for reuse."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 17:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def shingles(words: list[bytes]) -> np.ndarray:
    """A hash of every five words in a row; fewer words are one shingle, none have none."""
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1) if words else 0
    mixed = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashes[i:i + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """Values a pair must share in a tree: the longest prefix that still reaches the recall."""
    length = DEEPEST
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of several orders."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (factors[:, None] * hashes[None, start:start + 4096]).min(axis=1), out=least)
    return least


def sign(documents: DataFrame, depth: int) -> DataFrame:
    """(doc_id, words, prefixes, sketch): a digest of the words, one hash per tree, and the
    signature's values cut to a byte each. Texts without words are left out."""
    factors = np.random.default_rng(11).integers(1 << 62, size=TREES * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                if words := words_of(text.as_py()):
                    least = signature(shingles(words), factors)
                    least ^= least >> np.uint64(32)
                    prefixes = [xxhash.xxh3_64_intdigest(tree.tobytes(), seed=i) - (1 << 63)
                                for i, tree in enumerate(least.reshape(TREES, depth))]
                    rows.append((doc_id.as_py(), xxhash.xxh3_128_digest(b" ".join(words)), prefixes,
                                 least.astype(np.uint8).tobytes()))
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "words", "prefixes", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, words binary, prefixes array<long>, sketch binary")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        values = keys.to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, end in zip(borders, borders[1:], strict=False):
            if start == end:
                continue
            if held and held[0].column(key)[0] != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def linked_roots(similar: Iterator[tuple[int, np.ndarray]], n: int) -> np.ndarray:
    """For each of n items the first one it is connected with, given each one's similar items."""
    root = np.arange(n)
    for i, others in similar:
        joined = np.unique(root[np.append(others, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def sketches_by_task(signed: DataFrame) -> DataFrame:
    """(doc_id, task, sketch): what each task compares, one or two blocks of a prefix's texts."""
    entries = signed.select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = (entries.groupBy("prefix").count().where("count > 1")
              .select("prefix", F.ceil(F.col("count") / SKETCH_BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = (entries.join(shared, "prefix").withColumn("block", block)
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("doc_id", F.xxhash64("prefix", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    return (placed.join(signed.select("doc_id", "sketch"), "doc_id")
            .repartition("task").sortWithinPartitions("task"))


def candidate_links(signed: DataFrame, least_agreement: float) -> DataFrame:
    """(a, b): links that connect all texts that share a prefix and agree in most of their sketch.

    A group's texts are linked to one of them, not with each other. A group beyond a block is
    compared block against block, in as many tasks as there are pairs of blocks.
    """
    met = sketches_by_task(signed)

    def link(batches):
        for group in sorted_groups(batches, "task"):
            ids = group.column("doc_id").to_numpy()
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            agreeing = ((i, np.flatnonzero((sketches[:i] == sketches[i]).mean(axis=1) >= least_agreement))
                        for i in range(1, len(ids)))
            root = linked_roots(agreeing, len(ids))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common


def exact_links(documents: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(a, b, links): for every text of the candidate groups (id, root) how many others are at
    least ``threshold`` similar, and links that connect them.

    A group beyond a block is compared block against block, in as many tasks as there are pairs
    of blocks.
    """
    members = groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct())
    blocks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (members.join(blocks, "root")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("id", "block", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                      (F.col("block") == F.col("other")).alias("alone")))
    marked = key_filter(members, "id")

    def with_group(batches):
        for batch in small_batches(batches):
            yield batch.filter(pa.array(may_hold(marked, batch.column("id").to_numpy())))

    # Texts without a candidate group, which are most, do not move.
    texts = (documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text").mapInArrow(with_group, "id long, text string")
             .join(placed, "id")
             .repartition("task").sortWithinPartitions("task"))

    def compare(batches):
        for group in sorted_groups(batches, "task"):
            ids, rows = np.unique(group.column("id").to_numpy(), return_index=True)
            group = group.take(pa.array(rows))
            block = group.column("block").to_numpy()
            sets = [np.unique(shingles(words_of(text.as_py()))) for text in group.column("text")]
            sizes = np.array([len(s) for s in sets], np.float64)
            common = common_shingles(sets)
            similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
            np.fill_diagonal(similar, False)
            if not group.column("alone")[0].as_py():
                similar &= block[:, None] != block[None, :]
            root = linked_roots(((i, np.flatnonzero(row)) for i, row in enumerate(similar)), len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(similar.sum(axis=1))],
                                             names=["a", "b", "links"])

    return texts.mapInArrow(compare, "a long, b long, links long")


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, recall: float = 0.9999) -> DataFrame:
    """One row per document: its class, its copies and its links.

    ``class_id`` is the smallest doc_id of all texts connected by similarity, ``copies`` the
    number of documents with the same words, itself included, and ``links`` the number of
    different texts at least ``threshold`` similar to it. Texts without words are alone.
    Repeated rows count as copies; a row without a doc_id is alone.
    """
    depth = prefix_length(threshold, TREES, recall)
    signed = stored(sign(documents.where("doc_id IS NOT NULL"), depth), "signatures")
    texts = signed.groupBy("words").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = stored(signed.groupBy("doc_id").agg(F.min("words").alias("words")).join(texts, "words").drop("words"),
                    "same-words")
    firsts = signed.join(copies.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    # Six standard deviations below the threshold: texts that are similar do not agree in less.
    agreement = threshold - 6 * (threshold * (1 - threshold) / (TREES * depth)) ** 0.5
    groups = components(candidate_links(firsts, agreement), "candidates")
    links = stored(exact_links(documents, groups, threshold), "links")
    classes = components(links.select("a", "b"), "classes")
    found = (links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
             .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left"))
    described = copies.join(found, "first_id", "left")
    return documents.select("doc_id").join(described, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "first_id", "doc_id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"))


def drop_similar(documents: DataFrame) -> DataFrame:
    """``documents`` with only the first document of every class."""
    dropped = stored(similar_documents(documents).where("class_id != doc_id").select("doc_id"), "similar")
    # Only documents that may have to go are moved to meet the list.
    others, rows = split_by_keys(documents, dropped, "doc_id")
    return others.unionByName(rows.join(dropped, "doc_id", "left_anti").select(documents.columns))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of similar documents over the whole table."""
    return similar_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"))
