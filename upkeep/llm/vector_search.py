"""Nearest vectors by inner product, from a forest of random-projection trees.

Trees halve a bounded sample of the vectors by random projections; then every vector is put in
its leaf of each tree. A search takes the leaves nearest to a query from all trees through one
priority queue, and ranks what they hold by the exact inner product. How many leaves to search
is measured on the sample, so that the wanted share of true neighbours is found.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, small_batches, stored

TREES = 8
LEAF_ROWS = 3000
SAMPLE_ROWS = 20_000
#: Vectors compared with a batch of queries at once; fuller leaves are split into such blocks.
BLOCK_ROWS = 4096
#: Matrix products may differ from the exact score by less than this share of it.
ROUNDING = 1e-9


@dataclass
class Forest:
    """Perfect binary trees: ``normals[t, i]`` and ``borders[t, i]`` split node i of tree t, and
    ``sizes[t, j]`` vectors are in its leaf j."""

    normals: np.ndarray
    borders: np.ndarray
    sizes: np.ndarray
    depth: int
    longest: float
    searched: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all the same length, so that near means a
        large inner product."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]]) / self.longest

    def margins(self, lifted: np.ndarray) -> np.ndarray:
        """Signed distance of every vector to every node's border, by vector, tree and node."""
        return np.einsum("vd,tnd->vtn", lifted, self.normals, optimize=True) - self.borders

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        margins = self.margins(self.lifted(vectors))
        node = np.zeros(margins.shape[:2], np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.take_along_axis(margins, node[:, :, None], 2)[:, :, 0] > 0)
        return node - (2 ** self.depth - 1)

    def nearest_leaves(self, queries: np.ndarray, count: int, rows: int = 0) -> list[list[tuple[int, int]]]:
        """For each query the (tree, leaf) pairs to search first, over all trees together.

        More than ``count`` are taken where no tree's leaves among them hold ``rows`` vectors.
        """
        inner = 2 ** self.depth - 1
        lifted = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])
        found, sizes = [], self.sizes.tolist()
        for margins in self.margins(lifted).tolist():
            queue, leaves = [(0.0, tree, 0) for tree in range(len(margins))], []
            held = [0] * len(margins)
            while queue and (len(leaves) < count or max(held) < rows):
                distance, tree, node = heapq.heappop(queue)
                if node >= inner:
                    leaves.append((tree, node - inner))
                    held[tree] += sizes[tree][node - inner]
                    continue
                margin = margins[tree][node]
                heapq.heappush(queue, (max(distance, margin), tree, 2 * node + 1))
                heapq.heappush(queue, (max(distance, -margin), tree, 2 * node + 2))
            found.append(leaves)
        return found


def grow_forest(sample: np.ndarray, longest: float, depth: int, trees: int = TREES, seed: int = 5) -> Forest:
    """Split the sample at the median of its projection on the line between two of its vectors."""
    rng = np.random.default_rng(seed)
    inner = 2 ** depth - 1
    forest = Forest(np.zeros((trees, inner, sample.shape[1] + 1)), np.zeros((trees, inner)),
                    np.zeros((trees, inner + 1), np.int64), depth, longest)
    lifted = forest.lifted(sample)
    for tree in range(trees):
        held = {0: np.arange(len(lifted))}
        for node in range(inner):
            rows = held.pop(node)
            ends = lifted[rng.choice(rows if len(rows) > 1 else len(lifted), 2)]
            line = ends[0] - ends[1]
            if not line.any():
                line = rng.normal(size=len(line))
            line /= np.linalg.norm(line)
            along = lifted[rows] @ line
            forest.normals[tree, node], forest.borders[tree, node] = line, np.median(along) if len(rows) else 0
            above = along > forest.borders[tree, node]
            held[2 * node + 1], held[2 * node + 2] = rows[~above], rows[above]
    return forest


def leaves_for_recall(forest: Forest, sample: np.ndarray, neighbours: int, recall: float, queries: int = 200) -> int:
    """How many leaves must be searched to find the share ``recall`` of the sample's neighbours."""
    asked = sample[:queries]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    true = np.argsort(-scores, axis=1)[:, :min(neighbours, max(1, len(sample) - 1))]
    leaves = forest.leaves(sample)
    everything = forest.normals.shape[0] * 2 ** forest.depth
    needed = []
    for order, rows in zip(forest.nearest_leaves(asked, everything), true, strict=True):
        turn = {leaf: i for i, leaf in enumerate(order, 1)}
        needed += [min(turn[tree, leaf] for tree, leaf in enumerate(leaves[row].tolist())) for row in rows]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, neighbours: int, recall: float) -> Forest | None:
    """A forest for stored (vec_id, vector) rows; None if there are none."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    if not rows:
        return None
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30) < SAMPLE_ROWS / rows)
    sample = np.array([r.vector for r in drawn.orderBy(F.xxhash64("vec_id")).limit(2 * SAMPLE_ROWS).toLocalIterator()])
    if not len(sample):
        sample = np.array([vectors.first().vector])
    depth = min(max(1, round(math.log2(rows / LEAF_ROWS + 1))), max(1, int(math.log2(len(sample) / 16 + 1))))
    forest = grow_forest(sample, longest, depth)
    forest.searched = leaves_for_recall(forest, sample, neighbours, recall)
    return forest


def to_matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def in_leaves(vectors: DataFrame, forest: Forest, neighbours: int = 0) -> DataFrame:
    """(leaf, id, vector): each vector in its leaf of every tree, or, where ``neighbours`` are
    wanted, each query in those it searches."""
    def place(batches):
        for batch in small_batches(batches, 1024):
            matrix = to_matrix(batch.column("vector"))
            if neighbours:
                # One more, as a query may find itself.
                leaves = forest.nearest_leaves(matrix, forest.searched, neighbours + 1)
            else:
                leaves = [list(enumerate(row)) for row in forest.leaves(matrix).tolist()]
            row = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
            number = [(tree << forest.depth) + leaf for own in leaves for tree, leaf in own]
            for start in range(0, len(row), 8192):
                taken = pa.array(row[start:start + 8192])
                yield pa.RecordBatch.from_arrays([pa.array(number[start:start + 8192], pa.int64()),
                                                  batch.column("vec_id").take(taken), batch.column("vector").take(taken)],
                                                 names=["leaf", "id", "vector"])

    return vectors.select("vec_id", "vector").mapInArrow(place, "leaf long, id long, vector array<double>")


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, count: int):
    """(query_id, vec_id, score) of each query's best in a block, other than itself."""
    about = queries @ block.T
    about[query_ids[:, None] == ids[None, :]] = -np.inf
    # All that may tie with the last one are scored exactly, always in the same order of terms.
    last = np.partition(about, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
    size = np.linalg.norm(queries, axis=1) * np.linalg.norm(block, axis=1).max()
    query, row = np.nonzero((about >= (last - ROUNDING * size)[:, None]) & (about > -np.inf))
    score = np.empty(len(query))
    for start in range(0, len(query), 1 << 16):
        part = slice(start, start + (1 << 16))
        score[part] = (queries[query[part]] * block[row[part]]).sum(axis=1)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < count
    return query_ids[query[kept]], ids[row[kept]], score[kept]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors, ties to the smaller vec_id.

    Both tables hold (vec_id, vector) rows, vectors of one length. Every vector is indexed. A
    leaf fuller than a block is compared block by block, each with all of the leaf's queries.
    """
    forest = fit(vectors, neighbours, recall)
    if forest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    held = stored(in_leaves(vectors, forest), "vector-leaves")
    # One row a leaf, and the number of leaves is bounded by the sample.
    for leaf, size in held.groupBy("leaf").count().collect():
        forest.sizes.flat[leaf] = size
    blocks = held.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = held.join(F.broadcast(blocks), "leaf").select(
        "leaf", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = in_leaves(queries, forest, neighbours).join(F.broadcast(blocks), "leaf").select(
        "leaf", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    met = (placed.unionByName(asked).withColumn("block", F.col("leaf") * (1 << 32) + F.col("block"))
           .repartition("block").sortWithinPartitions("block", "asks"))

    def search(batches):
        current, parts, block = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(borders, borders[1:], strict=False):
                if start == end:
                    continue
                own = batch.slice(start, end - start)
                ids, matrix = own.column("id").to_numpy(), to_matrix(own.column("vector"))
                if keys[start] // 2 != current:
                    current, parts, block = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    parts.append((ids, matrix))
                elif parts:
                    if block is None:
                        block = np.concatenate([m for _, m in parts]), np.concatenate([i for i, _ in parts])
                    for at in range(0, len(ids), 512):
                        found = best_in_block(matrix[at:at + 512], ids[at:at + 512], *block, neighbours)
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    found = met.select("block", "asks", "id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Stored (vec_id, vector) rows of all usable embeddings of the most frequent length."""
    vectors = stored(embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                     .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), "vectors")
    size = F.size("vector").alias("size")
    usual = vectors.groupBy(size).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("vector") == usual["size"]) if usual else vectors


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding, searched among all."""
    vectors = usable_vectors(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
