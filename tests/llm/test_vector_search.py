"""Recall against brute force, exact scores, ties and unusable vectors."""

import numpy as np
import pytest

from upkeep.llm import vector_search
from upkeep.llm.vector_search import embedding_neighbours, nearest, usable_vectors


def brute_force(ids, vectors, query):
    scores = [(-float((vectors[query] * vectors[i]).sum()), int(ids[i])) for i in range(len(ids)) if i != query]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:20]]


def found(result):
    rows = {}
    for r in result.orderBy("query_id", "rank").collect():
        assert r.rank == len(rows.setdefault(r.query_id, [])) + 1
        rows[r.query_id].append((r.vec_id, r.score))
    return rows


@pytest.mark.parametrize("leaf_rows,block_rows", [(3000, 4096), (200, 60)])
def test_recall_and_scores(spark, sf_dir, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    root = sf_dir.replace("sf0.01", "sf0.1")
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.array(table.embedding.tolist(), np.float64)
    rows, hits, wanted = found(embedding_neighbours(spark, root)), 0, 0
    assert set(rows) == set(ids[ids % 20 == 0].tolist())
    for query in np.flatnonzero(ids % 20 == 0):
        truth = dict(brute_force(ids, vectors, query))
        own = rows[ids[query]]
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and len(own) == 20
        hits += sum(truth.get(vec_id) == pytest.approx(score, abs=1e-12) for vec_id, score in own if vec_id in truth)
        wanted += len(truth)
    assert hits >= 0.9 * wanted


def test_ties_lengths_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, [5.0, 1.0]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]),
                                                  (104, [inf, 1.0]), (105, [None, 1.0]), (106, [1.0]), (107, [])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert vectors.count() == 61
    result = found(nearest(vectors, vectors.where("vec_id in (0, 3, 100)"), recall=1.0))
    assert result[0] == [(100, 5.0)] + [(i, 1.0) for i in range(1, 20)]
    assert result[3] == [(100, 5.0)] + [(i, 1.0) for i in range(20) if i != 3]
    assert result[100] == [(i, 5.0) for i in range(20)]


def test_few_vectors(spark):
    one = spark.createDataFrame([(20, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert nearest(one, one).collect() == []
    assert nearest(one.limit(0), one.limit(0)).collect() == []
    two = one.unionByName(spark.createDataFrame([(7, [-1.0, 0.0])], "vec_id long, vector array<double>"))
    assert found(nearest(two, one)) == {20: [(7, -1.0)]}


@pytest.mark.parametrize("count", [15, 21])
def test_every_other_vector_is_found_where_few_exist(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    rows = found(nearest(table, table))
    assert {query: [i for i, _ in own] for query, own in rows.items()} == {
        query: [i for i, _ in brute_force(range(count), vectors, query)] for query in range(count)}
