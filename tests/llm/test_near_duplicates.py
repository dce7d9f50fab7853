"""Classes and links against a comparison of all pairs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from upkeep.llm import near_duplicates
from upkeep.llm.components import components
from upkeep.llm.near_duplicates import document_similarity, drop_similar, prefix_length, similar_documents
from upkeep.llm.shared import words_of


def by_all_pairs(rows):
    """(doc_id, class_id, copies, links) by plain sets; rows: (doc_id, text)."""
    same = defaultdict(list)
    for doc_id, text in rows:
        same[tuple(words_of(text))].append(doc_id)
    sets = {min(ids): {w[i:i + 5] for i in range(max(1, len(w) - 4))} for w, ids in same.items() if w}
    root, links = {i: i for i in sets}, defaultdict(int)

    def find(i):
        return i if root[i] == i else find(root[i])

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                high, low = max(find(a), find(b)), min(find(a), find(b))
                root[high] = low
    return sorted((d, find(min(group)), len(group), links[min(group)]) if w else (d, d, 1, 0)
                  for w, group in same.items() for d in group)


def varied(rng, n_bases, copies, vocabulary=400):
    rows = []
    for _ in range(n_bases):
        base = rng.choices(range(vocabulary), k=rng.randrange(20, 200))
        for _ in range(copies):
            words = [rng.randrange(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((len(rows) * 3 % 1009, " ".join(f"w{w}" for w in words)))
    return rows


@pytest.mark.parametrize("block", [256, 7])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = varied(random.Random(2), 12, 25) + [(2000, None), (2001, "..."), (2002, "one two"), (2003, "One, two!")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, links int")
    assert sorted(map(tuple, similar_documents(docs).collect())) == by_all_pairs(rows)


def test_large_prefix_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SKETCH_BLOCK", 20)
    signed = spark.range(400).selectExpr("id AS doc_id", "array(7L) AS prefixes", "cast(repeat('a', 24) AS binary) AS sketch")
    tasks = near_duplicates.sketches_by_task(signed).groupBy("task").count().collect()
    assert len(tasks) == 20 * 21 // 2 and max(t["count"] for t in tasks) < 100
    root = {r.id: r.root for r in components(near_duplicates.candidate_links(signed, 0.9), "test").collect()}
    assert root == {i: 0 for i in range(1, 400)}


def test_documents_equal_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected = by_all_pairs(rows)
    assert sorted(map(tuple, document_similarity(spark, odd_dir).collect())) == expected
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected if r[0] == r[1]]


def test_documents_that_stay_do_not_move(spark):
    text = "concat_ws(' ', transform(sequence(1, 12), i -> 'w' || (if(id % 100 = 99, 0, id) * 20 + i)))"
    docs = spark.range(0, 800, numPartitions=4).selectExpr("id AS doc_id", f"{text} AS text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if too many were dropped to send them to every task
    try:
        kept = drop_similar(docs).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in kept) == [i for i in range(800) if i % 100 != 99]
    quarters = defaultdict(set)
    for r in kept:
        quarters[r.task].add(r.doc_id // 200)
    assert sorted(map(sorted, quarters.values())) == [[0], [1], [2], [3]]


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {}

    def find(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for a, b in edges:
        high, low = max(find(a), find(b)), min(find(a), find(b))
        root[high] = low
    found = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long"), "test").collect()}
    assert found == {i: find(i) for i in root if find(i) != i}


def test_prefix_reaches_recall():
    for recall in (0.9, 0.999, 0.9999):
        length = prefix_length(0.8, 24, recall)
        assert 1 - (1 - 0.8 ** length) ** 24 >= recall > 1 - (1 - 0.8 ** (length + 1)) ** 24


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c d e f g")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 1, 2, 0), (1, 1, 2, 0), (2, 2, 1, 0)]
    assert similar_documents(docs.limit(0)).collect() == []
