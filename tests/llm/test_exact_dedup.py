"""Groups of equal texts against a plain dictionary, and the shape of the index."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from upkeep.llm.exact_dedup import build_index, directory, drop_copies, find_copies, look_up, with_bucket


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for d in ids)


def test_groups_equal_dictionary(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", " ", "\t\n", "a b", "a  b", "a b", "a b ", "é", f"text {i % 40}"]))
            for i in rng.sample(range(1000), 400)] + [(5000 + i, "hot\ncopy") for i in range(300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    assert sorted(map(tuple, find_copies(docs).collect())) == expected(rows)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected(rows) if r[3]]


def test_repeated_rows_and_shared_ids_keep_every_text_once(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "c", "x"), (3, "a  b", "x"), (3, "d", "x"), (None, "a b", "x"), (None, "e", "x")]
    kept = drop_copies(spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string"))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [rows[0], rows[2], rows[4], rows[6]]


def test_documents_without_copies_do_not_move(spark):
    docs = spark.range(0, 2000, numPartitions=4).selectExpr("id AS doc_id", "'text ' || if(id % 100 = 99, 0, id) AS text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many copies to send to every task
    try:
        kept = drop_copies(docs).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in kept) == [i for i in range(2000) if i % 100 != 99]
    quarters = defaultdict(set)
    for r in kept:
        quarters[r.task].add(r.doc_id // 500)
    assert sorted(map(sorted, quarters.values())) == [[0], [1], [2], [3]]


def test_documents_equal_dictionary(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, find_copies(docs).collect())) == expected([tuple(r) for r in docs.collect()])


def test_overfull_buckets_split(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'text ' || id AS text")
    keys = docs.selectExpr("xxhash64(text) AS key")
    sizes = {(r.depth, r.bucket): r["count"] for r in build_index(docs, directory(keys, 100)).groupBy("depth", "bucket").count().collect()}
    assert sum(sizes.values()) == 3000 and max(sizes.values()) <= 100
    # Buckets cover the key space without overlap.
    assert sum(2.0 ** -depth for depth, _ in sizes) <= 1
    assert len({bucket << (20 - depth) for depth, bucket in sizes}) == len(sizes)


def test_keys_that_cannot_be_split_overflow(spark):
    keys = spark.range(50).selectExpr("7L AS key")
    buckets, bits = directory(keys, 10)
    assert [(r.depth, r.bucket) for r in buckets.collect()] == [(bits, 0)]


def test_texts_are_found_in_their_bucket_only(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'text ' || id % 500 AS text")
    rows = docs.selectExpr("doc_id", "xxhash64(text) AS key", "sha2(text, 256) AS text_sha256")
    found = directory(rows.select("key").distinct(), 20)
    index, placed = build_index(docs, found), with_bucket(rows, found)
    for r in placed.collect():
        assert r.bucket == (r.key % 2 ** 64) >> (64 - r.depth)
    assert {tuple(r) for r in look_up(placed, index).select("doc_id", "keep_id", "group_size").collect()} == {(i, i % 500, 2) for i in range(1000)}
    assert look_up(placed, index.withColumn("bucket", F.expr("bucket ^ 1"))).count() == 0


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
