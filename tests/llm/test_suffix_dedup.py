"""Removed bytes against a plain look at every string of the given length."""

import hashlib
import random

import numpy as np
import pytest

from upkeep.llm.suffix_dedup import Bucket, anchors, document_substrings, remove_repeated_bytes, sliding


def plain(rows, length):
    """(doc_id, n_bytes, removed spans, kept bytes), one string after the other."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                gone[start:start + length] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]]))).reshape(-1, 2)
        result.append((doc_id, len(data), [tuple(e) for e in edges.tolist()], bytes(np.frombuffer(data, np.uint8)[~gone])))
    return result


def rows_of(result):
    return sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in result.collect())


@pytest.mark.parametrize("length,few", [(40, 32), (100, 32), (100, 1)])
def test_equals_plain_search(spark, monkeypatch, length, few):
    monkeypatch.setattr(Bucket, "FEW", few)
    rng = random.Random(length)
    base = ["".join(rng.choices("abcdé ", k=500)) for _ in range(6)]
    rows = []
    for i in range(120):
        text = "".join(b[s:s + rng.randrange(0, 300)] for b in rng.choices(base, k=3) for s in [rng.randrange(400)])
        letters = list(text)
        for _ in range(rng.randrange(3)):
            letters[rng.randrange(len(letters))] = "x"
        rows.append((i * 7 % 1000, "".join(letters)))
    rows += [(2000, None), (2001, ""), (2002, "a" * 1000), (2003, "ab" * 300), (2004, "a" * length), (2005, "a" * (length - 1))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    assert rows_of(remove_repeated_bytes(docs, length)) == plain(rows, length)


def test_documents_equal_plain_search(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(d, n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest()) for d, n, spans, kept in plain(rows, 100)]
    assert sorted(map(tuple, document_substrings(spark, odd_dir).collect())) == expected


def test_every_string_has_an_anchor():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 9, 50).astype(np.uint64)
    for width in range(1, 20):
        assert sliding(np.minimum, values, width).tolist() == [min(values[i:i + width]) for i in range(51 - width)]
    data = rng.integers(0, 3, 2000).astype(np.uint8)
    at, _ = anchors(data, 100)
    assert all(((at >= start) & (at <= start + 68)).any() for start in range(1901))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" * 10), (1, "x" * 10)], "doc_id long, text string")
    assert [r.n_bytes for r in remove_repeated_bytes(docs).collect()] == [10, 10]
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("few", [32, 0])
def test_rows_under_one_id_are_no_copies_of_each_other(spark, monkeypatch, few):
    monkeypatch.setattr(Bucket, "FEW", few)
    rng = random.Random(8)
    text, other = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    rows = [(1, text), (1, text), (2, other), (2, other), (3, other)]
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in
                  remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert kept == sorted([*rows[:4], (3, "")])
