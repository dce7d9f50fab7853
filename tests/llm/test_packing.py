"""Packed sequences put back together, their sizes, and word-wise encoding against whole texts."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from upkeep.llm.packing import END_OF_DOCUMENT, TIERS, balance, pack, pack_lengths, packed_documents, sequences_of


def whole_text_ids(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [(doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]) for doc_id, text in rows]


def check(packed, rows):
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        assert len(pieces[r.doc_id][-1][1]) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    # Rows under one id are told apart by their tokens, so compare all of an id's tokens together.
    expected = defaultdict(list)
    for doc_id, ids in whole_text_ids(rows):
        expected[doc_id] += ids
    assert {d: sorted(sum((ids for _, ids in p), [])) for d, p in pieces.items()} == {d: sorted(i) for d, i in expected.items()}
    if len(expected) == len(rows):
        assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in pieces.items()} == expected
    for members in sequences.values():
        at = 0
        for offset, length, context in sorted(members):
            assert offset == at
            at += length
        assert at == context <= TIERS[-1] and at & (at - 1) == 0
    return sequences


def test_odd_texts(spark):
    texts = [None, "", " \n ", "Ünïcode ΣΑΣ İstanbul", "a\x1cb", "x<|endoftext|>y don't <|startoftext|>", "é ́a",
             "a b c\u0085d", "漢字かな交じり文", "9" * 5000, "word " * 9000, "1,234.56 -- ... 's"]
    rows = list(enumerate(texts)) + [(None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int")
    check(pack(docs), rows)


def test_repeated_rows_keep_their_tokens(spark):
    rows = [(1, "one two three")] * 3 + [(1, "another text")]
    check(pack(spark.createDataFrame(rows, "doc_id long, text string")), rows)


def test_documents(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        rows = [tuple(r) for r in docs.collect()]
        sequences = check(pack(docs), rows)
        filled = [s[0][2] for s in sequences.values()]
        assert sum(size for size in filled if size >= TIERS[0]) >= 0.99 * sum(filled)


def test_gaps_are_filled_from_shorter_tiers():
    assert pack_lengths([1500, 300, 248]) == [[(0, 0, 1500), (1, 0, 300), (2, 0, 248)]]
    assert pack_lengths([5000]) == [[(0, 0, 2048)], [(0, 2048, 2048)], [(0, 4096, 512)], [(0, 4608, 256)], [(0, 4864, 128)],
                                    [(0, 4992, 8)]]
    rng = random.Random(5)
    lengths = [rng.randint(1, 3000) for _ in range(2000)]
    sequences = pack_lengths(lengths)
    assert sum(n for s in sequences for *_, n in s) == sum(lengths)
    pieces = sum(map(len, sequences))
    assert pieces < 2 * len(lengths) + sum(n // 2048 for n in lengths)


def test_steps_hold_equal_shares():
    sizes = [2048] * 100 + [256] * 500 + [1024] * 57
    held = defaultdict(int)
    for size, step in zip(sizes, balance(sizes), strict=True):
        held[step] += size
    assert max(held.values()) - min(held.values()) <= 256


def test_sequences_hold_their_pieces(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('word ' || id || ' ', 40) AS text")
    packed = pack(docs).cache()
    for row in sequences_of(packed).collect():
        assert len(row.ids) == 4 * row.context
    assert sequences_of(packed).count() == packed.select("sequence_id").distinct().count()


def test_empty_table(spark, tmp_out):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    assert packed_documents(spark, tmp_out).collect() == []
