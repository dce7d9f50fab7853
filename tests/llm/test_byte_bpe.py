"""Encoding must equal the tokenizer library on whole texts, whatever the chunk size."""

import base64
import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from upkeep.llm import byte_bpe

TEXTS = [None, "", " ", "a", "don't we'll 'tis  it's", "tab\tand\r\n\n  lines \n x", "naïve Straße 東京 ١٢٣ 🙂🙂",
         "a" * 700, " " * 300 + "x", "x" + "\n" * 250, "word " * 200, "\x1c\x1d x\x85y　z ​", "1,234.50 $$$### <|endoftext|>",
         ("The quick brown fox, it's 12 years old.\n\n  " * 40)]


@pytest.fixture(scope="module")
def ranks_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / byte_bpe.RANKS_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (50, 20), (97, 13)])
def test_ids_equal_library(spark, ranks_file, library, chunk, overlap):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(2, " ")], "doc_id long, text string")
    encoded = byte_bpe.decode(byte_bpe.encode(docs, ranks_file, chunk, overlap), ranks_file).collect()
    assert len(encoded) == len(TEXTS) + 1
    for row in encoded:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_very_long_gap_is_one_match(ranks_file):
    text = "a" + "\n" * 2_000_000 + "b"
    assert byte_bpe.decode_ids(byte_bpe.encoder(ranks_file).encode(text), ranks_file) == text.encode()


def test_digests_and_odd_rows(spark, library):
    docs = spark.createDataFrame([(1, None, "x"), (2, "it's", "y"), (2, "it's", "y")], "doc_id long, text string, ids string")
    rows = sorted(byte_bpe.token_digests(docs).collect())
    empty = hashlib.sha256(b"").hexdigest()
    ids = np.array(library.encode_ordinary("it's"), "<u4")
    assert rows[0] == (1, 0, empty, empty)
    assert rows[1] == rows[2] == (2, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(b"it's").hexdigest())
    assert byte_bpe.token_digests(docs.limit(0)).collect() == []


def test_decoding_sends_ids_once(spark, ranks_file, capsys):
    ids = spark.createDataFrame([(1, b"")], "doc_id long, ids binary")
    byte_bpe.decode(ids, ranks_file).explain()
    sent = re.search(r"MapInArrow \w+\((.*?)\)", capsys.readouterr().out)[1]
    assert re.findall(r"(\w+)#", sent) == ["doc_id", "ids"]
