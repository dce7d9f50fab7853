"""Alignment against whole-text encoding and plain dictionaries."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer, decoders

from upkeep.llm import token_alignment
from upkeep.llm.shared import stored
from upkeep.llm.token_alignment import align_and_count, align_documents, document_alignment


def spans(parts):
    at = 0
    for part in parts:
        yield at, at + len(part)
        at += len(part)


def expected(rows):
    """Every text encoded whole; tokens are linked where they own the same byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    assert decoders.ByteLevel().decode(["Ġa"]) == " a" and sorted(alphabet.values()) == list(range(256))
    found, holders = [], defaultdict(set)
    for number, (doc_id, text) in enumerate(rows):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, [], [], "", Counter()))
            continue
        ends = sorted({e for _, e in spans(bytes_a)} & {e for _, e in spans(bytes_b)})
        sides = []
        for ids, parts in ((a, bytes_a), (b, bytes_b)):
            members = defaultdict(list)
            for i, (_, end) in zip(ids, spans(parts), strict=True):
                members[bisect_left(ends, end)].append(str(i))
            sides.append([",".join(members[g]) for g in range(len(ends))])
        groups = ";".join(map("|".join, zip(*sides, strict=True)))
        owners = [[i for i, part in enumerate(parts) for _ in part] for parts in (bytes_a, bytes_b)]
        links = Counter((a[i], b[j]) for i, j in set(zip(*owners, strict=True)))
        for pair in links:
            holders[pair].add(number)
        found.append((doc_id, a, b, groups, links))
    most = Counter()
    for (x, _), held in holders.items():
        most[x] = max(most[x], len(held))
    return [(doc_id, len(a), len(b), groups.count("|") if groups else 0, sum(links.values()),
             sum(n for p, n in links.items() if len(holders[p]) == most[p[0]]), sum(n * len(holders[p]) for p, n in links.items()),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for doc_id, a, b, groups, links in found], {p: (len(h), len(h) == most[p[0]]) for p, h in holders.items()}


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x) for x in r))


# Made up to hold everything that could be cut wrongly.
ODD_TEXTS = [None, "", " ", "  ", "a  b ", "end  ", "\n a\tb", "tab \t x", "tokens<|endoftext|> as text </s> <0x41>", "▁ lower block",
             "don't 12345 it's", "漢字かな 交じり文 🎉🎉", "é ́a", "a b 　c", "x" * 300, "zero\x00byte \x1c sep", "no-split/at.all",
             "the the the", "  line", "…", "\r\n\r\n x"]


def check(spark, rows, folder):
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int").write.parquet(f"{folder}/documents.parquet")
    result = document_alignment(spark, folder)
    assert order(result.collect()) == order(expected(rows)[0])


def test_odd_texts(spark, tmp_out):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, "twice"), (3, "twice")]
    check(spark, rows, tmp_out)


def test_documents(spark, odd_dir, tmp_out):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    check(spark, [tuple(r) for r in docs.select("doc_id", "text").collect()], tmp_out)


def test_many_small_runs_merge_in_passes(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rows = [(i, f"shared words {i % 5} and {ODD_TEXTS[i % 10]}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9)
    documents, pairs = align_and_count(stored(align_documents(docs), "alignment"))
    by_document, by_pair = expected(rows)
    assert {r.doc_id: (r.n_best, r.count_sum) for r in documents.collect()} == {r[0]: r[5:7] for r in by_document}
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == by_pair


def test_empty_table(spark, tmp_out):
    check(spark, [], tmp_out)
