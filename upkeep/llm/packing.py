"""Packing of tokenised documents into training sequences of several context sizes.

Full windows of the longest size are cut off a document first; what is left goes to the smallest
size that holds it. Sizes are packed from the longest to the shortest: each window takes one of the
pieces routed to it, and its gap is filled with the longest shorter pieces that fit, the last one cut
to measure. Sequences are then dealt to steps that hold about as many tokens each.

Every task packs the documents that it reads, some at a time, so that no text moves.
"""

from __future__ import annotations

import heapq
import os
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from upkeep.llm.byte_bpe import SPACES
from upkeep.llm.shared import WordCache, read_columns, small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TIERS = (256, 512, 1024, 2048)
#: Tokens that a task packs together, and tokens of a step.
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
#: How the tokenizer splits lower-case text: some endings, letters, single digits and the rest.
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
#: The same for characters below U+0100, which is quicker.
LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                         r"|[^\t-\r \x85\xa00-9a-z\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xdf-\xf6\xf8-\xff]+")
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context int, step_id long")


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and encodes each part of a text by itself, so what is known of a
    part is kept for reuse. New parts are encoded side by side, as one text, and told apart by the
    tokens that end a part.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_part[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.parts = WordCache(self.encode_parts, 1 << 18)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        ids = self.encode_whole(" ".join(parts))
        ends = (4 * np.flatnonzero(self.ends_part[np.frombuffer(ids, "<u4")]) + 4).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def split(self, text: str) -> list[str]:
        if text.isascii() or max(text) < "\u0100":
            return LATIN_PARTS.findall(text.lower())
        # Lower case is set character by character: without the form that a sigma takes at a word's end.
        return PARTS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        # Special tokens are found before anything else, so texts that may hold one are encoded whole.
        parts = [self.split(text) if text and "<|" not in text else [] for text in texts]
        known = self.parts.look_up(parts)
        return [self.encode_whole(text) if text and "<|" in text else b"".join(map(known.__getitem__, split))
                for text, split in zip(texts, parts, strict=True)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


class Shelf:
    """Pieces (document, start, length) by length."""

    def __init__(self):
        self.pieces = defaultdict(list)
        self.lengths = 0  # bit n is set while a piece of length n is here

    def put(self, document: int, start: int, length: int) -> None:
        if length:
            self.pieces[length].append((document, start, length))
            self.lengths |= 1 << length

    def take(self, room: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``room`` tokens."""
        length = (self.lengths & ((2 << room) - 1)).bit_length() - 1
        if length <= 0:
            return None
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        return piece


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that together hold every token once.

    All are filled to one of the tiers' sizes but for the last ones, which get shorter by halves, so
    that none needs padding.
    """
    longest = tiers[-1]
    sequences, shelf = [], Shelf()
    for document, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[(document, start, longest)] for start in range(0, whole, longest)]
        shelf.put(document, whole, length - whole)
    while first := shelf.take(longest):
        room = next(tier for tier in tiers if tier >= first[2]) - first[2]
        window = [first]
        while room:
            piece = shelf.take(room)
            if not piece:
                piece = shelf.take(longest)
                if not piece:
                    break
                document, start, length = piece
                shelf.put(document, start + room, length - room)
                piece = document, start, room
            window.append(piece)
            room -= piece[2]
        sequences += halved(window) if room else [window]
    return sequences


def halved(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """An unfilled window as sequences whose sizes are powers of two, largest first."""
    left, parts = window[::-1], []
    total = sum(length for _, _, length in window)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        parts.append([])
        while room:
            document, start, length = left.pop()
            taken = min(room, length)
            parts[-1].append((document, start, taken))
            if taken < length:
                left.append((document, start + taken, length - taken))
            room -= taken
    return parts


def balance(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for every sequence, so that steps hold about ``step_tokens`` tokens each.

    Longer sequences go first, each to the step that has the fewest tokens so far.
    """
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for sequence in sorted(range(len(sizes)), key=lambda s: -sizes[s]):
        held, step = steps[0]
        chosen[sequence] = step
        heapq.heapreplace(steps, (held + sizes[sequence], step))
    return chosen


def packed_rows(documents: list[tuple[int | None, bytes]], tiers: tuple[int, ...], first_sequence: int, first_step: int):
    """Rows of SCHEMA for (doc_id, ids) packed together, and how many sequences and steps they take."""
    sequences = pack_lengths([len(ids) // 4 for _, ids in documents], tiers)
    sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
    steps = balance(sizes)
    rows = []
    for number, (pieces, size, step) in enumerate(zip(sequences, sizes, steps, strict=True)):
        offset = 0
        for document, start, length in pieces:
            doc_id, ids = documents[document]
            rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                         first_sequence + number, offset, size, first_step + step))
            offset += length
    return rows, len(sequences), max(steps, default=-1) + 1


def pack(documents: DataFrame, tokenizer_path: str | None = None, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Every document's tokens, cut into pieces that fill sequences of the sizes in ``tiers``.

    Returns one row per piece: doc_id, start (its document's tokens before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset in the sequence,
    context (the sequence's tokens) and step_id. A document ends with END_OF_DOCUMENT, so a null or
    empty text is that token alone. Rows are packed one by one, so repeated rows and ids are kept;
    columns other than doc_id and text are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = pa.schema([(n, pa.binary() if n == "ids" else pa.int32() if n == "context" else pa.int64()) for n in names])

    def run(batches):
        encoder = text_encoder(tokenizer_json)
        sequence = step = TaskContext.get().partitionId() << 33
        pool, held = [], 0

        def flush():
            nonlocal sequence, step
            rows, sequences, steps = packed_rows(pool, tiers, sequence, step)
            sequence, step = sequence + sequences, step + steps
            for start in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows[start:start + 4096], strict=True), types.types, strict=True)],
                    schema=types)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                pool.append((doc_id, ids + end))
                held += len(pool[-1][1]) // 4
                if held >= POOL_TOKENS:
                    yield from flush()
                    pool, held = [], 0
        yield from flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def sequences_of(packed: DataFrame) -> DataFrame:
    """(sequence_id, step_id, context, ids): each sequence's tokens in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return (packed.groupBy("sequence_id", "step_id", "context").agg(pieces.alias("pieces"))
            .select("sequence_id", "step_id", "context", F.unhex(F.array_join("pieces.ids", "")).alias("ids")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    return pack(read_columns(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_id")
