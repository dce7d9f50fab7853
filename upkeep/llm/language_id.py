"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled words tells the longest match from any letter
on. A text is cut greedily into such matches, word by word; the more alike text and language,
the fewer phrases it takes. Phrases count as many bits as it takes to point into the language's
own text, so that languages with more labelled words have no advantage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.shared import give_back_memory, read_columns, small_batches, stored

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 1 << 17
LONGEST_KEPT = 40
MOST_LETTERS = 256
#: Bits for one language's phrases of a text, so that all languages are summed in one number.
LANE = 48
SCHEMA = "doc_id long, lang_pred string, score double, match_length double"


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; empty if there is no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions by state; the words spelled from state 0 are the substrings of ``text``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for char in text:
        new, state = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state >= 0:
            target = moves[state][char]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


def count_phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Longest matches it takes to spell ``word``; an unknown letter is a phrase of its own."""
    at, phrases = 0, 0
    while at < len(word):
        state, end = 0, at
        while end < len(word) and word[end] in moves[state]:
            state = moves[state][word[end]]
            end += 1
        at = max(end, at + 1)
        phrases += 1
    return phrases


def phrase_tables(vocabularies: list[str], letters: np.ndarray) -> list[np.ndarray]:
    """Each language's suffix automaton as the next state by state and number of the letter.

    Letters are numbered from 1 by their place in ``letters``; 0 stands for all others. No
    transition leads back to state 0, so 0 means that there is none.
    """
    number = {chr(letter): i for i, letter in enumerate(letters.tolist(), 1)}
    tables = []
    for text in vocabularies:
        moves = suffix_automaton(text)
        table = np.zeros((len(moves), len(letters) + 1), np.int32)
        table[np.repeat(np.arange(len(moves)), [len(m) for m in moves]),
              [number[char] for m in moves for char in m]] = [target for m in moves for target in m.values()]
        tables.append(table)
    return tables


def count_all_phrases(words: list[str], tables: list[np.ndarray], letters: np.ndarray) -> list[np.ndarray]:
    """``count_phrases`` of many words at once, in each language; the longest word must come first."""
    lengths = np.array([len(word) for word in words])
    chars = np.array(words).view(np.uint32).reshape(len(words), -1).T
    place = np.minimum(np.searchsorted(letters, chars), len(letters) - 1)
    numbers = np.where(letters[place] == chars, place + 1, 0)
    counts = []
    for table in tables:
        state, phrases = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        for i, letter in enumerate(numbers):
            letter = letter[:np.searchsorted(-lengths, -i)]  # of the words that are long enough
            following = table[state[:len(letter)], letter]
            ended = np.flatnonzero(following == 0)
            again = table[0, letter[ended]]
            phrases[ended] += (state[ended] != 0).astype(np.int64) + (again == 0)
            following[ended] = again
            state[:len(letter)] = following
        counts.append(phrases + (state != 0))
    return counts


class LanguageModel(dict):
    """Phrases of a word in every language, packed into one number and kept for reuse."""

    def __init__(self, vocabularies: dict[str, str]):
        super().__init__()
        self.languages = sorted(vocabularies)
        self.texts = [vocabularies[name] for name in self.languages]
        self.bits = [math.log2(len(text) + 1) for text in self.texts]
        self.letters = np.array(sorted(map(ord, set().union(*self.texts))), np.uint32)
        # Tables grow with the alphabet; with large ones, words are parsed one by one.
        self.tables = phrase_tables(self.texts, self.letters) if 0 < len(self.letters) <= MOST_LETTERS else []

    @cached_property
    def automata(self) -> list[list[dict[str, int]]]:
        return [suffix_automaton(text) for text in self.texts]

    def __missing__(self, word: str) -> int:
        marked = f" {word} "
        packed = sum(count_phrases(marked, moves) << (LANE * i) for i, moves in enumerate(self.automata))
        if len(word) <= LONGEST_KEPT:
            self[word] = packed
        return packed

    def parse_new(self, texts: list[list[str]]) -> None:
        """Parse the words of several texts that are not known yet together."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        new = sorted((word for word in set().union(*texts).difference(self) if len(word) <= LONGEST_KEPT), key=len, reverse=True)
        if new and self.tables:
            counts = count_all_phrases([f" {word} " for word in new], self.tables, self.letters)
            packed = [0] * len(new)
            for i, count in enumerate(counts):
                packed = [others | n << (LANE * i) for others, n in zip(packed, count.tolist(), strict=True)]
            self.update(zip(new, packed, strict=True))

    def predict_all(self, texts: Iterable[str | None]) -> list[tuple[str, float, float]]:
        """``predict`` for several texts."""
        found = [words_of(text) for text in texts]
        self.parse_new(found)
        return [self.closest(words) for words in found]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, how far it is ahead of the next one (0 to 1), and mean length of its matches."""
        return self.predict_all([text])[0]

    def closest(self, words: list[str]) -> tuple[str, float, float]:
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        packed = sum(map(self.__getitem__, words))
        phrases = [packed >> (LANE * i) & ((1 << LANE) - 1) for i in range(len(self.languages))]
        costs = sorted((n * bits, name, n) for n, bits, name in zip(phrases, self.bits, self.languages, strict=True))
        ahead = 1 - costs[0][0] / costs[1][0] if len(costs) > 1 else 1.0
        return costs[0][1], ahead, (sum(map(len, words)) + 2 * len(words)) / costs[0][2]


def learn_vocabularies(labelled: DataFrame, texts: int = 400, text_chars: int = 5000,
                       vocabulary_chars: int = 60_000) -> tuple[tuple[str, str], ...]:
    """(language, its most frequent words) from labelled rows (doc_id, text, lang).

    About ``texts`` rows of each language are drawn by a hash of their doc_id, and the first
    ``text_chars`` characters of each are learned from, which bounds what reaches the driver.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Stored, so that its size is known and the texts need not move to meet a few languages.
    share = stored(labelled.groupBy("lang").agg((texts / F.count(F.lit(1))).alias("share")), "languages")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(share, "lang").where(draw < F.col("share")).select("lang", F.substring("text", 1, text_chars))
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in sample.toLocalIterator():
        counts[lang].update(words_of(text))
    vocabularies = []
    for lang, words in sorted(counts.items()):
        common = " ".join(word for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])) if len(word) <= 40)
        if common:
            vocabularies.append((lang, f" {common[:vocabulary_chars]} "))
    return tuple(vocabularies)


def identify(documents: DataFrame, vocabularies: tuple[tuple[str, str], ...]) -> DataFrame:
    """(doc_id, lang_pred, score, match_length) of every text, from its letters alone.

    A text that is null or has no letter is ``und`` with score 0. Equal costs go to the language
    whose name sorts first. Repeated rows give repeated results.
    """
    def run(batches):
        model = LanguageModel(dict(vocabularies))  # anew in each task: a worker that lives on would keep it
        for batch in small_batches(batches):
            found = model.predict_all(text.as_py() for text in batch.column("text"))
            columns = zip(*found, strict=True)
            types = [pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "lang_pred", "score", "match_length"])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def held_out() -> Column:
    """Whether a document is kept from learning, for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def keep_identified(documents: DataFrame, least_match_length: float = 1.5) -> DataFrame:
    """``documents`` whose language can be told, with ``lang`` set to it.

    Texts without letters go, and so do texts in which no learned language has matches longer
    than ``least_match_length`` letters, such as those in an unknown script. Where no document
    has a label to learn from, all with letters stay as they are.
    """
    vocabularies = learn_vocabularies(documents.where(~held_out()))

    # Only the texts go to Python, where one after the other is unpacked; the other columns stay where they are.
    @F.arrow_udf("lang string, keep boolean")
    def decide(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(dict(vocabularies))
        for part in texts:
            if vocabularies:
                found = [result for start in range(0, len(part), 512)
                         for result in model.predict_all(text.as_py() for text in part[start:start + 512])]
                lang = [name for name, _, _ in found]
                keep = [name != UNDETERMINED and length >= least_match_length for name, _, length in found]
            else:
                lang, keep = [None] * len(part), [bool(words_of(text.as_py())) for text in part]
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(keep, pa.bool_())], ["lang", "keep"])
        del model
        give_back_memory()

    # Declared as not deterministic so that the filter does not decide a second time.
    decided = documents.select(F.struct("*").alias("document"), decide.asNondeterministic()("text").alias("decided"))
    lang = F.coalesce("decided.lang", "document.lang").alias("lang")
    return decided.where("decided.keep").select(*[lang if c == "lang" else F.col("document")[c].alias(c) for c in documents.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    vocabularies = learn_vocabularies(documents.where(~held_out()))
    return identify(documents, vocabularies).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "match_length")
