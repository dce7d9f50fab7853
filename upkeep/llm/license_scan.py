"""Finding licence names and licence wording in whole texts.

Each template becomes a small automaton over words: optional regions can be stepped over and
replaceable regions accept a bounded number of arbitrary words. A text is accepted from a
word on when all mandatory words follow in order.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from upkeep.llm.license_templates import LICENSE_NAMES, LICENSE_WORDING
from upkeep.llm.shared import read_columns, small_batches, words_of

MARKUP = re.compile(r"<<(optional|end|any \d+)>>")
ANY = None
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def compile_template(template: str) -> tuple[list[dict], int]:
    """States of a template's automaton, each mapping a word (or ANY) to the next state.

    The key "skip" lists states that can be entered without reading a word. The last state
    accepts.
    """
    states: list[dict] = [{"skip": []}]
    opened: list[int] = []

    def read(word):
        states[-1][word] = len(states)
        states.append({"skip": []})

    for i, part in enumerate(MARKUP.split(template)):
        if i % 2 == 0:
            for word in words_of(part):
                read(word)
        elif part == "optional":
            opened.append(len(states) - 1)
        elif part == "end":
            states[opened.pop()]["skip"].append(len(states) - 1)
        else:
            first = len(states) - 1
            for _ in range(int(part.split()[1])):
                read(ANY)
            for state in range(first, len(states) - 1):
                states[state]["skip"].append(len(states) - 1)
    return states, len(states) - 1


class LicenseAutomaton:
    """All templates together; sets of states reached are worked out once and kept."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.compiled = [compile_template(template) for _, template in templates]
        self.start = self._closure({(t, 0) for t in range(len(self.compiled))})
        self.steps: dict[tuple[frozenset, bytes], tuple[frozenset, tuple]] = {}
        #: Words that some template can begin with.
        self.openers = {w for t, s in self.start for w in self.compiled[t][0][s] if isinstance(w, bytes)}

    def _closure(self, states: set) -> frozenset:
        todo = list(states)
        while todo:
            t, s = todo.pop()
            for target in self.compiled[t][0][s]["skip"]:
                if (t, target) not in states:
                    states.add((t, target))
                    todo.append((t, target))
        return frozenset(states)

    def step(self, state: frozenset, word: bytes) -> tuple[frozenset, tuple]:
        """States after one more word, and the templates whose mandatory wording is complete."""
        if (state, word) in self.steps:
            return self.steps[state, word]
        after = set()
        for t, s in state:
            moves = self.compiled[t][0][s]
            after |= {(t, moves[key]) for key in (word, ANY) if key in moves}
        reached = self._closure(after)
        result = reached, tuple(sorted(t for t, s in reached if s == self.compiled[t][1]))
        if len(self.steps) < 1 << 16:
            self.steps[state, word] = result
        return result

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, end): the longest match of every template from every word."""
        found = []
        for at in [i for i, word in enumerate(words) if word in self.openers]:
            state, end, longest = self.start, at, {}
            while state and end < len(words):
                state, complete = self.step(state, words[end])
                end += 1
                longest.update(dict.fromkeys(complete, end))
            found += [(t, at, end) for t, end in longest.items()]
        return found


@lru_cache(maxsize=4)
def automaton(templates: tuple[tuple[str, str], ...]) -> LicenseAutomaton:
    return LicenseAutomaton(list(templates))


def covered(spans: list[tuple[int, int]]) -> int:
    """How many words the spans cover together."""
    total, reach = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def scan_text(text: str | None, names, wording) -> tuple:
    """One text's row of ``scan_licenses``, without its doc_id."""
    words = words_of(text)
    matches = automaton((*names, *wording)).matches(words)
    label = [name for name, _ in (*names, *wording)]
    base = [(label[t], at) for t, at, _ in matches if t < len(names)]
    starts = [at for _, at in base]
    return (len(words), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({name for name, _ in base})), ",".join(sorted({label[t] for t, _, _ in matches})),
            covered([(at, end) for _, at, end in matches]) / len(words) if words else 0.0)


def scan_licenses(documents: DataFrame, names=tuple(LICENSE_NAMES), wording=tuple(LICENSE_WORDING)) -> DataFrame:
    """Licence names and wording in every text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the plain names
    stand; ``labels`` adds the recognised wording, and ``score`` is the share of a text's words
    that belong to any match. A null or empty text has no words, no labels and the score 0.
    Repeated rows give repeated results.
    """
    def scan(batches):
        for batch in small_batches(batches):
            rows = [scan_text(text, names, wording) for text in batch.column("text").to_pylist()]
            columns = zip(*rows, strict=True)
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(read_columns(spark, data_dir, "documents", "doc_id", "text"))
