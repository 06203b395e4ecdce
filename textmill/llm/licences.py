"""Licence statements in texts, found with a generalised suffix automaton.

The automaton holds every run of words of all licence notices. Reading a text
through it gives, at each word, the longest run that ends there and occurs in
some notice. Long runs are chained in the order of a notice, and a chain that
covers most of the notice is a licence span. Notices of related licences share
most of their words, so of chains that overlap only the best one counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from textmill.llm.batches import with_batch_columns
from textmill.llm.licence_notices import NOTICES, PHRASES
from textmill.llm.wordhash import ascii_lowered, word_hashes

# Runs shorter than this say nothing; notices this short must match whole.
MIN_RUN = 4

# Words of a text that may stand between two runs of one notice, and the most
# for short notices as a share of their words.
MAX_GAP = 20
MAX_GAP_SHARE = 0.25

# Share of a notice's words that a chain must cover, and that of short notices,
# in which each word tells more.
MIN_COVERAGE = 0.8
SHORT_NOTICE = 12
MIN_SHORT_COVERAGE = 0.9

LETTERS = ascii_lowered(lambda b: b >= 128 or chr(b).isalnum())


class SuffixAutomaton:
    """All runs of words of several word sequences.

    ``ends[state]`` lists the ``(sequence, end)`` places of the state's runs,
    and ``phrases[state]`` the sequences that end every long enough run of it.
    """

    def __init__(self, sequences: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self._extend(state, word)
                self.ends[state].add((number, at + 1))
        order = sorted(range(1, len(self.step)), key=lambda s: -self.length[s])
        for state in order:
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()
        self.phrases: list[list[int]] = [[] for _ in self.step]
        for number, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self.step[state][word]
            self.phrases[state].append(number)
        for state in reversed(order):
            self.phrases[state] = self.phrases[self.link[state]] + self.phrases[state]

    def _add(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the runs of ``state`` followed by ``word``."""
        after = self.step[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._add(dict(self.step[after]), self.link[after], self.length[state] + 1)
        self.link[after] = copy
        while state >= 0 and self.step[state].get(word) == after:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.step[state]:
            return self._split(state, word)
        new = self._add({}, 0, self.length[state] + 1)
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def read(self, words: Iterable[int]) -> list[tuple[int, int]]:
        """For each word the state and length of the longest run that ends there."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            found.append((state, length))
        return found


class Scanner:
    """Looks for phrases and notices in texts given as word hashes."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.labels = [*phrases, *[label for label, _ in notices]]
        self.phrase_count = len(phrases)
        texts = pa.array([*phrases.values(), *[text for _, text in notices]])
        words, starts = word_hashes(texts, LETTERS)
        self.known, ids = np.unique(words, return_inverse=True)
        self.sizes = np.diff(starts).tolist()
        self.automaton = SuffixAutomaton([ids[a:b].tolist() for a, b in zip(starts, starts[1:])])
        inner = np.setdiff1d(np.arange(len(ids) - 1), starts[1:] - 1)
        self.neighbours = np.unique(ids[inner] * len(self.known) + ids[inner + 1])

    def scan(self, words: np.ndarray, starts: np.ndarray) -> tuple[list[list], list[list]]:
        """The phrases and the spans of each text; ``words`` and ``starts`` as of ``word_hashes``."""
        phrases: list[list] = [[] for _ in starts[1:]]
        spans: list[list] = [[] for _ in starts[1:]]
        if len(words) < 2:
            return phrases, spans
        ids = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        known = self.known[ids] == words
        # Stretches of one text in which each two neighbours stand together in some phrase or notice.
        linked = known[:-1] & known[1:] & np.isin(ids[:-1] * len(self.known) + ids[1:], self.neighbours)
        borders = starts[1:-1]
        linked[borders[(borders > 0) & (borders < len(words))] - 1] = False
        changes = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        begin, end = changes[::2], changes[1::2] + 1
        text_of = np.searchsorted(starts, begin, side="right") - 1
        runs: dict[int, list] = {}
        for text, a, b in zip(text_of.tolist(), begin.tolist(), end.tolist()):
            first = a - int(starts[text])
            found = self.automaton.read(ids[a:b].tolist())
            for at, (state, length) in enumerate(found):
                for number in self.automaton.phrases[state]:
                    if number < self.phrase_count and self.sizes[number] <= length:
                        phrases[text].append({"label": self.labels[number],
                                              "word": first + at + 1 - self.sizes[number]})
                ends_here = at + 1 == len(found) or found[at + 1][1] <= length
                if length >= MIN_RUN and ends_here:
                    runs.setdefault(text, []).append((first + at + 1 - length, length, state))
        for text, own in runs.items():
            spans[text] = self.chain(own)
        return phrases, spans

    def chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Licence spans from the runs ``(first word, length, state)`` of one text, in text order."""
        chains: dict[int, tuple[int, int, int, int]] = {}
        spans = []

        def close(number: int) -> None:
            first, last, _, covered = chains.pop(number)
            size = self.sizes[number]
            if covered >= (MIN_COVERAGE if size > SHORT_NOTICE else MIN_SHORT_COVERAGE) * size:
                spans.append({"label": self.labels[number], "first_word": first, "words": last - first,
                              "covered": covered, "coverage": covered / size})

        for first, length, state in runs:
            for number, end in sorted(self.automaton.ends[state]):
                if number < self.phrase_count:
                    continue
                chain = chains.get(number)
                gap = min(MAX_GAP, MAX_GAP_SHARE * self.sizes[number])
                if chain and first - chain[1] <= gap and first + length > chain[1] and end > chain[2]:
                    new = min(length, first + length - chain[1], end - chain[2])
                    chains[number] = (chain[0], first + length, end, chain[3] + new)
                elif not chain or first >= chain[1]:
                    if chain:
                        close(number)
                    chains[number] = (first, first + length, end, length)
        for number in list(chains):
            close(number)
        return best_spans(spans)


def best_spans(spans: list[dict]) -> list[dict]:
    """Of spans that overlap, the one whose notice has most of its words there, in text order.

    Of notices with equally many words there, the shorter one counts: the other
    says more than the text does.
    """
    kept: list[dict] = []
    starts: list[int] = []
    for span in sorted(spans, key=lambda s: (-s["covered"], -s["coverage"], s["first_word"], s["label"])):
        at = bisect_left(starts, span["first_word"])
        after = at < len(kept) and kept[at]["first_word"] < span["first_word"] + span["words"]
        before = at > 0 and kept[at - 1]["first_word"] + kept[at - 1]["words"] > span["first_word"]
        if not after and not before:
            kept.insert(at, span)
            starts.insert(at, span["first_word"])
    return kept


def find_licences(df: DataFrame, text: str = "text", drop: Iterable[str] = ()) -> DataFrame:
    """``df`` with the licence statements of each whole text.

    Adds ``n_words``; ``phrases``, every place of a phrase that names a
    licence (``label`` and first ``word``, from 0); and ``spans``, the stretches
    that cover most of a licence notice (``label``, ``first_word``, ``words``,
    the notice's words ``covered`` there and their share, ``coverage``); no two
    spans overlap. Words are runs of letters A-Z in any case, digits and
    characters beyond ASCII. Null and empty texts have no words; long texts are
    read whole. Repeated rows give repeated results. Columns of these names are
    replaced.
    """
    def make_worker():
        scanner = Scanner(PHRASES, NOTICES)

        def worker(texts: pa.Array) -> list[pa.Array]:
            words, starts = word_hashes(texts, LETTERS)
            phrases, spans = scanner.scan(words, starts)
            return [pa.array(np.diff(starts)), pa.array(phrases, PHRASE_ROWS), pa.array(spans, SPAN_ROWS)]

        return worker

    place = StructType([StructField("label", StringType()), StructField("word", LongType())])
    span = StructType([StructField("label", StringType()), StructField("first_word", LongType()),
                       StructField("words", LongType()), StructField("covered", LongType()),
                       StructField("coverage", DoubleType())])
    fields = StructType([StructField("n_words", LongType()), StructField("phrases", ArrayType(place)),
                         StructField("spans", ArrayType(span))])
    return with_batch_columns(df, text, fields, make_worker, list(drop))


PHRASE_ROWS = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
SPAN_ROWS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                ("words", pa.int64()), ("covered", pa.int64()), ("coverage", pa.float64())]))
