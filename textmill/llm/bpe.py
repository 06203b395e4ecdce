"""Byte-level BPE encoding by speculation and verification, and its decoding.

A text is cut into words by the tokenizer's split pattern. For each distinct
word, greedy longest match proposes tokens. Byte-pair merging yields exactly
these tokens if and only if it yields them for every adjacent pair alone, so
all pairs of a batch are tested together with array operations; only words
with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from textmill.llm.batches import with_batch_columns

# The split pattern of byte-level BPE vocabularies of this family.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Distinct pieces of text whose encoding a Python worker remembers; then it starts afresh.
REMEMBERED_PIECES = 150_000

# Text that is encoded at once, which bounds the memory that its pieces take meanwhile.
ENCODED_BYTES = 256 << 10

# Token ids that are decoded at once.
DECODED_IDS = 128 << 10

# Longer words, in bytes, are merged at once, one by one, in time that stays near their length.
LONG_WORD = 64

# Later than any merge.
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def spellings(source: str) -> list[bytes]:
    """What each token id spells, from the JSON text of a vocabulary file."""
    spec, letters = json.loads(source), byte_letters()
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    plain = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
    found = plain | special
    return [found.get(i, b"") for i in range(1 + max(found))]


class Vocabulary:
    """Tokens and merges of one byte-level BPE vocabulary file (its JSON text)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        spelled = {t: bytes(letters[c] for c in t) for t in ids}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.byte_ids = [0] * 256
        for token, number in ids.items():
            if len(spelled[token]) == 1:
                self.byte_ids[spelled[token][0]] = number
        # For each token made by a merge: when it is made, and of what.
        self.made_at = np.full(self.size, -1, np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[a], ids[b]), ids[a + b]
            self.merges.setdefault(pair, (rank, whole))
            if self.made_at[whole] < 0:
                self.made_at[whole], self.left[whole], self.right[whole] = rank, *pair
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NEVER)
        self.pair_ranks = np.append(
            np.array([rank for rank, _ in self.merges.values()], np.int64)[order], NEVER)
        self.whole_of = np.array([ids["".join(m.split(" ") if isinstance(m, str) else m)]
                                  for m in spec["model"]["merges"]])
        # Longest match may propose only tokens that merging itself can reach.
        tokens = [t for t in ids if spelled[t]]
        reached = self.merge_together([spelled[t] for t in tokens])
        by_spelling = {spelled[t]: ids[t] for t, r in zip(tokens, reached) if r == [ids[t]]}
        # The tree of token spellings: branch i leads from a node by a byte to node i + 1.
        spellings = sorted(by_spelling)
        heads = sorted({t[:n] for t in spellings for n in range(1, len(t) + 1)},
                       key=lambda head: (len(head), head))
        nodes = {b"": 0} | {head: i for i, head in enumerate(heads, 1)}
        self.branch_keys = np.array([nodes[h[:-1]] * 256 + h[-1] for h in heads] + [NEVER])
        self.branch_tokens = np.array([by_spelling.get(h, -1) for h in heads] + [-1])

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the earliest merge first, the leftmost of equals."""
        tokens: list[int] = [self.byte_ids[b] for b in word]
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        merges = self.merges
        heap = [(*m, i, tokens[i], tokens[i + 1]) for i in range(len(tokens) - 1)
                if (m := merges.get((tokens[i], tokens[i + 1])))]
        heap = [(rank, i, whole, a, b) for rank, whole, i, a, b in heap]
        heapq.heapify(heap)
        end = len(tokens)
        while heap:
            _, i, whole, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= end or tokens[j] != b:
                continue
            tokens[i], tokens[j] = whole, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and (y := after[x]) < end and (m := merges.get((tokens[x], tokens[y]))):
                    heapq.heappush(heap, (m[0], x, m[1], tokens[x], tokens[y]))
        return [t for t in tokens if t >= 0]

    def merge_together(self, words: Sequence[bytes]) -> list[list[int]]:
        """``merge`` for many words at once: each pass does the next merge of every word."""
        lengths = np.array([len(w) for w in words], np.int64)
        tokens = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[list[int]] = [[]] * len(words)
        same = np.append(owner[1:] == owner[:-1], False)
        following = np.append(tokens[1:], 0)
        ranks = np.where(same, self.rank_of(tokens, following), NEVER)
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(tokens)))
            if (first == NEVER).any():
                over = first == NEVER
                whole = tokens.tolist()
                for w, at, size in zip(owner[starts[over]].tolist(), starts[over].tolist(),
                                       sizes[over].tolist()):
                    done[w] = whole[at:at + size]
                on = np.repeat(~over, sizes)
                tokens, owner, ranks = tokens[on], owner[on], ranks[on]
                continue
            hits = np.flatnonzero(ranks == np.repeat(first, sizes))
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            tokens[hits] = self.whole_of[ranks[hits]]
            keep = np.ones(len(tokens), bool)
            keep[hits + 1] = False
            hits -= np.arange(len(hits))
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            for at in (hits, hits[hits > 0] - 1):
                after = np.minimum(at + 1, len(tokens) - 1)
                same = (after > at) & (owner[at] == owner[after])
                ranks[at] = np.where(same, self.rank_of(tokens[at], tokens[after]), NEVER)
        return done

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each pair merges; ``NEVER`` if it does not."""
        key = a * self.size + b
        place = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place], NEVER)

    def propose(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match for many words at once: the tokens, and the word of each.

        Each pass moves every word one byte on in the tree of token spellings,
        or back to the end of its last match when the tree has no such branch.
        """
        text = np.append(np.frombuffer(b"".join(words), np.uint8), 0).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        word, end = np.arange(len(words)), ends
        start = ends - [len(w) for w in words]
        at, node = start.copy(), np.zeros(len(words), np.int64)
        match, stop = node - 1, start.copy()
        found: list[tuple[np.ndarray, ...]] = []
        while len(word):
            key = node * 256 + text[at]
            place = np.searchsorted(self.branch_keys, key)
            on = (self.branch_keys[place] == key) & (at < end)
            node = np.where(on, place + 1, 0)
            at = at + 1
            token = self.branch_tokens[place]
            hit = on & (token >= 0)
            match = np.where(hit, token, match)
            stop = np.where(hit, at, stop)
            off = ~on
            found.append((start[off], match[off], word[off]))
            at = np.where(off, stop, at)
            start = np.where(off, stop, start)
            left = start < end
            if not left.all():
                word, end, start, at, node, match, stop = (
                    x[left] for x in (word, end, start, at, node, match, stop))
        starts, tokens, owners = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(starts)
        return tokens[order], owners[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of tokens ``a[i]``, ``b[i]`` apart.

        While ``a`` and ``b`` grow from their bytes, the parts that touch at
        the border change with each merge. The pairs of parts that stand there
        at the same time are walked from the last to the first; one of them
        merges across the border if its merge comes before those that end it.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        a_ends = np.full(len(a), NEVER)
        b_ends = np.full(len(a), NEVER)
        while len(at):
            rank = self.rank_of(a, b)
            # Of equal merges the leftmost goes first: that inside a, then the border's.
            crosses = (rank < a_ends) & (rank <= b_ends) & (rank < NEVER)
            good[at[crosses]] = False
            a_made, b_made = self.made_at[a], self.made_at[b]
            on = ~crosses & ((a_made >= 0) | (b_made >= 0))
            at, a, b, a_made, b_made, a_ends, b_ends = (
                x[on] for x in (at, a, b, a_made, b_made, a_ends, b_ends))
            undo_a = a_made > b_made
            a_ends = np.where(undo_a, a_made, a_ends)
            b_ends = np.where(undo_a, b_ends, b_made)
            a = np.where(undo_a, self.right[a], a)
            b = np.where(undo_a, b, self.left[b])
        return good

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """The token ids of each word as 32-bit integers."""
        spelled = [w.encode() for w in words]
        short = [i for i, w in enumerate(spelled) if 0 < len(w) <= LONG_WORD]
        out = [b""] * len(words)
        if short:
            tokens, owners = self.propose([spelled[i] for i in short])
            border = np.flatnonzero(owners[1:] == owners[:-1])
            keys, which = np.unique(tokens[border] * self.size + tokens[border + 1],
                                    return_inverse=True)
            good = self.compatible(keys // self.size, keys % self.size)[which]
            failing = np.unique(owners[border[~good]])
            ids = tokens.astype(np.int32).tobytes()
            ends = (4 * np.searchsorted(owners, np.arange(len(short) + 1))).tolist()
            for i, a, b in zip(short, ends, ends[1:]):
                out[i] = ids[a:b]
            failing = [short[i] for i in failing.tolist()]
            for i, merged in zip(failing, self.merge_together([spelled[i] for i in failing])):
                out[i] = np.array(merged, np.int32).tobytes()
        for i, w in enumerate(spelled):
            if len(w) > LONG_WORD:
                out[i] = np.array(self.merge(w), np.int32).tobytes()
        return out


class Encoder:
    """Encodes texts, remembering the pieces between single spaces that it has met.

    The split pattern always cuts before a single space between two other
    characters, so a text's encoding is that of its pieces, each with its
    space. A piece at the edge of a longer run of white space depends on its
    neighbours; a text that has one is split as a whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        special = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({special})") if special else None
        self.pieces: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text; names of special tokens are words of their own."""
        if text.removeprefix(" ").isalpha():
            return [text]
        if self.special is None or not self.special.search(text):
            return self.words.findall(text)
        out: list[str] = []
        for i, part in enumerate(self.special.split(text)):
            out.extend([part] if i % 2 else self.words.findall(part))
        return out

    def encode_apart(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers, without the memory."""
        split = [self.split(t) for t in texts]
        words = list(set(chain.from_iterable(split)).difference(self.vocabulary.special))
        known = {t: np.int32(i).tobytes() for t, i in self.vocabulary.special.items()}
        known.update(zip(words, self.vocabulary.encode_words(words)))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def learn(self, new: Sequence[str]) -> None:
        """Remember pieces; those at the edge of longer white space get no encoding."""
        edge = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        inner = [p for p in new if p not in edge]
        self.pieces.update(dict.fromkeys(edge, b""))
        self.pieces.update(zip(inner, self.encode_apart([" " + p for p in inner])))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = {}
        rows = [t.split(" ") for t in texts]
        firsts = self.encode_apart([row[0] for row in rows])
        found = [list(map(self.pieces.get, row)) for row in rows]
        gaps: list[tuple[int, int]] = []
        for r, ids in enumerate(found):
            ids[0], at = firsts[r], 0
            for _ in range(ids.count(None)):
                at = ids.index(None, at)
                gaps.append((r, at))
                ids[at] = b""
        self.learn(list({rows[r][at] for r, at in gaps}))
        for r, at in gaps:
            found[r][at] = self.pieces[rows[r][at]]
        out = [b"".join(ids) for ids in found]
        whole = [r for r, row in enumerate(rows) if len(row) > 1 and (
            row[0][-1:].isspace() or not row[0] or b"" in found[r][1:])]
        for r, ids in zip(whole, self.encode_apart([" ".join(rows[r]) for r in whole])):
            out[r] = ids
        return out


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file; the driver reads it and sends what it holds to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[int, Encoder] = {}


def _loaded(source) -> Encoder:
    """The encoder of the broadcast vocabulary, made once in each Python worker."""
    number, vocabulary = source.value
    if number not in _LOADED:
        _LOADED.clear()
        _LOADED[number] = Encoder(vocabulary)
    return _LOADED[number]


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids",
           drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the token ids of ``text`` as an array column ``ids``.

    A null or empty text gets an empty array. Names of special tokens inside a
    text become these tokens. A column already called ``ids`` is replaced;
    columns in ``drop`` are left out. Rows are independent: repeated rows get
    equal ids, an empty table stays empty.
    """
    source_text = read_vocabulary(vocabulary_path)
    source = df.sparkSession.sparkContext.broadcast((hash(source_text), Vocabulary(source_text)))

    def make_worker():
        encoder = _loaded(source)

        def worker(texts: pa.Array) -> list[pa.Array]:
            found = encoder.encode(t or "" for t in texts.to_pylist())
            offsets = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(f) // 4 for f in found], out=offsets[1:])
            flat = np.frombuffer(b"".join(found), np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]

        return worker

    fields = StructType([StructField(ids, ArrayType(IntegerType()))])
    return with_batch_columns(df, text, fields, make_worker, drop, ENCODED_BYTES)


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "decoded",
           drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the text that the array column ``ids`` spells, special tokens included.

    Bytes that are not UTF-8 become U+FFFD. Null ids, null arrays and ids
    outside the vocabulary spell nothing.
    """
    source = df.sparkSession.sparkContext.broadcast([*spellings(read_vocabulary(vocabulary_path)), b""])

    def make_worker():
        # An encoder that an earlier task left in this process would only take memory.
        _LOADED.clear()
        spelling = pa.array(source.value, pa.large_binary())
        unknown = len(spelling) - 1

        def worker(arrays: pa.Array) -> list[pa.Array]:
            lengths = np.array(arrays.value_lengths().fill_null(0), np.int64)
            flat = np.asarray(arrays.flatten().fill_null(-1), np.int64)
            flat = np.where((flat < 0) | (flat > unknown), unknown, flat)
            spelled = spelling.take(pa.array(flat))
            starts = np.frombuffer(spelled.buffers()[1], np.int64, len(flat) + 1)
            cuts = starts[np.concatenate([[0], np.cumsum(lengths)])]
            data = spelled.buffers()[2] or b""
            joined = memoryview(data)
            return [pa.array([str(joined[a:b], "utf-8", "replace")
                              for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.string())]

        return worker

    fields = StructType([StructField(text, StringType())])
    return with_batch_columns(df, ids, fields, make_worker, drop, DECODED_IDS)
