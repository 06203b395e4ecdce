"""Byte-level BPE by ranks, merged for all words of a batch at once, and its decoding.

A rank file lists byte strings in the order in which they were learnt; a
string's rank is also its token id. A text is cut by the split pattern
``SPLIT``. Each distinct piece is then either a token as a whole, or it starts
as single bytes and merges, again and again, the leftmost of its neighbouring
pairs whose joined bytes have the lowest rank. Pieces of similar length are the
rows of one padded matrix, in which every row merges one pair a round.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from textmill.llm.batches import with_batch_columns
from textmill.llm.wordhash import BASE, INVERSE, mix

# How rank vocabularies of this family cut a text; ``\s`` is Unicode white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Kinds of characters that the pattern tells apart. A text's ends have kind END.
END, LETTER, NUMBER, OTHER, WHITE, SPACE = range(6)

# What an apostrophe is cut off together with.
SUFFIXES = ["s", "t", "m", "d", "re", "ve", "ll"]

# No token and no rank: later than any merge.
NONE = np.int64(1 << 31)

# Longer pieces, in bytes, are merged one by one instead of as matrix rows.
LONGEST_ROW = 128

# A text is encoded in stretches of about this many bytes.
STRETCH_BYTES = 4 << 20

# White space after an ASCII character: a piece always begins there.
SAFE_CUT = re.compile(rb"(?<=[!-~])[ \n\r\t]")


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        points = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, points):
                kinds[first + run.start():first + run.end()] = kind
    kinds[ord(" ")] = SPACE
    return kinds


def piece_starts(points: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT`` begin in the code points of several texts.

    ``texts`` holds the places at which non-empty texts begin. A run of one
    kind is a piece and takes a single space before it; the last character of
    white space before other text stands apart; an apostrophe that no such run
    takes is a piece with the suffix after it.
    """
    kind = kinds[points]
    before = np.concatenate([[END], kind[:-1]]).astype(np.uint8)
    before[texts] = END
    after = np.concatenate([kind[1:], [END]]).astype(np.uint8)
    after[texts[1:] - 1] = END
    white = kind >= WHITE
    starts = np.where(white, (before < WHITE) | ((after > END) & (after < WHITE)),
                      (before != kind) & (before != SPACE))
    quotes = np.flatnonzero(starts & (points == ord("'")))
    ends = np.append(texts, len(points))
    room = ends[np.searchsorted(ends, quotes, side="right")] - quotes
    for suffix in SUFFIXES:
        size = len(suffix)
        found = quotes[room > size]
        for i, letter in enumerate(suffix, 1):
            found = found[points[found + i] == ord(letter)]
        starts[found + 1] = False
        following = found + size + 1
        starts[following[following < len(points)]] = True
    return np.flatnonzero(starts)


def piece_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces ``data[begins:ends]``, which hold at least one byte."""
    powers, inverses = np.full((2, len(data)), [[BASE], [INVERSE]], np.uint64)
    powers[:1] = inverses[:1] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * np.multiply.accumulate(powers), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * np.multiply.accumulate(inverses)[begins])


class HashTable:
    """Distinct 64-bit keys with a number for each, looked up many at a time."""

    FREE = np.uint64(2 ** 64 - 1)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, self.FREE, np.uint64)
        self.values = np.full(1 << bits, NONE, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == self.FREE
            self.keys[slots[free]] = keys[free]
            # Of several keys for one slot the last was written; the others move on.
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(BASE)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or ``NONE``."""
        slots = self._slots(keys)
        met = self.keys[slots]
        found = self.values[slots]
        open_ = np.flatnonzero((met != keys) & (met != self.FREE))
        found[met != keys] = NONE
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.last
            met = self.keys[slots[open_]]
            hit = met == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (met != self.FREE)]
        return found


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)


class Ranks:
    """The tokens of one rank file and every pair of tokens that joins to a token."""

    def __init__(self, source: bytes):
        self.tokens = read_ranks(source)
        known = {token: rank for rank, token in self.tokens.items()}
        pairs = [(known[t[:i]], known[t[i:]], rank) for t, rank in known.items()
                 for i in range(1, len(t)) if t[:i] in known and t[i:] in known]
        left, right, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pairs = HashTable(_pair_keys(left, right), joined)
        ends = np.cumsum([len(t) for t in known])
        begins = np.concatenate([[0], ends[:-1]])
        data = np.frombuffer(b"".join(known), np.uint8)
        self.wholes = HashTable(piece_hashes(data, begins, ends), np.array([*known.values()], np.int64))
        self.bytes = np.array([known[bytes([b])] for b in range(256)], np.int64)
        self.kinds = character_kinds()

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of ``ids``, padded with ``NONE``, until no pair has a rank."""
        merged = np.full(ids.shape, NONE, np.int64)
        rows = np.arange(len(ids))
        ranks = self.pairs.find(_pair_keys(ids[:, :-1], ids[:, 1:]).ravel()).reshape(len(ids), -1)
        while len(rows):
            every = np.arange(len(rows))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NONE)
            going = best != NONE
            merged[rows[~going], :ids.shape[1]] = ids[~going]
            rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
            if not len(rows):
                break
            every = every[:len(rows)]
            ids[every, at] = best
            kept = np.ones(ids.shape, bool)
            kept[every, at + 1] = False
            ids = ids[kept].reshape(len(rows), -1)
            kept = np.ones(ranks.shape, bool)
            kept[every, at] = False
            ranks = ranks[kept].reshape(len(rows), -1)
            for place in (at - 1, at):
                own = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                place = place[own]
                ranks[own, place] = self.pairs.find(_pair_keys(ids[own, place], ids[own, place + 1]))
        return merged

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece, at all places of its lowest pair at once.

        That equals merging from left to right as long as no pair that comes
        about has a lower rank; where one has, only the leftmost place merges.
        """
        ranks = self.pairs.find(_pair_keys(ids[:-1], ids[1:]))
        while len(ranks) and (best := ranks.min()) != NONE:
            places = np.flatnonzero(ranks == best)
            # In a run of overlapping pairs every second one merges.
            number = np.arange(len(places))
            first = np.concatenate([[True], np.diff(places) > 1])
            places = places[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            for chosen in (places, places[:1]):
                joined = ids.copy()
                joined[chosen] = best
                joined = np.delete(joined, chosen + 1)
                found = np.delete(ranks, chosen)
                moved = chosen - np.arange(len(chosen))
                near = np.unique(np.concatenate([moved - 1, moved]))
                near = near[(near >= 0) & (near < len(found))]
                found[near] = self.pairs.find(_pair_keys(joined[near], joined[near + 1]))
                if not len(near) or found[near].min() > best:
                    break
            ids, ranks = joined, found
        return ids

    def merge_pieces(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """The tokens of each piece ``data[begins:ends]``."""
        sizes = ends - begins
        groups, made = [], []
        low = 0
        for width in [4, 8, 16, 32, 64, LONGEST_ROW]:
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(group):
                places = begins[group, None] + np.arange(width)
                inside = places < ends[group, None]
                ids = np.where(inside, self.bytes[data[np.minimum(places, len(data) - 1)]], NONE)
                rows = self.merge_rows(ids)
                groups.append(group)
                made.append((np.count_nonzero(rows != NONE, axis=1), rows[rows != NONE]))
        for piece in np.flatnonzero(sizes > LONGEST_ROW):
            ids = self.merge_long(self.bytes[data[begins[piece]:ends[piece]]])
            groups.append(np.array([piece]))
            made.append((np.array([len(ids)]), ids))
        order = np.empty(len(sizes), np.int64)
        if groups:
            order[np.concatenate(groups)] = np.arange(len(sizes))
        return _lists([n for n, _ in made], [flat for _, flat in made]).take(pa.array(order))

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts ``data[cuts[i]:cuts[i + 1]]`` in UTF-8, one after another, and their numbers."""
        counts = np.zeros(len(cuts) - 1, np.int64)
        if not len(data):
            return np.empty(0, np.int32), counts
        points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        texts = np.unique(cuts[:-1][np.diff(cuts) > 0])
        begins = leads[piece_starts(points, self.kinds, np.searchsorted(leads, texts))]
        ends = np.append(begins[1:], len(data))
        keys, first, which = np.unique(piece_hashes(data, begins, ends), return_index=True, return_inverse=True)
        whole = self.wholes.find(keys)
        apart = np.flatnonzero(whole == NONE)
        merged = self.merge_pieces(data, begins[first[apart]], ends[first[apart]])
        order = np.arange(len(keys))
        order[apart] = len(keys) + np.arange(len(apart))
        known = pa.concat_arrays([_lists([np.ones(len(keys), np.int64)], [whole]), merged])
        found = known.take(pa.array(order[which]))
        sums = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])
        return found.flatten().to_numpy(), np.diff(sums[np.searchsorted(begins, cuts)])


def _lists(sizes: list[np.ndarray], values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([[], *sizes]))]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int64), *values])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int64).astype(np.int32, casting="unsafe")))


def read_ranks(source: bytes) -> dict[int, bytes]:
    """The tokens of a rank file by rank; each of its lines is a token in Base64 and its rank."""
    lines = (line.split() for line in source.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


def stretches(data: np.ndarray, limit: int = STRETCH_BYTES) -> Iterator[np.ndarray]:
    """Cut a long text where a piece begins for sure, after ``limit`` bytes or later."""
    start = 0
    while start < len(data):
        cut = SAFE_CUT.search(data, start + limit) if start + limit < len(data) else None
        stop = cut.start() if cut else len(data)
        yield data[start:stop]
        start = stop


_LOADED: dict[int, Ranks] = {}


def _loaded(source) -> Ranks:
    """The ranks of the broadcast file, built once in each Python worker."""
    number, content = source.value
    if number not in _LOADED:
        _LOADED.clear()
        _LOADED[number] = Ranks(content)
    return _LOADED[number]


def _send(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast((hash(content), content))


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids",
           drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the token ids of ``text`` as an array column ``ids``.

    A null or empty text gets an empty array; the names of special tokens are
    ordinary text. Very long texts are encoded in stretches, with the same
    result. Rows are independent: repeated rows get equal ids, an empty table
    stays empty. A column already called ``ids`` is replaced; columns in
    ``drop`` are left out. The rank file must have every single byte.
    """
    source = _send(df.sparkSession, rank_file)

    def make_worker():
        ranks = _loaded(source)

        def worker(texts: pa.Array) -> list[pa.Array]:
            texts = texts.fill_null("").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            if len(texts) == 1:
                found = [ranks.encode(part, np.array([0, len(part)]))[0] for part in stretches(data)]
                return [_lists([np.array([sum(map(len, found))])], found)]
            flat, counts = ranks.encode(data, offsets - offsets[0])
            return [_lists([counts], [flat])]

        return worker

    fields = StructType([StructField(ids, ArrayType(IntegerType()))])
    return with_batch_columns(df, text, fields, make_worker, drop)


def decode(df: DataFrame, rank_file: str, ids: str = "ids", column: str = "decoded",
           drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the bytes that the array column ``ids`` spells, as a binary column.

    Null arrays, null ids and ids outside the vocabulary spell nothing. Cast
    the column to a string for text.
    """
    source = _send(df.sparkSession, rank_file)

    def make_worker():
        tokens = read_ranks(source.value[1])
        unknown = 1 + max(tokens)
        spelling = pa.array([tokens.get(i, b"") for i in range(unknown + 1)], pa.large_binary())

        def worker(arrays: pa.Array) -> list[pa.Array]:
            cuts = np.concatenate([[0], np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
            flat = arrays.flatten().fill_null(unknown).to_numpy().astype(np.int64)
            spelled = spelling.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
            starts = np.frombuffer(spelled.buffers()[1], np.int64, len(flat) + 1)
            joined = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(arrays), [None, pa.py_buffer(starts[cuts].tobytes()), spelled.buffers()[2]])
            return [joined.cast(pa.binary())]

        return worker

    fields = StructType([StructField(column, BinaryType())])
    return with_batch_columns(df, ids, fields, make_worker, drop)
