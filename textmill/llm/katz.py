"""Katz backoff language model over words.

A word's probability after another is its discounted share of the pairs seen
in training, by the Good-Turing estimate. Unseen pairs share the mass that the
discounts free, in proportion to the words' own probabilities, by a backoff
weight that makes the probabilities after every word sum to exactly one.

The logarithm of a text's probability is a sum over its words and pairs: each
word brings its own probability and its backoff weight for the next word, and
each seen pair replaces both. So a text is scored by one join of its words and
one of its pairs with the model's tables, and no text is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import quoted, slices
from textmill.llm.wordhash import ascii_lowered, mix, word_hashes
from textmill.session import fresh_dir, remove_made, ship_library, shuffles_released

# Pairs seen more often than this are not discounted.
RELIABLE = 5

# Text whose words or pairs are counted at once before they are sent on.
COUNTED_BYTES = 8 << 20

# Tokens of all texts for each part into which words and pairs are dealt; one task holds a part in memory.
PART_TOKENS = 1 << 20

# The model is built and applied in this many shares of the parts, one after another, so that only one
# share is on disk between tasks. Texts are read again for each share of the scores.
SHARES = 4

# Words and pairs with more than this share of all tokens are looked up where the texts are.
# There are at most as many of each as its inverse.
COMMON_SHARE = 1 / 8192
COMMON_PART = -1

# Words are what stands between ASCII white space; A-Z are lower-cased.
LETTERS = ascii_lowered(lambda b: b != 32 and not 9 <= b <= 13)
LETTERS[0] = 255

# The end of a text, which also stands before its first word.
END = np.uint64(1)


@dataclass(frozen=True)
class KatzModel:
    """``words`` has the count, log probability and log backoff weight of each word seen,
    ``pairs`` what a seen pair adds to a text's score. ``unseen`` is the log probability of
    a word never seen. ``terms`` has both, as arrays by part: ``chance`` is 0 for pairs, and
    ``gain`` is a word's backoff weight."""

    terms: DataFrame
    tokens: int
    distinct: int
    unseen: float

    @property
    def words(self) -> DataFrame:
        return self._rows().where("chance < 0").select(
            F.col("key").alias("word"), "count", "chance", F.col("gain").alias("backoff"))

    @property
    def pairs(self) -> DataFrame:
        return self._rows().where("chance = 0").select(F.col("key").alias("pair"), "count", "gain")

    def _rows(self) -> DataFrame:
        return self.terms.select(F.inline(F.arrays_zip("key", "count", "chance", "gain")))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and previous word of every token; each text has an end."""
    words, starts = word_hashes(texts, LETTERS)
    lengths = np.diff(starts) + 1
    stops = np.cumsum(lengths)
    all_words = np.full(int(stops[-1]), END)
    inner = np.ones(len(all_words), bool)
    inner[stops - 1] = False
    all_words[inner] = words
    before = np.append(END, all_words[:-1])
    return np.repeat(np.arange(len(texts)), lengths), all_words, before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + mix(word))


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are in the sorted ``table``, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[place] == keys, place


def _find_common(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for a small ``table``."""
    known, place = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    if len(table):
        # Most keys that are not in a small table differ from all of it in their first bits.
        begins = np.zeros(1 << 20, bool)
        begins[table >> np.uint64(44)] = True
        maybe = np.flatnonzero(begins[keys >> np.uint64(44)])
        known[maybe], place[maybe] = _find(keys[maybe], table)
    return known, place


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of words or pairs; Spark's ``pmod`` of the signed key."""
    return np.mod(keys.view(np.int64), parts).astype(np.int32)


def _home(word: np.ndarray, pair: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts a word's pairs: one for all of them, unless the word is common."""
    return _part(np.where(_find_common(word, common)[0], pair, word), parts)


def _dealt(part: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A row for each part, with arrays of the part's values."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    ends, order = pa.array(np.append(first, len(part)).astype(np.int32)), pa.array(order)
    lists = [pa.ListArray.from_arrays(ends, c.take(order)) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[first]), *lists], ["part", *columns])


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _flat(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """All values of an array column."""
    found = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]
    return np.concatenate([np.empty(0, kind), *found]).astype(kind, copy=False)


TERMS = "part int, key array<bigint>, count array<bigint>, chance array<double>, gain array<double>"
NO_WORDS = np.empty(0, np.uint64), np.empty(0, np.int64)


def _counted(texts: DataFrame, pairs: bool) -> DataFrame:
    """Words, or pairs with both words, and how often the texts have them."""
    return _pair_rows(_counted_pairs(texts)) if pairs else _counted_words(texts)


def _pair_rows(dealt: DataFrame) -> DataFrame:
    return dealt.select(F.inline(F.arrays_zip("before", "word", "count", "word_count")))


def _counted_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                found, count = np.unique(_tokens(part.column(0))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(found), pa.array(count)], ["word", "count"])

    return texts.mapInArrow(run, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _counted_pairs(texts: DataFrame, common: np.ndarray = NO_WORDS[0], common_count: np.ndarray = NO_WORDS[1],
                   parts: int = 1) -> DataFrame:
    """Pairs with their counts and those of their second words, as arrays by the part of the first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0, COUNTED_BYTES):
                _, word, before = _tokens(piece.column(0))
                pair = _pair(before, word)
                pair, first, count = np.unique(pair, return_index=True, return_counts=True)
                before, word = before[first], word[first]
                yield _dealt(_home(word, pair, common, parts), {
                    "before": _signed(before), "word": _signed(word), "count": pa.array(count)})

    def total(rows: pa.Table) -> pa.Table:
        before, word = _flat(rows, "before").view(np.uint64), _flat(rows, "word").view(np.uint64)
        order = np.lexsort((before, word))
        before, word = before[order], word[order]
        new_word = np.append(True, word[1:] != word[:-1])
        new = np.flatnonzero(new_word | np.append(True, before[1:] != before[:-1]))
        count = _flat(rows, "count")[order]
        of_word = np.add.reduceat(count, np.flatnonzero(new_word))[np.cumsum(new_word)[new] - 1]
        count, before, word = np.add.reduceat(count, new), before[new], word[new]
        known, place = _find_common(word, common)
        of_word[known] = common_count[place[known]]
        return pa.Table.from_batches([_dealt(_home(before, _pair(before, word), common, parts), {
            "before": _signed(before), "word": _signed(word), "count": pa.array(count), "word_count": pa.array(of_word)})])

    arrays = "part int, before array<bigint>, word array<bigint>, count array<bigint>"
    return texts.mapInArrow(run, arrays).groupBy("part").applyInArrow(total, f"{arrays}, word_count array<bigint>")


def good_turing(times: dict[int, int]) -> dict[int, float]:
    """The discount of pairs seen 1 to ``RELIABLE`` times, from how many pairs were seen how often.

    Katz's formula; where the counts are too few or uneven for it to lie
    between 0 and 1, half an occurrence is taken off instead.
    """
    once, beyond = times.get(1, 0), (RELIABLE + 1) * times.get(RELIABLE + 1, 0)
    found = {}
    for r in range(1, RELIABLE + 1):
        value = 0.0
        if once > beyond and times.get(r):
            expected = (r + 1) * times.get(r + 1, 0) / times[r]
            value = (expected / r - beyond / once) / (1 - beyond / once)
        found[r] = value if 0 < value < 1 else (r - 0.5) / r
    return found


def _backoff(count: np.ndarray, kept: np.ndarray, chance: np.ndarray, whole: float) -> tuple[np.ndarray, np.ndarray]:
    """What scales the followers' counts of words, and the log backoff weights.

    ``kept`` and ``chance`` are sums over a word's followers: their discounted
    counts and their own probabilities.
    """
    # Half an occurrence stays free after every word, however often its followers were seen.
    most = np.minimum(kept, count - 0.5)
    # If every known word has followed, only the share of unseen words is left to back off to.
    return most / kept, np.log10((1 - most / count) / np.maximum(1 - chance, 0.5 / whole))


def _terms(pairs: DataFrame, common: np.ndarray, weights: tuple[np.ndarray, ...], discount: np.ndarray,
           whole: float, tokens: int, parts: int) -> DataFrame:
    """The model's table, but for the common words.

    ``weights`` has the count, scale and log backoff weight of the common words.
    """
    def weigh(rows: pa.Table) -> pa.Table:
        before, word = _flat(rows, "before").view(np.uint64), _flat(rows, "word").view(np.uint64)
        count, chance = _flat(rows, "count"), (_flat(rows, "word_count") + 0.5) / whole
        kept = count * discount[np.minimum(count, RELIABLE + 1)]
        firsts, place = np.unique(before, return_inverse=True)
        total = np.bincount(place, count)
        scale, backoff = _backoff(total, np.bincount(place, kept), np.bincount(place, chance), whole)
        known, at = _find_common(firsts, common)
        for found, given in zip((total, scale, backoff), weights):
            found[known] = given[at[known]]
        gain = np.log10(kept * scale[place] / total[place]) - np.log10(chance) - backoff[place]
        own = ~known
        keys = np.concatenate([_pair(before, word), firsts[own]])
        count = np.concatenate([count, total[own].astype(np.int64)])
        part = np.where(count > tokens * COMMON_SHARE, COMMON_PART, _part(keys, parts)).astype(np.int32)
        return pa.Table.from_batches([_dealt(part, {
            "key": _signed(keys), "count": pa.array(count),
            "chance": pa.array(np.append(np.zeros(len(gain)), np.log10((total[own] + 0.5) / whole))),
            "gain": pa.array(np.append(gain, backoff[own]))})])

    return pairs.groupBy("part").applyInArrow(weigh, TERMS)


def fit(texts: DataFrame, text: str = "text") -> KatzModel:
    """Count the words and pairs of all ``texts`` and write the model's tables.

    Null texts count as empty ones, which are an end alone. Word probabilities
    are smoothed by half an occurrence, and one more such share is for words
    never seen.
    """
    spark = texts.sparkSession
    ship_library(spark)
    root = fresh_dir(spark, "language-model")
    source = texts.select(F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    with shuffles_released(spark):
        _counted(source, pairs=False).write.parquet(f"{root}/counts")
        counts = spark.read.parquet(f"{root}/counts")
        tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).collect()[0]
        whole, parts = tokens + 0.5 * (distinct + 1), 1 + tokens // PART_TOKENS
        often = counts.where(F.col("count") > tokens * COMMON_SHARE)
        common, common_count = _sorted_by_key(often.toArrow())
        _counted_pairs(source, common, common_count, parts).write.parquet(f"{root}/pair-counts")
        dealt = spark.read.parquet(f"{root}/pair-counts")
        pairs = _pair_rows(dealt)
        times = {r["count"]: r.pairs for r in pairs.where(F.col("count") <= RELIABLE + 1)
                 .groupBy("count").agg(F.count("*").alias("pairs")).collect()}
        discount = np.array([1.0, *good_turing(times).values(), 1.0])

        # Every token but a text's last has a next one, and each end stands before a first word.
        factor = F.element_at(F.lit(discount[1:].tolist()), F.least("count", F.lit(RELIABLE + 1)).cast("int"))
        sums = pairs.join(F.broadcast(often.select(F.col("word").alias("before"))), "before").groupBy("before").agg(
            F.sum(F.col("count") * factor), F.sum((F.col("word_count") + 0.5) / whole))
        _, kept, chance = _sorted_by_key(sums.toArrow())
        scale, backoff = _backoff(common_count, kept, chance, whole)
        for share in range(SHARES):
            _terms(dealt.where(F.col("part") % SHARES == share), common, (common_count, scale, backoff), discount,
                   whole, tokens, parts).write.parquet(f"{root}/terms/{share}")
    most_common = _dealt(np.full(len(common), COMMON_PART, np.int32), {
        "key": _signed(common), "count": pa.array(common_count),
        "chance": pa.array(np.log10((common_count + 0.5) / whole)), "gain": pa.array(backoff)})
    spark.createDataFrame(pa.Table.from_batches([most_common]), TERMS).write.parquet(f"{root}/terms/common")
    remove_made(spark, f"{root}/pair-counts")
    return KatzModel(spark.read.schema(TERMS).parquet(f"{root}/terms/*"), int(tokens), int(distinct),
                     float(np.log10(0.5 / whole)))


def _sorted_by_key(table: pa.Table) -> list[np.ndarray]:
    """The columns in the order of the first, which holds words or pairs."""
    columns = [c.to_numpy() for c in table.columns]
    columns[0] = columns[0].view(np.uint64)
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def _added(terms: pa.Table, unseen: float) -> list[np.ndarray]:
    """What words and pairs add to the known words and both scores of a text of unseen words."""
    chance = _flat(terms, "chance", np.float64)
    base = np.where(chance < 0, chance - unseen, 0.0)
    return [(chance < 0).astype(np.float64), base, base + _flat(terms, "gain", np.float64)]


def score(documents: DataFrame, model: KatzModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each id the scores of its whole text in base-10 logarithms.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``base_score`` (the words' own probabilities alone) and
    ``score`` (the probability of the text). Rows of one id count as one text
    after another; a null id is an id like others.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(quoted(doc_id)).cast("bigint").alias("row"),
                            F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    unseen, parts = model.unseen, 1 + model.tokens // PART_TOKENS
    found = model.terms.where(F.col("part") == COMMON_PART).toArrow()
    keys = _flat(found, "key").view(np.uint64)
    order = np.argsort(keys)
    common = [keys[order], *[values[order] for values in _added(found, unseen)]]
    sums = "row bigint, n_tokens bigint, n_known bigint, base_score double, score double"

    def by_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, COUNTED_BYTES):
                text, word, before = _tokens(piece.column(1))
                tokens = np.bincount(text, minlength=len(piece))
                found = np.zeros((3, len(piece)))
                for keys in (word, _pair(before, word)):
                    known, place = _find_common(keys, common[0])
                    for total, values in zip(found, common[1:]):
                        total += np.bincount(text[known], values[place[known]], len(piece))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(tokens), pa.array(found[0].astype(np.int64)),
                     pa.array(found[1] + tokens * unseen), pa.array(found[2] + tokens * unseen)],
                    ["row", "n_tokens", "n_known", "base_score", "score"])

    def deal(share: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in slices(batch, 1, COUNTED_BYTES):
                    text, word, before = _tokens(piece.column(1))
                    for keys in (word, _pair(before, word)):
                        part = _part(keys, parts)
                        taken = np.flatnonzero(part % SHARES == share)
                        taken = taken[~_find_common(keys[taken], common[0])[0]]
                        yield _dealt(part[taken], {"row": piece.column(0).take(pa.array(text[taken])),
                                                   "key": _signed(keys[taken])})
        return run

    def look_up(texts: pa.Table, terms: pa.Table) -> pa.Table:
        keys = _flat(terms, "key").view(np.uint64)
        order = np.argsort(keys)
        seen, place = _find(_flat(texts, "key").view(np.uint64), keys[order])
        ids = pa.chunked_array([c.flatten() for c in texts.column("row").chunks], pa.int64()).filter(pa.array(seen))
        known, base, gain = [values[order][place[seen]] for values in _added(terms, unseen)]
        return pa.table({"row": ids, "n_tokens": np.zeros(len(ids), np.int64), "n_known": known.astype(np.int64),
                         "base_score": base, "score": gain})

    add = lambda df: df.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    root = fresh_dir(spark, "language-model-scores")
    with shuffles_released(spark):
        rows.mapInArrow(by_common, sums).write.parquet(f"{root}/common")
        for share in range(min(SHARES, parts)):
            asked = rows.mapInArrow(deal(share), "part int, row array<bigint>, key array<bigint>")
            held = model.terms.where((F.col("part") >= 0) & (F.col("part") % SHARES == share)).drop("count")
            add(asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(look_up, sums)).write.parquet(
                f"{root}/{share}")
    return add(spark.read.parquet(f"{root}/*")).withColumnRenamed("row", "doc_id")
