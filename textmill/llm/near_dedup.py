"""Near-duplicate texts by order MinHash and banded alignment.

Texts are cut into shingles of five words, and repeats of a shingle within a
text are numbered. Each of several hash functions picks the shingles with the
smallest hashes and keeps them in the order of the text; texts that agree on
one such pick are candidates. Since the order counts, a pick tells of edit
similarity, not only of shared words. Candidates are then aligned word by word
within the band that the threshold allows.

Each text is compared with the first one of its bucket, which joins most
copies. Where that leaves a bucket in several parts, all pairs across the parts
are compared, so that every two candidates are either compared or connected.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

from textmill.llm.batches import quoted, with_batch_columns
from textmill.llm.components import connected_components
from textmill.llm.joins import attach_by_key
from textmill.llm.wordhash import ascii_lowered, mix, word_hashes
from textmill.operators.joins import broadcast_if_small
from textmill.session import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Hash functions, and shingles that each of them picks. Two texts of similarity
# 0.8 agree on one pick with a probability near 0.8^3, so they miss each other
# in all of them once in a million times.
PICKS = 20
PICKED = 3

# Words that a block of texts holds on average when a large bucket is compared pair by pair.
BLOCK_WORDS = 250_000

LETTERS = ascii_lowered(lambda b: b >= 128 or chr(b).isalnum())
SIGNS = ascii_lowered(lambda b: b > 32)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts; of other signs where a text has no word."""
    lower = pc.utf8_lower(texts.fill_null(""))
    words, starts = word_hashes(lower, LETTERS)
    bare = (np.diff(starts) == 0) & (np.asarray(pc.binary_length(lower)) > 0)
    if not bare.any():
        return words, starts
    signs, sign_starts = word_hashes(lower, SIGNS)
    parts = [signs[sign_starts[i]:sign_starts[i + 1]] if bare[i] else words[starts[i]:starts[i + 1]]
             for i in range(len(texts))]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = mix(total + words[i:i + count])
    return total


def order_picks(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, one hash of the picked shingles in the order of the text."""
    found = shingles(words)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    places = np.arange(len(found))
    repeat = np.empty(len(found), np.uint64)
    repeat[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    labelled = mix(found + repeat * np.uint64(0x9E3779B97F4A7C15))
    hashed = (labelled[None, :] ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    if len(found) > PICKED:
        at = np.sort(np.argpartition(hashed, PICKED - 1, axis=1)[:, :PICKED], axis=1)
    else:
        at = np.tile(places, (len(seeds), 1))
    total = seeds.copy()
    for column in found[at].T:
        total = mix(total + column)
    return total


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """The edits that turn ``a`` into ``b``, if they are at most ``most``.

    Follows, for each number of edits, how far every diagonal of the band
    can be matched; equal stretches are skipped in one step.
    """
    goal, stops = len(b) - len(a), {}
    if abs(goal) > most:
        return None

    def slide(shift: int, i: int) -> int:
        if shift not in stops:
            start, end = max(0, -shift), min(len(a), len(b) - shift)
            unequal = np.flatnonzero(a[start:end] != b[start + shift:end + shift]) + start
            stops[shift] = [*unequal.tolist(), end]
        return stops[shift][bisect_left(stops[shift], i)]

    reached = {0: slide(0, 0)}
    for edits in range(most + 1):
        if reached.get(goal) == len(a):
            return edits
        further = {}
        # A diagonal is of use only if the edits left can lead from it to the goal.
        left = most - edits - 1
        for shift in range(max(-edits - 1, goal - left), min(edits + 1, goal + left) + 1):
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2), reached.get(shift + 1, -2) + 1)
            i = min(i, len(a), len(b) - shift)
            if i >= max(0, -shift):
                further[shift] = slide(shift, i)
        reached = further
    return None


def similar(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether two texts, as word hashes, share enough shingles and align within the band."""
    first, second = np.unique(shingles(a)), np.unique(shingles(b))
    shared = len(first) + len(second) - len(np.union1d(first, second))
    if shared < similarity * (len(first) + len(second) - shared):
        return False
    return edits_within(a, b, int((1 - similarity) * max(len(a), len(b)))) is not None


def _sketched(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the words, their number ``length`` and the ``picks`` of each text."""
    seeds = mix(np.arange(1, PICKS + 1, dtype=np.uint64))

    def make_worker():
        def worker(texts: pa.Array) -> list[pa.Array]:
            words, starts = words_of(texts)
            each = [words[a:b] for a, b in zip(starts[:-1], starts[1:])]
            picks = [order_picks(w, seeds).astype(np.int64) if len(w) else np.empty(0, np.int64)
                     for w in each]
            offsets = np.cumsum([0, *map(len, picks)]).astype(np.int32)
            return [pa.array([hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in each],
                             pa.binary()),
                    pa.array(np.diff(starts).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(picks)))]
        return worker

    fields = StructType([StructField("digest", BinaryType()), StructField("length", IntegerType()),
                         StructField("picks", ArrayType(LongType()))])
    return with_batch_columns(documents, "text", fields, make_worker, drop=["text"])


def _word_arrays(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the hashes of its ``words``."""
    def make_worker():
        def worker(texts: pa.Array) -> list[pa.Array]:
            words, starts = words_of(texts)
            return [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)),
                                             pa.array(words.astype(np.int64)))]
        return worker

    return with_batch_columns(documents, "text", StructType([StructField("words", ArrayType(LongType()))]),
                              make_worker, drop=["text"])


def _verified(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (``leader``, ``member``) with ``linked``: whether the two texts are similar."""
    both = (pairs.join(words.select(F.col("doc_id").alias("member"), F.col("words").alias("b")), "member")
            .join(words.select(F.col("doc_id").alias("leader"), F.col("words").alias("a")), "leader")
            .select("leader", "member", "a", "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = batch.column(2), batch.column(3)
            linked = [similar(first[i].values.to_numpy().view(np.uint64),
                              second[i].values.to_numpy().view(np.uint64), similarity)
                      for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())],
                                             ["leader", "member", "linked"])

    return both.mapInArrow(run, "leader bigint, member bigint, linked boolean")


def links_across(members: np.ndarray, parts: np.ndarray, blocks: np.ndarray, picks: np.ndarray,
                 texts: list[np.ndarray], pick: int, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect similar texts of one bucket which are in different ``parts``.

    ``texts`` are word hashes. With texts of two ``blocks``, only pairs of one
    from each are compared. Texts that agree on several picks are compared in
    the bucket of the first. Pairs that links found here connect are passed over.
    """
    sets = [np.unique(shingles(t)) for t in texts]
    order = np.argsort([len(s) for s in sets], kind="stable")
    members, parts, blocks, picks = members[order], parts[order].copy(), blocks[order], picks[order]
    texts, sets = [texts[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    two_blocks = blocks.min() != blocks.max()
    marked = np.zeros(len(numbers), np.int32)
    links = []
    for i in range(len(sets) - 1):
        # Sets of a size that similar ones can have.
        end = np.searchsorted(sizes * similarity, sizes[i], side="right")
        others = np.arange(i + 1, max(end, i + 1))
        others = others[parts[others] != parts[i]]
        if two_blocks:
            others = others[blocks[others] != blocks[i]]
        if len(others):
            first = (picks[others] == picks[i]).argmax(axis=1)
            others = others[picks[i][first] == pick]
        if not len(others):
            continue
        marked[sets[i]] = 1
        begins = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(marked[np.concatenate([sets[o] for o in others])], begins)
        marked[sets[i]] = 0
        for o in others[shared >= similarity * (sizes[i] + sizes[others] - shared)].tolist():
            if parts[o] != parts[i] and similar(texts[i], texts[o], similarity):
                links.append((int(members[i]), int(members[o])))
                parts[parts == parts[o]] = parts[i]
    return links


def _compared_across(candidates: DataFrame, classes: DataFrame, texts: DataFrame, words: DataFrame,
                     total: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the parts into which ``classes`` leave the buckets.

    ``candidates`` are the members of each bucket but its leader, with which
    all of them have been compared.
    """
    placed = candidates.join(classes.withColumnRenamed("node", "member"), "member", "left").select(
        "pick", "member", "length", F.coalesce("component", "member").alias("part")).checkpoint()
    parted = placed.groupBy("pick").agg(
        F.count("*").alias("members"), F.min("part").alias("first"), F.max("part").alias("last"),
        F.ceil(F.sum("length") / BLOCK_WORDS).cast("int").alias("blocks")).where("first != last").select(
        "pick", "members", "blocks")
    # Each block meets every block of its bucket, itself included, in a group of its own.
    rows = attach_by_key(placed, parted, "pick", "members", F.col("member"), total).where(
        "blocks IS NOT NULL").withColumn("block", F.expr("CAST(pmod(xxhash64(member), blocks) AS int)")).select(
        "pick", "member", "part", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = (rows.join(texts.select("member", "picks"), "member")
            .join(words.withColumnRenamed("doc_id", "member"), "member")
            .select("pick", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "member", "part", "block", "picks", "words"))

    def run(group: pa.Table) -> pa.Table:
        links = []
        blocks = group["block"].to_numpy()
        # In a group of two blocks one may be empty; its pairs belong to the other's own group.
        if group["low"][0] == group["high"][0] or blocks.min() != blocks.max():
            picks = group["picks"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
            links = links_across(group["member"].to_numpy(), group["part"].to_numpy(), blocks, picks,
                                 [w.values.to_numpy().view(np.uint64) for w in group["words"]],
                                 group["pick"][0].as_py(), similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("pick", "low", "high").applyInArrow(run, "a bigint, b bigint")


def near_duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of each document: ``doc_id``, ``class_id``, ``class_size``.

    ``class_id`` is the smallest id of the class. Documents are in one class
    if links between similar texts connect them; texts are similar if they
    share ``similarity`` of their five-word shingles and align within as many
    edits as that allows. Case and punctuation do not count. All empty and
    null texts form one class. Repeated rows are counted as they come; rows
    with a null id are left out.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(quoted(doc_id)).cast("bigint").alias("doc_id"),
                            F.col(quoted(text)).alias("text")).where("doc_id IS NOT NULL")
    at = fresh_dir(spark, "order-picks")
    _sketched(docs).write.parquet(at)
    sketched = spark.read.parquet(at)
    total = sketched.count()

    # Equal texts are one text from here on; the smallest id stands for it.
    texts = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"),
        F.first("length").alias("length"), F.first("picks").alias("picks")).checkpoint()
    buckets = texts.select("member", "length", F.explode("picks").alias("pick")).checkpoint()
    leaders = (buckets.groupBy("pick").agg(F.min("member").alias("leader"), F.count("*").alias("members"),
                                           F.min_by("length", "member").alias("leader_length"))
               .where("members > 1"))
    candidates = attach_by_key(buckets, leaders, "pick", "members", F.col("member"), total * PICKS).where(
        "leader IS NOT NULL AND leader != member").select("pick", "member", "length", "leader",
                                                          "leader_length").checkpoint()
    pairs = candidates.where(
        F.least("length", "leader_length") + SHINGLE_WORDS
        >= similarity * F.greatest("length", "leader_length")).select("leader", "member").distinct().checkpoint()
    # Only texts with a candidate are read again.
    named = candidates.select(F.explode(F.array("member", "leader")).alias("doc_id")).distinct()
    at = fresh_dir(spark, "candidate-words")
    _word_arrays(docs.join(broadcast_if_small(named), "doc_id", "left_semi")).write.parquet(at)
    words = spark.read.parquet(at)
    links = _verified(pairs, words, similarity).where("linked").select(
        F.col("leader").alias("a"), F.col("member").alias("b")).checkpoint()
    classes = connected_components(links)
    across = _compared_across(candidates, classes, texts, words, total * PICKS, similarity).checkpoint()
    if across.head(1):
        classes = connected_components(across.unionByName(classes.select(
            F.col("node").alias("a"), F.col("component").alias("b"))))
    named = texts.join(classes.withColumnRenamed("node", "member"), "member", "left").select(
        F.hex("digest").alias("digest"), "copies", F.coalesce("component", "member").alias("class_id"))
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    named = attach_by_key(named, sizes, "class_id", "class_size", F.col("digest"), total).select(
        "digest", "copies", "class_id", "class_size")
    return attach_by_key(sketched.select("doc_id", F.hex("digest").alias("digest")), named, "digest",
                         "copies", F.col("doc_id"), total).select("doc_id", "class_id", "class_size")
