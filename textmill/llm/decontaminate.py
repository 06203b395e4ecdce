"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a mask over consecutive words: it compares some positions and
ignores the others, so it still matches where an ignored word was replaced.
The seeds of all benchmark items are joined with those of every document
position; items shorter than the masks are joined whole. Where seeds match, the
item is laid over the document, also shifted by a few words where some were
added or left out, and a long enough stretch of equal words is a passage. Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import quoted
from textmill.operators.joins import broadcast_if_small
from textmill.session import ensure_checkpoint_dir

# Word positions that each mask compares; both span seven words.
MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
SPAN = 1 + max(max(m) for m in MASKS)

# A passage is a stretch of this many words of an item, or the whole of a shorter
# one, of which the document has at least this share at their places.
MIN_WORDS = 20
MIN_OVERLAP = 0.8

# Words that may be added or left out between two matching parts of an item.
MAX_SHIFT = 5


def words(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits; none if it is null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def seeds(hashes: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """Array of one hash per mask and word of an array of word hashes; null where a mask passes the end."""
    places = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1)).otherwise(
        F.array().cast("array<int>"))

    def masked(mask: tuple[int, ...]) -> Column:
        number = sum(1 << step for step in mask)
        return F.transform(places, lambda i: F.when(i + mask[-1] < F.size(hashes), F.xxhash64(
            F.lit(number), *[F.get(hashes, i + step) for step in mask])))

    return F.concat(*[masked(mask) for mask in masks])


def _seed_rows(texts: DataFrame, key: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per seed: the key column, the seed's hash, and the word it starts at."""
    # Outer generators, since Spark copies the arrays of others into filters below them.
    hashed = texts.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    counted = hashed.select(key, F.greatest(F.size("hashes"), F.lit(1)).alias("places"),
                            seeds(F.col("hashes"), masks).alias("seeds"))
    return (counted.select(key, "places", F.posexplode_outer("seeds").alias("at", "seed"))
            .select(key, "seed", (F.col("at") % F.col("places")).alias("at")))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The benchmark items that stand in documents: ``doc_id``, ``item_id``, ``overlap``, ``at_word``.

    One row per document and item that share a passage: ``MIN_WORDS`` words in
    a row of the item, or all of a shorter one, of which the document has
    ``min_overlap`` or more at their places. ``overlap`` is the share of the
    whole item's words that the document has, and ``at_word`` where the first
    passage begins, to within ``MAX_SHIFT`` words where some were added or left
    out. Case and punctuation do not matter; words may be replaced,
    and up to ``MAX_SHIFT`` added or left out at a place. Items of fewer than
    ``SPAN`` words must stand there unchanged. Repeated items or documents give
    one row; rows with a null id match nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    items = (benchmark.select(F.col(quoted(item_id)).alias("item_id"),
                              words(F.col(quoted(item_text))).alias("words"))
             .where(F.col("item_id").isNotNull()))
    short = sorted(r[0] for r in items.select(F.size("words")).distinct().collect() if 0 < r[0] < SPAN)
    item_seeds = _seed_rows(items.where(F.size("words") >= SPAN), "item_id", MASKS)
    for count in short:
        item_seeds = item_seeds.unionByName(
            _seed_rows(items.where(F.size("words") == count), "item_id", (tuple(range(count)),)))
    item_seeds = item_seeds.where("seed IS NOT NULL").withColumnRenamed("at", "item_at")
    masks = (*MASKS, *[tuple(range(count)) for count in short])
    hits = (_seed_rows(docs.select("doc_id", words(F.col("text")).alias("words")), "doc_id", masks)
            .join(broadcast_if_small(item_seeds), "seed")
            .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts")))
    # All places where items may stand in a document, so that its text is looked at once.
    placed = (hits.join(broadcast_if_small(items.distinct()), "item_id")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "starts", "words")).alias("places")))
    placed = placed.checkpoint()

    def laid(place: Column, start: Column) -> Column:
        """The item's words that stand in the document from ``start`` on or a few words beside it."""
        near = F.filter(place["starts"], lambda s: F.abs(s - start) <= MAX_SHIFT)
        equal = F.filter(F.sequence(F.lit(0), F.size(place["words"]) - 1), lambda i: F.exists(
            near, lambda s: F.get(F.col("doc_words"), s + i) == F.get(place["words"], i)))
        return F.struct(place["item_id"].alias("item_id"), start.alias("start"),
                        F.size(place["words"]).alias("size"), equal.alias("equal"))

    def passage(found: Column) -> Column:
        """The first word of the item from which enough words are equal; null if there is none."""
        span = F.least(found["size"], F.lit(MIN_WORDS))
        # As many equal words as needed lie within one span; the item's first span begins at its first word.
        needed = F.ceil(span * F.lit(min_overlap) - 1e-9).cast("int")
        last = lambda i: F.get(found["equal"], i + needed - 1)
        return F.array_min(F.transform(found["equal"], lambda at, i: F.when(
            last(i) - at < span, F.when(last(i) < span, 0).otherwise(at))))

    found = (docs.join(broadcast_if_small(placed), "doc_id")
             .select("doc_id", "places", F.explode_outer(F.array(words(F.col("text")))).alias("doc_words"))
             .select("doc_id", F.explode_outer(F.flatten(F.transform("places", lambda p: F.transform(
                 p["starts"], lambda start: laid(p, start))))).alias("p"))
             .select("doc_id", "p", passage(F.col("p")).alias("from"))
             .where(F.col("from").isNotNull()))
    return (found.groupBy("doc_id", F.col("p.item_id").alias("item_id"))
            .agg(F.max(F.size("p.equal") / F.col("p.size")).alias("overlap"),
                 F.greatest(F.min(F.col("p.start") + F.col("from")), F.lit(0)).alias("at_word")))
