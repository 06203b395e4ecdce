"""How quality filters interact: what each would remove in every order of applying them.

Every document is reduced to the set of filters that it fails. Documents of
one part that fail the same set are one cell with its counts, at most 32 a
part. A cell is then folded along every order of the filters, which says at
which step its documents go, and the folds of a part's cells are added up
element by element. So all orders cost one pass over the texts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import fresh_dir

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]

# The bit of the filter that drops copies.
COPY = 1 << FILTERS.index("E")

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# The audit of ``documents`` by ``source`` with ``labels``, as SQL states it.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents),
failures AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           len(words) < 50 AS a, 100 * len(list_distinct(words)) < 65 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d,
           doc_id > min(doc_id) OVER (PARTITION BY text) AS e
    FROM texts LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a JOIN letters b ON b.f <> a.f JOIN letters c ON c.f NOT IN (a.f, b.f)
    JOIN letters d ON d.f NOT IN (a.f, b.f, c.f) JOIN letters e ON e.f NOT IN (a.f, b.f, c.f, d.f)),
failed AS (
    SELECT part, good, toxic, concat(CASE WHEN a THEN 'A' END, CASE WHEN b THEN 'B' END, CASE WHEN c THEN 'C' END,
                                     CASE WHEN d THEN 'D' END, CASE WHEN e THEN 'E' END) AS letters, count(*) AS n
    FROM failures GROUP BY ALL),
steps AS (
    SELECT *, contains(letters, filter_order[step]) AS fails,
           regexp_matches(filter_order[1:step - 1], '[' || letters || '-]') AS gone
    FROM failed, orders, (SELECT unnest(range(1, 6)) AS step)),
counted AS (
    SELECT part, filter_order, step::INT AS step,
           sum(n) FILTER (NOT fails AND NOT gone) AS kept, sum(n) FILTER (fails AND NOT gone) AS removed,
           sum(n) FILTER (fails AND gone) AS redundant, sum(n) FILTER (letters = filter_order[step]) AS unique_fails,
           sum(n) FILTER (fails AND NOT gone AND good) AS good_lost,
           sum(n) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, filter_order[step]), 0)::BIGINT AS shapley
FROM counted
"""


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as a sum of bits; null counts as empty.

    A: under 50 words. B: under 65% distinct words. C: over 5% capital letters
    A-Z. D: any of ``#$%&*|``. Words are runs without spaces and the controls
    from tab to carriage return.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [F.size(words) < 50,
              F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
              capitals.cast("bigint") * 100 > F.char_length(text).cast("bigint") * 5,
              text.rlike("[#$%&*|]")]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failed)), F.lit(0))


def _fold(cell: Column, order: Column) -> Column:
    """What each step of one order does to the documents of a cell."""

    def step(done: Column, bit: Column) -> Column:
        failed, seen = cell["failed"], done["seen"]
        fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(seen) != 0
        count = lambda when, of="n": F.when(when, cell[of]).otherwise(F.lit(0).cast("bigint"))
        made = F.struct(
            bit.alias("filter"), count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"),
            count(fails & gone).alias("redundant"), count(failed == bit).alias("unique_fails"),
            count(fails & ~gone, "good").alias("good_lost"), count(fails & ~gone, "toxic").alias("toxic_lost"))
        return F.struct(seen.bitwiseOR(bit).alias("seen"), F.array_append(done["steps"], made).alias("steps"))

    none = F.expr("cast(array() as array<struct<filter int, " + ", ".join(f"{c} bigint" for c in COUNTS) + ">>)")
    start = F.struct(F.lit(0).alias("seen"), none.alias("steps"))
    return F.aggregate(order, start, step, lambda done: done["steps"])


def _added(left: Column, right: Column) -> Column:
    return F.struct(right["filter"].alias("filter"), *[
        (F.coalesce(left[c], F.lit(0)) + right[c]).alias(c) for c in COUNTS])


def audit_orders(cells: DataFrame) -> DataFrame:
    """The effect of every filter at every step of every order, for each ``part``.

    ``cells`` has one row per ``part`` and set of failed filters (``failed``, a
    sum of bits) with the documents in it: ``n``, ``good`` and ``toxic``.
    """
    listed = ", ".join(str([1 << FILTERS.index(f) for f in order]).replace("[", "array(").replace("]", ")")
                       for order in ORDERS)
    orders = F.expr(f"array({listed})")
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    fold = lambda cell: F.flatten(F.transform(F.col("orders"), lambda order: _fold(cell, order)))
    nothing = F.transform(fold(F.col("cells")[0]), lambda s: F.struct(
        s["filter"].alias("filter"), *[F.lit(0).cast("bigint").alias(c) for c in COUNTS]))
    merged = parts.withColumn("orders", orders).select("part", F.aggregate(
        "cells", nothing, lambda total, cell: F.zip_with(total, fold(cell), _added)).alias("steps"))
    steps = merged.select("part", F.posexplode("steps").alias("place", "done")).select("part", "place", "done.*")
    names = F.split(F.lit(" ".join(ORDERS)), " ")
    return steps.select(
        "part", names[F.floor(F.col("place") / len(FILTERS)).cast("int")].alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), *COUNTS,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_cells(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Documents counted by ``part`` and by the filters that they fail.

    Filter E fails for every text that a document with a smaller id has too,
    in any part; of rows with equal text and id, one passes. A null part is the
    empty string, a document without labels is neither good nor toxic, and one
    that is labelled more than once is good or toxic if any label says so. Only
    digests and counts are shuffled, whatever the length of the texts.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    slim = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(F.col(text)).alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
    count = lambda mark: F.coalesce(F.col(mark), F.lit(False)).cast("bigint").alias(mark)
    folder = fresh_dir(docs.sparkSession, "filter-audit")
    slim.join(marks, "id", "left").select(
        "id", "part", "failed", "digest", count("good"), count("toxic")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    # All rows count as copies at first; then the first of each text is moved.
    copies = rows.groupBy("part", F.col("failed").bitwiseOR(COPY).alias("failed")).agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "good", "toxic")).alias("r"))
    moved = first.select("r.part", F.explode(F.array(*[
        F.struct(failed.alias("failed"), F.lit(sign).cast("bigint").alias("n"),
                 (F.col("r.good") * sign).alias("good"), (F.col("r.toxic") * sign).alias("toxic"))
        for failed, sign in ((F.col("r.failed"), 1), (F.col("r.failed").bitwiseOR(COPY), -1))])).alias("cell"))
    return copies.unionByName(moved.select("part", "cell.*")).groupBy("part", "failed").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0")
