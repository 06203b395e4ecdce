"""Language profiles and naive-Bayes language detection as DataFrame queries.

A profile counts, per language, the character 1- to 3-grams of space-padded
letter words. A line is scored against every language by summing, over each
occurrence of a gram that some profile knows, ``ln(0.00005 + count / total)``
where ``count`` is the language's count of the gram (0 when it lacks it) and
``total`` its total for grams of that length. The best score wins, ties to
the smallest code; a line with no known gram is undetectable.

Plan: one narrow pass. The JVM reduces each text to its lower-case letter words;
Arrow batches of them are scored with NumPy against a sorted table of all known
grams, which the tasks get once. No row is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from textmill.functions.text import letter_words, profile_grams
from textmill.session import ship_library

UNDETECTABLE = "DetectorException"
# Additive smoothing of a gram's relative frequency inside the log.
SMOOTHING = 0.00005


class ProfileError(ValueError):
    """A language profile is missing its name, grams or three totals."""


def validate_language_profiles(profiles: DataFrame) -> None:
    """Fail on a null or empty name, a repeated name, an empty ``freq`` map or
    ``n_words`` not of length three. Runs one small aggregate job."""
    bad = profiles.select(
        (F.col("name").isNull() | (F.col("name") == "")).alias("bad_name"),
        (F.col("freq").isNull() | (F.size("freq") < 1)).alias("bad_freq"),
        (F.col("n_words").isNull() | (F.size("n_words") != 3)).alias("bad_totals"),
        F.col("name"))
    row = bad.agg(
        F.sum(F.col("bad_name").cast("int")).alias("bad_name"),
        F.sum(F.col("bad_freq").cast("int")).alias("bad_freq"),
        F.sum(F.col("bad_totals").cast("int")).alias("bad_totals"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("names")).collect()[0]
    problems = []
    if row["bad_name"]:
        problems.append(f"{row['bad_name']} profile(s) without a name")
    if row["bad_freq"]:
        problems.append(f"{row['bad_freq']} profile(s) without grams")
    if row["bad_totals"]:
        problems.append(f"{row['bad_totals']} profile(s) without three totals")
    if row["rows"] and row["names"] != row["rows"] - (row["bad_name"] or 0):
        problems.append("a profile name is used twice")
    if problems:
        raise ProfileError("bad language profiles: " + "; ".join(problems))


def explode_language_profiles(profiles: DataFrame, validate: bool = True) -> DataFrame:
    """One row per profile gram: ``lang, n, gram, count, total``.

    ``n`` is the gram length in code points and ``total`` is ``n_words[n-1]``;
    entries of other lengths are dropped.
    """
    if validate:
        validate_language_profiles(profiles)
    entries = profiles.select(F.col("name").alias("lang"), "n_words",
                              F.explode("freq").alias("gram", "count"))
    n = F.char_length("gram").cast("int")
    return (entries.select("lang", n.alias("n"), "gram", F.col("count").cast("bigint").alias("count"),
                           "n_words")
                   .where((F.col("n") >= 1) & (F.col("n") <= 3))
                   .select("lang", "n", "gram", "count",
                           F.get("n_words", F.col("n") - 1).cast("bigint").alias("total")))


def read_language_profiles_json(spark, path: str) -> DataFrame:
    """Profiles stored one JSON object per line; a malformed line is fatal."""
    schema = "name string, freq map<string,bigint>, n_words array<bigint>"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def normalize_language_label(c) -> F.Column:
    return F.lower(F.trim(c))


def train_language_profiles(samples: DataFrame, lang_col: str = "lang",
                            text_col: str = "text") -> DataFrame:
    """Count profile grams per language: ``lang, n, gram, count, total``.

    Labels are trimmed and lower-cased; unlabelled samples are skipped. Gram
    counts are a map-side-combined aggregate; totals per (language, length)
    are a tiny aggregate joined back by broadcast.
    """
    grams = (samples.where(F.col(lang_col).isNotNull())
                    .select(normalize_language_label(F.col(lang_col)).alias("lang"),
                            F.explode(profile_grams(text_col)).alias("gram")))
    counts = (grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("count"))
                   .withColumn("n", F.char_length("gram").cast("int")))
    totals = counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
    # One row per language and gram length: bounded by 3 x languages.
    return (counts.join(F.broadcast(totals), ["lang", "n"])
                  .select("lang", "n", "gram", "count", F.col("total").cast("bigint")))


@dataclass(frozen=True)
class GramScores:
    """Every known gram, packed into a sorted integer, and its log score under each language."""

    languages: list[str]
    grams: np.ndarray
    scores: np.ndarray

    def best(self, texts: list[str]) -> list[str]:
        """The best language of each text of space-separated lower-case words."""
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        row = np.cumsum(codes == 0) - (codes == 0)
        totals = np.zeros((len(self.languages), len(texts)))
        known = np.zeros(len(texts), bool)
        packed = np.zeros(len(codes), np.int64)
        for size in (1, 2, 3):
            count = len(codes) - size + 1
            if count < 1:
                break
            packed = packed[:count] | codes[size - 1:] << 21 * (size - 1)
            # A gram lies in one text and one padded word: no end of text, no inner or lone space.
            whole = codes[:count] != 0
            for at in range(1, size):
                whole &= codes[at:at + count] != 0
            if size != 2:
                whole &= codes[size // 2:size // 2 + count] != 32
            place = np.minimum(np.searchsorted(self.grams, packed), len(self.grams) - 1)
            hit = np.flatnonzero(whole & (self.grams[place] == packed))
            known[row[hit]] = True
            for total, scores in zip(totals, self.scores):
                total += np.bincount(row[hit], scores[place[hit]], len(texts))
        return [self.languages[i] if k else UNDETECTABLE for i, k in zip(totals.argmax(0), known)]


def pack_gram(gram: str) -> int:
    """A gram of up to three characters as one integer."""
    return sum(ord(c) << 21 * i for i, c in enumerate(gram))


def gram_scores(profile_grams_df: DataFrame) -> GramScores | None:
    """The score table of a set of profiles; None if there is none.

    Its size is that of the profiles, which grows with languages and their
    grams and not with the texts.
    """
    rows = profile_grams_df.select("lang", "gram", "count", "total").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    packed = np.array([pack_gram(r.gram) for r in rows], np.int64)
    grams, which = np.unique(packed, return_inverse=True)
    scores = np.full((len(languages), len(grams)), math.log(SMOOTHING))
    for r, gram in zip(rows, which.tolist()):
        scores[number[r.lang], gram] = math.log(SMOOTHING + (r["count"] / r.total if r.total else 0.0))
    return GramScores(languages, grams, scores)


def detect_language(rows: DataFrame, profiles: DataFrame | GramScores | None, text_col: str,
                    out_col: str = "lang") -> DataFrame:
    """Add ``out_col``: the best language of ``text_col``, or ``DetectorException``.

    ``profiles`` is a profile table or its score table; with none, and for
    null texts, every row is undetectable.
    """
    scores = gram_scores(profiles) if isinstance(profiles, DataFrame) else profiles
    if scores is None:
        return rows.withColumn(out_col, F.lit(UNDETECTABLE))
    spark = rows.sparkSession
    ship_library(spark)
    sent = spark.sparkContext.broadcast(scores)
    words = F.concat(F.lit(" "), F.array_join(letter_words(text_col), " "), F.lit(" "))
    staged = rows.withColumn("_words", F.coalesce(words, F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.best(batch.column(batch.num_columns - 1).to_pylist()) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], names)

    schema = StructType([*rows.schema.fields, StructField(out_col, StringType())])
    names = schema.names
    return staged.mapInArrow(run, schema)


def filter_language(detected: DataFrame, target: str = "fr", lang_col: str = "lang") -> DataFrame:
    """Rows detected as ``target``."""
    return detected.where(F.col(lang_col) == target)


def route_undetectable(detected: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Rows no profile could score, whatever the target language."""
    return detected.where(F.col(lang_col) == UNDETECTABLE)


def separate_language(detected: DataFrame, target: str = "fr", lang_col: str = "lang",
                      key_col: str = "key") -> DataFrame:
    """Target-language rows and undetectable rows, keyed by the language code."""
    kept = detected.where(F.col(lang_col).isin(target, UNDETECTABLE))
    return kept.withColumnRenamed(lang_col, key_col)


def language_mix(detected: DataFrame, group_col: str, lang_col: str = "lang") -> DataFrame:
    """``group, lang, n_records, share``: detected languages within each group.

    The per-group totals are a window over the aggregated (group, language)
    table, which is bounded by groups times languages, not by the corpus.
    """
    counts = detected.groupBy(group_col, lang_col).agg(F.count(F.lit(1)).alias("n_records"))
    total = F.sum("n_records").over(Window.partitionBy(group_col))
    return counts.withColumn("share", F.col("n_records") / total)
