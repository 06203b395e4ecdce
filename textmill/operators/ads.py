"""Whole job ads from their sections, and the section to which a text belongs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import normalize_text, tab_fields
from textmill.operators.cleaning import DEFAULT_SECTIONS, clean_records

# Hashes of words and pairs of words that describe a text; few, so that rare words count together.
TEXT_FEATURES = 1 << 12


def assemble_ads(records: DataFrame) -> DataFrame:
    """One row per ad with the texts of its kept sections.

    ``records`` has ``record_id, ad_id, section_pos, record``. A section
    delivered more than once counts once. Sections of one type are joined by a
    space in order of their position, unknown ones last, then of their id.
    """
    sections = clean_records(records, extra_cols=["ad_id", "section_pos"]).dropDuplicates(["record_id"])
    fields = tab_fields("record")
    placed = F.struct(F.col("section_pos").isNull().alias("unplaced"), "section_pos", "record_id",
                      F.element_at(fields, -1).alias("type"), fields[0].alias("text"))
    ads = sections.groupBy("ad_id").agg(F.sort_array(F.collect_list(placed)).alias("sections"))

    def text_of(section: str) -> Column:
        own = F.filter("sections", lambda s: s["type"] == section)
        return F.when(F.size(own) > 0, F.array_join(F.transform(own, lambda s: s["text"]), " "))

    return ads.select("ad_id", text_of("societe descriptif").alias("company"),
                      text_of("description").alias("description"), text_of("profil recherche").alias("profile"),
                      F.size("sections").cast("bigint").alias("n_sections"))


def _described(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with the hashed words and neighbouring pairs of words of ``text``."""
    words = F.filter(F.split(normalize_text(text), "[ \t]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(
        a, F.lit(" "), b))
    grams = F.coalesce(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())), F.array().cast("array<string>"))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=TEXT_FEATURES).transform(
        texts.withColumn("grams", grams)).drop("grams")


def classify_sections(labelled: DataFrame, texts: DataFrame, text: str = "text", label: str = "label",
                      sections: Sequence[str] = DEFAULT_SECTIONS) -> DataFrame:
    """``texts`` with the section, ``predicted``, that their wording suggests.

    Naive Bayes over words and pairs of words, fitted to ``labelled`` rows whose ``label``
    is one of ``sections``. A text without letters gets the most common
    section; so does every text if there is nothing to learn from, with the first
    section as the most common one.
    """
    names = F.array(*map(F.lit, sections))
    known = labelled.where(F.col(label).isin(list(sections))).select(
        (F.array_position(names, F.col(label)) - 1).cast("double").alias("section"), text)
    if known.isEmpty():
        return texts.withColumn("predicted", F.lit(sections[0]))
    model = NaiveBayes(labelCol="section", featuresCol="features", predictionCol="found").fit(
        _described(known, text))
    found = model.transform(_described(texts, text))
    return found.select(*texts.columns, names[F.col("found").cast("int")].alias("predicted"))
