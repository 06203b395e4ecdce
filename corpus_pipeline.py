"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns their token ids. ``run`` writes
every stage as Parquet and reads it for the next, so that a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from textmill.llm.jobs import MIN_QUALITY, vocabulary_file
from textmill.operators.joins import broadcast_if_small
from textmill.session import fresh_dir
from textmill.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ids are in ``dropped``."""
    return docs.join(broadcast_if_small(dropped.select("doc_id").distinct().checkpoint()),
                     "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = quality.fit(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    scored = quality.score(docs, rules, column="quality_score")
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    marked = exact_dedup.deduplicate(docs, exact_dedup.create_index(spark))
    return marked.where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    classes = near_dedup.near_duplicate_classes(docs)
    return without(docs, classes.where("doc_id != class_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return without(docs, decontaminate.find_benchmark_passages(docs, benchmark))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text decoded from them.

    The ids are written first, so that a core runs one Python worker at a time.
    """
    folder = fresh_dir(spark, "token-ids")
    bpe.encode(docs.select("doc_id", "text"), vocabulary_file(), drop=["text"]).write.parquet(folder)
    encoded = spark.read.parquet(folder)
    return bpe.decode(encoded.withColumn("n_tokens", F.size("ids")), vocabulary_file(), text="text")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the last one's rows."""
    docs, root = read_table(spark, data_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        at = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
