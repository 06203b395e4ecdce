"""The corpus operators applied to the tables of a corpus folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns one row
per document, page or finding. Where a model is trained, part of the documents
is held out from training, by a checksum of the id, so that it can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import (bpe, decontaminate, exact_dedup, filter_audit, html_template, katz, language_id,
                          licences, near_dedup, quality, rank_bpe, vector_codes)
from textmill.operators.joins import broadcast_if_small
from textmill.session import fresh_dir
from textmill.sources.tables import read_table

# A document whose quality score is lower is rejected.
MIN_QUALITY = 0.3


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rank_file() -> str:
    """The same vocabulary as a file of ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with rules learned from four of five labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    rules = quality.fit(documents, labels.where(fold("doc_id", 5) != 0))
    scored = quality.score(documents, rules)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in documents, with how much of them does."""
    return decontaminate.find_benchmark_passages(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]),
        read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stands for its text, through a new digest index."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    marked = exact_dedup.deduplicate(documents, exact_dedup.create_index(spark))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they spell."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = bpe.encode(documents, vocabulary_file(), drop=["text"])
    listed = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
                            .alias("ids_sha256"), "ids")
    return bpe.decode(listed, vocabulary_file(), drop=["ids"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language_id.fit(documents.where(fold("doc_id", 4) != 2))
    return language_id.identify(documents.select("doc_id", "text"), model, drop=("text",)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.find_licences(read_table(spark, data_dir, "documents", ["doc_id", "text"]), drop=["text"])
    base, starts = F.col("phrases.label"), F.col("phrases.word")
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    coverage = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        join(base).alias("base_labels"), join(F.concat(base, F.col("spans.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(coverage).alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return html_template.extract_text(pages, drop=("html",)).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five documents."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = katz.fit(documents.where(fold("doc_id", 5) != 1))
    return katz.score(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def rank_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids by ranks and of the bytes that they spell."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = rank_bpe.encode(documents, rank_file(), drop=["text"])
    listed = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
                            .alias("ids_sha256"), "ids")
    return rank_bpe.decode(listed, rank_file(), drop=["ids"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return filter_audit.audit_orders(filter_audit.filter_cells(documents, labels))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and the error of all with its label."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    books = vector_codes.fit(vectors)
    folder = fresh_dir(spark, "vector-codes")
    vector_codes.encode(vectors, books, drop=("embedding",)).write.parquet(folder)
    coded = spark.read.parquet(folder)
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
