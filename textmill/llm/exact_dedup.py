"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
the SHA-256 digest. A new batch is reduced to one row per digest, the digests
that the index lacks are found by a sort-merge anti-join and appended, and
each row then looks up which row stands for its text. Everything runs as
built-in DataFrame operations.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.batches import others, quoted
from textmill.llm.joins import attach_by_key
from textmill.session import fresh_dir

MARKS = ["text_sha256", "keep_id", "group_size", "kept"]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """Hexadecimal SHA-256 of the text without regard to the case of A-Z; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def create_index(spark: SparkSession, name: str | None = None, path: str | None = None,
                 buckets: int = 64) -> str:
    """Create an empty digest index and return its table name.

    ``path`` is a folder that all executors reach; without it the index lives
    in a new folder under the session's checkpoint folder. Choose ``buckets``
    so that one bucket of the final index fits a task (about 100 bytes a text).
    """
    name = name or f"text_digests_{uuid.uuid4().hex[:12]}"
    empty = spark.createDataFrame([], "text_sha256 string, keep_id bigint, batch string")
    _append(empty, name, path or fresh_dir(spark, "digests"), buckets)
    return name


def _append(rows: DataFrame, name: str, path: str, buckets: int) -> None:
    (rows.repartition(buckets, "text_sha256").write.mode("append").option("path", path)
     .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(name))


def _layout(spark: SparkSession, name: str) -> tuple[str, int]:
    """Where the index lies and how many buckets it has."""
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    return described["Location"], int(described["Num Buckets"])


def deduplicate(df: DataFrame, index: str, doc_id: str = "doc_id", text: str = "text",
                batch_name: str | None = None) -> DataFrame:
    """Mark each row of a batch as kept or as a copy, and add new texts to ``index``.

    Adds ``text_sha256``, ``keep_id`` (the row that stands for the text: the
    largest id of the batch that brought it), ``group_size`` (this batch's
    rows with the text) and ``kept``; columns of these names are replaced. A
    text that an earlier batch brought is not kept again, and of repeated rows
    with one id a single row is. Null texts equal empty ones. A row without an
    id is kept only when no row with an id has its text.

    The index learns a batch's texts before the caller has stored the result.
    Name the batch by ``batch_name``, such as its date or folder, so that it can
    be run again after a failure: the texts that a batch of this name brought are
    new to it once more. The batch must then have its rows of the first run.
    """
    spark, batch_name = df.sparkSession, batch_name or uuid.uuid4().hex
    rows = df.select(*[F.col(quoted(c)) for c in others(df, MARKS)])
    rows = rows.withColumn("text_sha256", text_digest(F.col(quoted(text))))
    at = fresh_dir(spark, "batch-digests")
    rows.groupBy("text_sha256").agg(
        F.max(quoted(doc_id)).cast("bigint").alias("batch_id"),
        F.count("*").alias("group_size")).write.parquet(at)
    batch = spark.read.parquet(at)
    total = batch.agg(F.sum("group_size")).collect()[0][0] or 0

    fresh = batch.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    _append(fresh.select("text_sha256", F.col("batch_id").alias("keep_id"),
                         F.lit(batch_name).alias("batch")), index, *_layout(spark, index))
    spark.catalog.refreshTable(index)

    groups = batch.join(spark.table(index).hint("merge"), "text_sha256").select(
        "text_sha256", "keep_id", "group_size", (F.col("batch") == batch_name).alias("is_new"))
    number = F.col(quoted(doc_id)).cast("bigint")
    marked = attach_by_key(rows, groups, "text_sha256", "group_size",
                           F.coalesce(number, F.lit(-1)), total)
    stands = F.col("is_new") & number.eqNullSafe(F.col("keep_id"))
    repeats = Window.partitionBy("join_key", "text_sha256", stands).orderBy(F.lit(1))
    marked = marked.withColumn("kept", stands & (F.row_number().over(repeats) == 1))
    return marked.select(*[F.col(quoted(c)) for c in others(df, MARKS)], *MARKS)
