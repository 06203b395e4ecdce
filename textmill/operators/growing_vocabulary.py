"""A stored vocabulary to which batches of documents add terms, so that encoded corpora stay valid.

The folder of a vocabulary holds, for every batch, the number of its documents
with each token (``counts``), the terms that it added (``terms``) and its
encoded documents (``corpus``). What a batch writes depends on itself and on
earlier batches alone: one that is run again, also after a crash, writes the
same. Many batches can be added at once, each as if it came by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.operators.corpus import DEFAULT_MIN_DF
from textmill.operators.ids import assign_contiguous_ids
from textmill.operators.joins import broadcast_if_small
from textmill.session import finished_folders

TERMS = "term_id int, token string, batch date"
COUNTS = "token string, df bigint, batch date"


def _by_batch(rows: DataFrame):
    """A writer that replaces the batches of ``rows`` and leaves others alone."""
    return rows.write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic")


def add_batches(documents: DataFrame, folder: str, min_df: int = DEFAULT_MIN_DF) -> None:
    """Count ``documents`` (``line_id, tokens, batch``), add new terms and encode them as ``line_id<TAB>id;id;...``.

    A token becomes a term in the first batch (a date) with which ``min_df``
    documents hold it. The new terms of a batch get the next free ids by
    ascending number of those documents, then in code-point order. New batches
    must not be older than stored ones. ``documents`` is read several times.
    """
    spark = documents.sparkSession
    span = documents.agg(F.min("batch").alias("first"), F.max("batch").alias("last")).collect()[0]
    if span["first"] is None:
        return
    held = documents.select("batch", F.explode(F.array_distinct("tokens")).alias("token"))
    _by_batch(held.groupBy("token", "batch").agg(F.count("*").alias("df")).select("token", "df", "batch")).parquet(
        f"{folder}/counts")
    known = spark.createDataFrame([], TERMS)
    if "terms" in finished_folders(spark, folder):
        known = spark.read.schema(TERMS).parquet(f"{folder}/terms").where(F.col("batch") < span["first"])
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts").where(F.col("batch") <= span["last"])
    so_far = F.sum("df").over(Window.partitionBy("token").orderBy("batch"))
    reached = counts.join(known.select("token"), "token", "left_anti").withColumn("so_far", so_far).where(
        F.col("so_far") >= min_df).groupBy("token").agg(F.min("batch").alias("batch"), F.min("so_far").alias("so_far"))
    new = assign_contiguous_ids(reached, ["batch", "so_far", "token"], "place")
    _by_batch(new.select((F.col("place") + known.count()).cast("int").alias("term_id"), "token", "batch")).parquet(
        f"{folder}/terms")

    terms = spark.read.schema(TERMS).parquet(f"{folder}/terms").withColumnRenamed("batch", "added")
    tokens = documents.select("line_id", "batch", F.posexplode_outer("tokens").alias("pos", "token"))
    own = F.when(F.col("added") <= F.col("batch"), F.struct("pos", "term_id"))
    lines = tokens.join(broadcast_if_small(terms), "token", "left").groupBy("line_id", "batch").agg(
        F.sort_array(F.collect_list(own)).alias("ids"))
    text = F.concat_ws("\t", F.col("line_id").cast("string"),
                       F.array_join(F.transform("ids", lambda i: i["term_id"].cast("string")), ";"))
    _by_batch(lines.select(text.alias("value"), "batch")).text(f"{folder}/corpus")


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``term_id, term, added, df``: every term with its batch and the documents of all batches that hold it."""
    terms = spark.read.schema(TERMS).parquet(f"{folder}/terms")
    df = spark.read.schema(COUNTS).parquet(f"{folder}/counts").groupBy("token").agg(F.sum("df").alias("df"))
    return df.join(broadcast_if_small(terms), "token").select(
        "term_id", F.col("token").alias("term"), F.col("batch").alias("added"), "df")
