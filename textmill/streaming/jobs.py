"""Streaming versions of the cleaning, separation and frequency jobs.

Each job reads appended Parquet files with ``readStream``, checkpoints its
offsets (and state, where it keeps any) in a checkpoint folder, and writes
each micro-batch from ``foreachBatch`` into a folder named by the batch id
with overwrite semantics. A batch replayed after a failure therefore rewrites
the same folder: restarts neither lose nor repeat rows.

* cleaning: stateless; late rows are never dropped for lateness.
* de-duplicated cleaning: ``dropDuplicates`` on the record without a
  watermark, so the set of emitted records lives in checkpointed state for
  the life of the stream (use the RocksDB state store at scale). Each Arrow
  batch is first de-duplicated inside its task, so a record repeated across
  a large share of a micro-batch reaches the shuffle at most once per batch.
* language separation: each micro-batch runs the batch detector against the
  profile table validated once at start.
* ads by week: each micro-batch stores the distinct sections that are on time
  and sets the others aside; a count over the store is right at any moment.
* document frequency: a streaming aggregation in update mode; the batch
  folders hold each term's latest count, and the current table is the
  latest row per term.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.text import TAB
from textmill.operators import cleaning
from textmill.operators import language as lang_ops
from textmill.operators.features import distinct_line_grams
from textmill.session import ship_library
from textmill.sources.parsers import parse_labeled_lines

RECORD_SCHEMA = "record_id bigint, record string"
LINE_SCHEMA = "line_id bigint, line string"
DELIVERY_SCHEMA = "record_id bigint, ad_id bigint, board string, posted_at timestamp, fetched_at timestamp"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def _source(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """Stream the files of a table: a folder of parts, or one file in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def distinct_within_batches(batches):
    """``mapInArrow`` body: the distinct ``record`` values of each Arrow batch."""
    for rb in batches:
        if rb.num_rows:
            table = pa.Table.from_batches([rb]).group_by("record").aggregate([])
            yield from table.to_batches()


def _run(stream: DataFrame, paths: StreamPaths, handler, output_mode: str = "append",
         available_now: bool = True, query_name: str | None = None):
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(handler))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_dir(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/batch={batch_id:09d}"


def clean_records_stream(spark: SparkSession, source_path: str, paths: StreamPaths,
                         dedup: bool = False, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Clean raw ad sections as they arrive; append kept records as text lines.

    Writes ``<output>/text/batch=N`` (one normalised record per line) and
    ``<output>/rows/batch=N`` (``record_id, record``). With ``dedup`` each
    distinct record is emitted once over the whole stream (``rows`` then
    holds ``record`` only).
    """
    cleaned = cleaning.clean_records(_source(spark, source_path, RECORD_SCHEMA, files_per_trigger))
    if dedup:
        ship_library(spark)
        local = cleaned.select("record").mapInArrow(distinct_within_batches, "record string")
        cleaned = local.dropDuplicates(["record"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(F.col("record").alias("value")).write.mode("overwrite").text(
            _batch_dir(paths.output, "text", batch_id))
        batch.write.mode("overwrite").parquet(_batch_dir(paths.output, "rows", batch_id))
        batch.unpersist()

    return _run(cleaned, paths, handle, available_now=available_now)


def separate_language_stream(spark: SparkSession, source_path: str, profiles: DataFrame,
                             paths: StreamPaths, target: str = "fr",
                             files_per_trigger: int | None = None, available_now: bool = True):
    """Language separation over arriving lines.

    Profiles are validated and turned into their score table once at start; each
    micro-batch writes ``key<TAB>line`` text to ``<output>/<target>/batch=N``
    and ``line_id, key, line`` rows to ``<output>/rows/batch=N``.
    """
    scores = lang_ops.gram_scores(lang_ops.explode_language_profiles(profiles))
    lines = _source(spark, source_path, LINE_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        detected = lang_ops.detect_language(batch, scores, "line")
        kept = lang_ops.separate_language(detected, target).select("line_id", "key", "line").persist()
        kept.select(F.concat_ws(TAB, "key", "line").alias("value")).write.mode("overwrite").text(
            _batch_dir(paths.output, target, batch_id))
        kept.write.mode("overwrite").parquet(_batch_dir(paths.output, "rows", batch_id))
        kept.unpersist()

    return _run(lines, paths, handle, available_now=available_now)


def document_frequency_stream(spark: SparkSession, source_path: str, paths: StreamPaths,
                              files_per_trigger: int | None = None, available_now: bool = True):
    """Running gram document frequencies of arriving labelled lines.

    The counts live in the query's checkpointed state; every batch writes the
    terms it changed to ``<output>/updates/batch=N``. Read the current table
    with :func:`current_document_frequency`.
    """
    parsed = parse_labeled_lines(_source(spark, source_path, LINE_SCHEMA, files_per_trigger))
    counts = (parsed.select(F.explode(distinct_line_grams(F.col("text"))).alias("term"))
                    .groupBy("term").agg(F.count(F.lit(1)).alias("df")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(paths.output, "updates", batch_id))

    return _run(counts, paths, handle, output_mode="update", available_now=available_now)


def current_document_frequency(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every term written by :func:`document_frequency_stream`."""
    updates = spark.read.parquet(f"{output}/updates")
    return updates.groupBy("term").agg(F.max_by("df", "batch").alias("df"))


def ads_by_week_stream(spark: SparkSession, source_path: str, paths: StreamPaths, grace_days: int = 14,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Sort arriving ad sections into posting weeks; set aside what comes too late.

    A section is on time if it was fetched at most ``grace_days`` after the end
    of its week, whatever the order of arrival. On-time sections go to
    ``<output>/sections/batch=N``, once a batch; late ones and those without a
    posting time go unchanged to ``<output>/late/batch=N``. Read the counts
    with :func:`current_ads_by_week`.
    """
    week = F.date_trunc("week", "posted_at")
    on_time = F.coalesce(F.col("fetched_at") < week + F.make_dt_interval(F.lit(7 + grace_days)), F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(on_time).select(week.cast("date").alias("week"), "board", "ad_id", "record_id").distinct(
        ).write.mode("overwrite").parquet(_batch_dir(paths.output, "sections", batch_id))
        batch.where(~on_time).write.mode("overwrite").parquet(_batch_dir(paths.output, "late", batch_id))

    return _run(_source(spark, source_path, DELIVERY_SCHEMA, files_per_trigger), paths, handle,
                available_now=available_now)


def current_ads_by_week(spark: SparkSession, output: str) -> DataFrame:
    """``week, board, n_ads, n_sections`` of all sections stored so far; repeated deliveries count once."""
    sections = spark.read.schema("week date, board string, ad_id bigint, record_id bigint").parquet(f"{output}/sections")
    return sections.groupBy("week", "board").agg(
        F.count_distinct("ad_id").alias("n_ads"), F.count_distinct("record_id").alias("n_sections"))


def read_stream_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows a streaming job has written to ``<output>/rows``."""
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(f"{output}/rows").select(*columns)
