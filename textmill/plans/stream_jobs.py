"""Streaming jobs run to completion over a corpus folder's tables.

Each function streams a table's file(s) through the job with an
available-now trigger, into fresh output and checkpoint folders under the
session's work folder, and returns what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.session import fresh_dir
from textmill.sources.tables import read_table
from textmill.streaming import jobs


ADS_BY_WEEK_SQL = """
SELECT date_trunc('week', posted_at)::DATE AS week, board,
       count(DISTINCT ad_id) AS n_ads, count(DISTINCT record_id) AS n_sections
FROM ad_records WHERE fetched_at < date_trunc('week', posted_at) + INTERVAL 21 DAY
GROUP BY ALL"""


def _paths(spark: SparkSession, purpose: str) -> jobs.StreamPaths:
    root = fresh_dir(spark, purpose)
    return jobs.StreamPaths(f"{root}/output", f"{root}/checkpoint")


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def clean_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "clean-stream")
    jobs.clean_records_stream(spark, _table_path(data_dir, "ad_records"), paths)
    return jobs.read_stream_rows(spark, paths.output, jobs.RECORD_SCHEMA)


def clean_records_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "clean-stream-dedup")
    jobs.clean_records_stream(spark, _table_path(data_dir, "ad_records"), paths, dedup=True)
    return jobs.read_stream_rows(spark, paths.output, "record string")


def separate_french_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "language-stream")
    jobs.separate_language_stream(spark, _table_path(data_dir, "ad_lines"),
                                  read_table(spark, data_dir, "lang_profiles"), paths)
    return jobs.read_stream_rows(spark, paths.output, "line_id bigint, key string, line string")


def document_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "frequency-stream")
    jobs.document_frequency_stream(spark, _table_path(data_dir, "ad_lines"), paths)
    return jobs.current_document_frequency(spark, paths.output)


def ads_by_week_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads and sections of each board and posting week, without those that arrived too late."""
    paths = _paths(spark, "weeks-stream")
    jobs.ads_by_week_stream(spark, _table_path(data_dir, "ad_records"), paths)
    return jobs.current_ads_by_week(spark, paths.output)
