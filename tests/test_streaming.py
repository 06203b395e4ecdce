import shutil

import pyarrow.parquet as pq
import pytest
from helpers import assert_same, duck, rows_of

from textmill.operators import cleaning
from textmill.operators import language as lang_ops
from textmill.operators.features import document_frequency
from textmill.plans import stream_jobs
from textmill.sources.parsers import parse_labeled_lines
from textmill.streaming import jobs


def _split(src: str, out_dir, parts: int):
    """Write a table as ``parts`` files, to be delivered one after another."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture()
def arriving(tmp_path):
    """A source folder that receives files while a stream is stopped."""
    source = tmp_path / "source"
    source.mkdir()
    return source


def _paths(tmp_path):
    return jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))


def _deliver(staged, source, names):
    for path in staged:
        if path.name in names:
            shutil.copy(path, source / path.name)


def test_clean_stream_restarts_exactly(spark, sf_small, tmp_path, arriving):
    staging = tmp_path / "staging"
    staging.mkdir()
    staged = _split(f"{sf_small}/ad_records.parquet", staging, 3)
    paths = _paths(tmp_path)
    _deliver(staged, arriving, {"part-000.parquet"})
    jobs.clean_records_stream(spark, str(arriving), paths)
    first = jobs.read_stream_rows(spark, paths.output, jobs.RECORD_SCHEMA).count()
    _deliver(staged, arriving, {"part-001.parquet", "part-002.parquet"})
    jobs.clean_records_stream(spark, str(arriving), paths)
    got = jobs.read_stream_rows(spark, paths.output, jobs.RECORD_SCHEMA)
    want = cleaning.clean_records(spark.read.parquet(f"{sf_small}/ad_records.parquet").select("record_id", "record"))
    assert 0 < first < got.count()
    assert rows_of(got) == rows_of(want)
    texts = spark.read.text(f"{paths.output}/text").count()
    assert texts == got.count()


def test_dedup_stream_emits_each_record_once(spark, sf_small, tmp_path, arriving):
    staging = tmp_path / "staging"
    staging.mkdir()
    staged = _split(f"{sf_small}/ad_records.parquet", staging, 2)
    paths = _paths(tmp_path)
    _deliver(staged, arriving, {"part-000.parquet"})
    jobs.clean_records_stream(spark, str(arriving), paths, dedup=True)
    _deliver(staged, arriving, {"part-001.parquet"})
    jobs.clean_records_stream(spark, str(arriving), paths, dedup=True)
    got = jobs.read_stream_rows(spark, paths.output, "record string")
    raw = spark.read.parquet(f"{sf_small}/ad_records.parquet").select("record_id", "record")
    want = cleaning.dedup_records(cleaning.clean_records(raw)).select("record")
    assert rows_of(got) == rows_of(want)


def test_language_stream_matches_batch(spark, sf_small, tmp_path, arriving):
    _split(f"{sf_small}/ad_lines.parquet", arriving, 2)
    profiles = spark.read.parquet(f"{sf_small}/lang_profiles.parquet")
    paths = _paths(tmp_path)
    jobs.separate_language_stream(spark, str(arriving), profiles, paths)
    got = jobs.read_stream_rows(spark, paths.output, "line_id bigint, key string, line string")
    lines = spark.read.parquet(f"{sf_small}/ad_lines.parquet").select("line_id", "line")
    detected = lang_ops.detect_language(lines, lang_ops.explode_language_profiles(profiles), "line")
    want = lang_ops.separate_language(detected).select("line_id", "key", "line")
    assert rows_of(got) == rows_of(want)


def test_frequency_stream_counts_each_line_once(spark, sf_small, tmp_path, arriving):
    staging = tmp_path / "staging"
    staging.mkdir()
    staged = _split(f"{sf_small}/ad_lines.parquet", staging, 3)
    paths = _paths(tmp_path)
    _deliver(staged, arriving, {"part-000.parquet", "part-001.parquet"})
    jobs.document_frequency_stream(spark, str(arriving), paths)
    jobs.document_frequency_stream(spark, str(arriving), paths)
    _deliver(staged, arriving, {"part-002.parquet"})
    jobs.document_frequency_stream(spark, str(arriving), paths)
    got = jobs.current_document_frequency(spark, paths.output)
    lines = spark.read.parquet(f"{sf_small}/ad_lines.parquet").select("line_id", "line")
    assert rows_of(got) == rows_of(document_frequency(parse_labeled_lines(lines)))


def test_ads_by_week_equal_one_count_over_all(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        assert_same(stream_jobs.ads_by_week_stream(spark, data_dir), duck(data_dir), stream_jobs.ADS_BY_WEEK_SQL)


def test_late_sections_are_set_aside_and_restarts_count_once(spark, sf_small, tmp_path):
    source, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    records = spark.read.parquet(f"{sf_small}/ad_records.parquet")
    # Two deliveries with a restart between them; the second repeats part of the first.
    records.where("record_id % 3 != 0").coalesce(1).write.mode("append").parquet(source)
    jobs.ads_by_week_stream(spark, source, paths)
    records.where("record_id % 3 != 1").coalesce(1).write.mode("append").parquet(source)
    jobs.ads_by_week_stream(spark, source, paths)
    assert_same(jobs.current_ads_by_week(spark, paths.output), duck(sf_small), stream_jobs.ADS_BY_WEEK_SQL)
    late = spark.read.parquet(f"{paths.output}/late").select("record_id").distinct().count()
    stored = spark.read.parquet(f"{paths.output}/sections").select("record_id").distinct().count()
    assert late > 0 and late + stored == records.select("record_id").distinct().count()
