"""Cleaning jobs over the ``ad_records`` table of a corpus folder.

Each ``*(spark, data_dir)`` function is a complete job returning its result
as a DataFrame; ``clean_pipeline`` is the batch job that writes text output.
The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import cleaning
from textmill.session import fresh_dir
from textmill.sinks.text_sinks import cleaned_record_lines, write_lines, write_records
from textmill.sources.tables import read_table
from textmill.sources.text_files import RECORD_DELIMITER, read_delimited_records, read_lines

RECORD_COLUMNS = ["record_id", "record"]

# DuckDB: normalised records with their TAB fields, shared by the queries below.
_NORMALIZED_SQL = r"""
WITH n AS (
  SELECT record_id, record AS raw,
         lower(regexp_replace(regexp_replace(record, '\\[nt]', ' ', 'g'),
                              '[^\p{L}\t]+', ' ', 'g')) AS record
  FROM ad_records
), f AS (
  SELECT record_id, raw, record,
         CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, chr(9)), chr(9)) END AS fields
  FROM n
)
"""

NORMALIZE_RECORDS_SQL = _NORMALIZED_SQL + "SELECT record_id, record AS normalized FROM f"

DROP_BLANK_RECORDS_SQL = _NORMALIZED_SQL + """
SELECT record_id, record FROM f
WHERE len(fields) >= 1 AND fields[1] NOT IN ('', ' ')"""

FILTER_SECTIONS_SQL = _NORMALIZED_SQL + """
SELECT record_id, record FROM f
WHERE len(fields) >= 1
  AND fields[len(fields)] IN ('societe descriptif', 'description', 'profil recherche')"""

CLEAN_AD_RECORDS_SQL = _NORMALIZED_SQL + """
SELECT record_id, record FROM f
WHERE len(fields) >= 1 AND fields[1] NOT IN ('', ' ')
  AND fields[len(fields)] IN ('societe descriptif', 'description', 'profil recherche')"""

CLEAN_AD_RECORDS_DEDUP_SQL = f"""
SELECT record, min(record_id) AS first_record_id, count(*) AS copies
FROM ({CLEAN_AD_RECORDS_SQL}) GROUP BY record"""

EXPORT_CLEANED_TEXT_SQL = f"SELECT record AS line FROM ({CLEAN_AD_RECORDS_SQL})"

CLEAN_DELIMITED_TEXT_SQL = f"SELECT record FROM ({CLEAN_AD_RECORDS_SQL})"

CLEANING_REJECTS_SQL = _NORMALIZED_SQL + """
SELECT record_id, raw AS record,
       CASE WHEN len(fields) = 0 THEN 'no_fields'
            WHEN fields[1] IN ('', ' ') THEN 'blank_text'
            ELSE 'section' END AS reason
FROM f
WHERE NOT (len(fields) >= 1 AND fields[1] NOT IN ('', ' ')
           AND fields[len(fields)] IN ('societe descriptif', 'description', 'profil recherche'))"""

RAW_RECORD_FIELDS_SQL = r"""
WITH f AS (
  SELECT record_id,
         CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, chr(9)), chr(9)) END AS fields
  FROM ad_records)
SELECT record_id, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM f"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_records", RECORD_COLUMNS)


def raw_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """TAB fields of every raw record, to inspect structure before cleaning."""
    return cleaning.record_fields(_records(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_records(_records(spark, data_dir))


def drop_blank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_blank_records(_records(spark, data_dir))


def filter_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_sections(_records(spark, data_dir))


def clean_ad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the kept, normalised records as text lines; one row per kept input row."""
    rows = fresh_dir(spark, "cleaned-rows")
    clean_pipeline(spark, _records(spark, data_dir), fresh_dir(spark, "cleaned-records"), rows_path=rows)
    return spark.read.parquet(rows)


def clean_ad_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned record once, with its first id and copy count."""
    rows = fresh_dir(spark, "distinct-rows")
    clean_pipeline(spark, _records(spark, data_dir), fresh_dir(spark, "distinct-records"), dedup=True, rows_path=rows)
    return spark.read.parquet(rows)


def clean_delimited_text(spark: SparkSession, data_dir: str, delimiter: str = RECORD_DELIMITER,
                         min_partitions: int | None = None) -> DataFrame:
    """The cleaning job from text file to text file.

    The raw records are first written as delimited text, the form in which
    crawlers deliver them. These files are read, cleaned and written one
    record a line, and the lines are read back.
    """
    delivered = fresh_dir(spark, "delivered-text")
    (_records(spark, data_dir).where("record IS NOT NULL").select(F.col("record").alias("value"))
     .write.option("lineSep", delimiter).text(delivered))
    out = clean_pipeline(spark, read_delimited_records(spark, delivered, delimiter),
                         fresh_dir(spark, "cleaned-text"))
    return read_lines(spark, out, min_partitions).select(F.col("line").alias("record"))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped raw records with the reason, written to a quarantine folder."""
    rejects = cleaning.cleaning_rejects(_records(spark, data_dir))
    out = fresh_dir(spark, "cleaning-rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def export_cleaned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the cleaning job writes, read back from its text output."""
    out = fresh_dir(spark, "cleaned-text")
    write_records(cleaning.clean_records(_records(spark, data_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def clean_pipeline(spark: SparkSession, records: DataFrame, output_path: str,
                   dedup: bool = False, rejects_path: str | None = None,
                   rows_path: str | None = None) -> str:
    """The batch cleaning job: normalise, select, optionally de-duplicate, write.

    Without ``dedup`` it is one narrow stage (scan, filter, project, write);
    ``dedup`` adds one aggregate on the record string. With ``rows_path`` the
    cleaned rows are also stored there as a table, from which the lines are made.
    """
    cleaned = cleaning.clean_records(records)
    if dedup:
        cleaned = cleaning.dedup_records(cleaned)
    if rows_path:
        cleaned.write.parquet(rows_path)
        cleaned = spark.read.parquet(rows_path)
    write_lines(cleaned_record_lines(cleaned), output_path, "line")
    if rejects_path:
        cleaning.cleaning_rejects(records).write.parquet(rejects_path)
    return output_path


SECTION_LABEL_CENSUS_SQL = r"""
WITH f AS (
  SELECT CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, chr(9)), chr(9)) END AS fields
  FROM ad_records
), l AS (
  SELECT CASE WHEN len(fields) = 0 THEN NULL ELSE fields[len(fields)] END AS raw_label FROM f
)
SELECT raw_label,
       lower(regexp_replace(regexp_replace(raw_label, '\\[nt]', ' ', 'g'), '[^\p{L}\t]+', ' ', 'g'))
         AS normalized_label,
       count(*) AS n_records,
       coalesce(lower(regexp_replace(regexp_replace(raw_label, '\\[nt]', ' ', 'g'), '[^\p{L}\t]+', ' ', 'g'))
                IN ('societe descriptif', 'description', 'profil recherche'), false) AS accepted
FROM l GROUP BY raw_label"""


def section_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw section label with its normalised form, its count and whether
    the cleaner accepts it: the evidence for tuning the accepted sections."""
    return cleaning.section_label_census(_records(spark, data_dir))
