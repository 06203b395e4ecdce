"""N-gram feature and factorisation jobs over ``ad_lines`` (and ``ad_records``).

The chain is: labelled lines -> tokens -> character grams -> document
frequency -> pruned, numbered vocabulary -> per-line count vectors ->
contiguous row ids -> coordinate matrix -> ALS factors, plus text exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import features as feat
from textmill.operators import sketches
from textmill.operators.cleaning import clean_records
from textmill.operators.factorization import als_factorize as _als, als_fit_error as _fit_error
from textmill.operators.ids import assign_contiguous_ids
from textmill.operators.layout import spread_if_small
from textmill.operators.neighbours import nearest_factors
from textmill.session import fresh_dir
from textmill.sinks import text_sinks
from textmill.sources.parsers import parse_labeled_lines as _parse_labeled
from textmill.sources.tables import read_table

DEFAULT_RANK = 4
DEFAULT_ITERATIONS = 5
DEFAULT_SEED = 7

# DuckDB: labelled lines and their grams, shared by the queries below.
_PARSED_SQL = r"""
WITH f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
  FROM ad_lines
), parsed AS (
  SELECT line_id, fields[2] AS label, fields[1] AS text FROM f WHERE len(fields) = 2
), toks AS (
  SELECT line_id, label, list_filter(string_split(text, ' '), lambda x: x <> '') AS tokens
  FROM parsed
), grams AS (
  SELECT line_id, label,
         flatten(list_transform(list_filter(tokens, lambda w: length(w) >= 3),
           lambda w: flatten(list_transform(range(3, least(length(w), 10) + 1),
             lambda n: list_transform(range(1, length(w) - n + 2),
               lambda s: substring(w, s, n)))))) AS grams
  FROM toks
), dfreq AS (
  SELECT term, count(*) AS df
  FROM (SELECT DISTINCT line_id, unnest(grams) AS term FROM grams)
  GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY df, term) - 1 AS INTEGER) AS term_id, term, df
  FROM dfreq WHERE df > 1000 AND df < 1000000
), docs AS (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_id, line_id, label FROM parsed
), cells AS (
  SELECT g.line_id, v.term_id, count(*) AS tf
  FROM (SELECT line_id, unnest(grams) AS term FROM grams) g JOIN vocab v USING (term)
  GROUP BY g.line_id, v.term_id
)
"""

PARSE_LABELED_LINES_SQL = _PARSED_SQL + "SELECT line_id, label, text FROM parsed"
TOKENIZE_LINES_SQL = _PARSED_SQL + "SELECT line_id, label, tokens FROM toks"
CHAR_NGRAMS_SQL = _PARSED_SQL + "SELECT line_id, label, grams FROM grams"
DOCUMENT_FREQUENCY_SQL = _PARSED_SQL + "SELECT term, df FROM dfreq"
PRUNE_VOCABULARY_SQL = _PARSED_SQL + "SELECT term, df FROM dfreq WHERE df > 1000 AND df < 1000000"
INDEX_VOCABULARY_SQL = _PARSED_SQL + "SELECT term_id, term, df FROM vocab"
INDEX_DOCUMENTS_SQL = _PARSED_SQL + "SELECT row_id, line_id, label FROM docs"
ROW_LABELS_SQL = _PARSED_SQL + "SELECT row_id, label FROM docs"
COORDINATE_MATRIX_SQL = _PARSED_SQL + """
SELECT d.row_id, c.term_id, c.tf FROM cells c JOIN docs d USING (line_id)"""
TERM_COUNT_VECTORS_SQL = _PARSED_SQL + """
SELECT p.line_id, p.label,
       coalesce(list_sort(v.vector), []::STRUCT(term_id INTEGER, tf BIGINT)[]) AS vector
FROM parsed p LEFT JOIN (
  SELECT line_id, list({'term_id': term_id, 'tf': tf}) AS vector FROM cells GROUP BY line_id
) v USING (line_id)"""
ENCODE_TERMS_SQL = _PARSED_SQL + """
SELECT g.line_id,
       coalesce(list_transform(list_filter(list_transform(g.grams, lambda t: map_extract(m.vm, t)[1]),
                lambda x: x IS NOT NULL), lambda x: CAST(x AS INTEGER)), []::INTEGER[]) AS term_ids
FROM grams g, (SELECT map(list(term), list(term_id)) AS vm FROM vocab) m"""
EXPORT_MATRIX_TEXT_SQL = _PARSED_SQL + """
SELECT '((' || d.row_id || ',' || c.term_id || '),' || c.tf || ')' AS text
FROM cells c JOIN docs d USING (line_id)"""
EXPORT_LABELS_TEXT_SQL = _PARSED_SQL + "SELECT '(' || row_id || ',' || label || ')' AS text FROM docs"
EXPORT_VOCABULARY_TEXT_SQL = _PARSED_SQL + """
SELECT CAST(term_id AS BIGINT) AS line_no, term || chr(9) || df AS text FROM vocab"""

RECORDS_TO_VOCABULARY_SQL = r"""
WITH n AS (
  SELECT record_id,
         lower(regexp_replace(regexp_replace(record, '\\[nt]', ' ', 'g'),
                              '[^\p{L}\t]+', ' ', 'g')) AS record
  FROM ad_records
), f AS (
  SELECT record_id,
         CASE WHEN record = '' THEN ['']
              WHEN rtrim(record, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(record, chr(9)), chr(9)) END AS fields
  FROM n
), kept AS (
  SELECT row_number() OVER () AS k, fields FROM f
  WHERE len(fields) >= 1 AND fields[1] NOT IN ('', ' ')
    AND fields[len(fields)] IN ('societe descriptif', 'description', 'profil recherche')
), grams AS (
  SELECT k, flatten(list_transform(
           list_filter(string_split(fields[1], ' '), lambda w: length(w) >= 3),
           lambda w: flatten(list_transform(range(3, least(length(w), 10) + 1),
             lambda n: list_transform(range(1, length(w) - n + 2),
               lambda s: substring(w, s, n)))))) AS grams
  FROM kept WHERE len(fields) = 2
), dfreq AS (
  SELECT term, count(*) AS df FROM (SELECT DISTINCT k, unnest(grams) AS term FROM grams) GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY df, term) - 1 AS INTEGER) AS term_id, term, df
FROM dfreq WHERE df > 1000 AND df < 1000000"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_if_small(read_table(spark, data_dir, "ad_lines", ["line_id", "line"]), "line_id")


def parse_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exactly two TAB fields as ``line_id, label, text``."""
    return _parse_labeled(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tokenize(parse_labeled_lines(spark, data_dir))


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.line_ngrams(parse_labeled_lines(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.document_frequency(parse_labeled_lines(spark, data_dir))


def prune_vocabulary(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                     max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    return feat.prune_vocabulary(document_frequency(spark, data_dir), min_df, max_df)


def index_vocabulary(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                     max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    return feat.index_vocabulary(prune_vocabulary(spark, data_dir, min_df, max_df))


@dataclass
class NgramMatrix:
    """The intermediate tables of the factorisation job, built once."""

    parsed: DataFrame
    vocabulary: DataFrame
    doc_index: DataFrame
    cells_by_line: DataFrame
    cells: DataFrame


def build_ngram_matrix(parsed: DataFrame, min_df: int = feat.DEFAULT_MIN_DF,
                       max_df: int = feat.DEFAULT_MAX_DF) -> NgramMatrix:
    """Vocabulary, row ids and matrix cells of labelled lines.

    The vocabulary and the row index are checkpointed by the id assignment.
    The cells are not kept: a job that reads them more than once does that
    with :func:`_kept`.
    """
    vocabulary = feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(parsed),
                                                             min_df, max_df))
    doc_index = feat.index_documents(parsed)
    docs = parsed.join(doc_index.select("line_id", "row_id"), "line_id")
    cells_by_line = feat.term_cells(docs, vocabulary, ["line_id", "row_id"])
    cells = cells_by_line.select("row_id", "term_id", "tf")
    return NgramMatrix(parsed, vocabulary, doc_index, cells_by_line, cells)


def _kept(cells: DataFrame) -> DataFrame:
    """The cells on disk, for jobs such as ALS that read them several times."""
    return cells.persist(StorageLevel.DISK_ONLY)


def _matrix(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
            max_df: int = feat.DEFAULT_MAX_DF) -> NgramMatrix:
    return build_ngram_matrix(parse_labeled_lines(spark, data_dir), min_df, max_df)


def encode_terms(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                 max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    parsed = parse_labeled_lines(spark, data_dir)
    vocabulary = feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(parsed),
                                                             min_df, max_df))
    return feat.encode_terms(parsed, vocabulary)


def term_count_vectors(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                       max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    parsed = parse_labeled_lines(spark, data_dir)
    vocabulary = feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(parsed),
                                                             min_df, max_df))
    return feat.term_count_vectors(parsed, vocabulary)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.index_documents(parse_labeled_lines(spark, data_dir))


def row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.row_labels(index_documents(spark, data_dir))


def coordinate_matrix(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                      max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    return _matrix(spark, data_dir, min_df, max_df).cells


def export_matrix_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix cell lines, written to a folder and read back."""
    out = fresh_dir(spark, "matrix")
    text_sinks.write_coordinate_matrix(coordinate_matrix(spark, data_dir), out)
    return spark.read.text(out).select(F.col("value").alias("text"))


def export_labels_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-label lines, written to a folder and read back."""
    out = fresh_dir(spark, "labels")
    text_sinks.write_labels(row_labels(spark, data_dir), out)
    return spark.read.text(out).select(F.col("value").alias("text"))


def export_vocabulary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary file, written in id order and read back with line numbers."""
    out = fresh_dir(spark, "vocabulary")
    text_sinks.write_vocabulary(index_vocabulary(spark, data_dir), out)
    return read_numbered_lines(spark, out)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their zero-based position across the files."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("text"))
    numbered = assign_contiguous_ids(lines, ["_file", "_block", "_seq"], "line_no")
    return numbered.select("line_no", "text")


def als_factorize(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                  iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    return _als(_kept(coordinate_matrix(spark, data_dir)), rank, iterations, seed=seed)


def als_fit_error(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                  iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    cells = _kept(coordinate_matrix(spark, data_dir))
    return _fit_error(cells, _als(cells, rank, iterations, seed=seed))


def factor_neighbours(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                      iterations: int = DEFAULT_ITERATIONS, top_k: int = 10) -> DataFrame:
    """The most similar documents of every document and terms of every term, by their factors."""
    out = fresh_dir(spark, "factors")
    als_factorize(spark, data_dir, rank, iterations).write.partitionBy("side").parquet(out)
    factors = spark.read.schema("id int, features array<float>, side string").parquet(out)
    sides = [nearest_factors(factors.where(F.col("side") == side).drop("side"), top_k).select(
        F.lit(side).alias("side"), "id", "features", "neighbours") for side in ("document", "term")]
    return sides[0].unionByName(sides[1])


def export_factors_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor lines, written to separate document and term folders and read back."""
    prefix = fresh_dir(spark, "factors")
    paths = text_sinks.write_factors(als_factorize(spark, data_dir), prefix)
    parts = [spark.read.text(p).select(F.lit(side).alias("side"), F.col("value").alias("text"))
             for side, p in paths.items()]
    return parts[0].unionByName(parts[1])


def factorization_pipeline(spark: SparkSession, lines: DataFrame, output_root: str,
                           rank: int = DEFAULT_RANK, iterations: int = DEFAULT_ITERATIONS,
                           min_df: int = feat.DEFAULT_MIN_DF, max_df: int = feat.DEFAULT_MAX_DF,
                           seed: int = DEFAULT_SEED) -> tuple[NgramMatrix, DataFrame]:
    """The featurise-and-factorise job: writes factors, matrix, labels, vocabulary.

    Outputs go under ``output_root``: ``factors_document``, ``factors_term``,
    ``matrix``, ``labels`` and ``vocabulary``. Returns the tables and factors.
    """
    m = build_ngram_matrix(_parse_labeled(lines), min_df, max_df)
    cells = _kept(m.cells)
    factors = _als(cells, rank, iterations, seed=seed).persist()
    text_sinks.write_factors(factors, f"{output_root}/factors")
    text_sinks.write_coordinate_matrix(cells, f"{output_root}/matrix")
    text_sinks.write_labels(feat.row_labels(m.doc_index), f"{output_root}/labels")
    text_sinks.write_vocabulary(m.vocabulary, f"{output_root}/vocabulary")
    return m, factors


def ngram_als_factorization(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                            iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Runs the whole job into a fresh folder and returns the factors."""
    out = fresh_dir(spark, "factorization")
    _, factors = factorization_pipeline(spark, _lines(spark, data_dir), out, rank, iterations)
    return factors


def records_to_vocabulary(spark: SparkSession, data_dir: str, min_df: int = feat.DEFAULT_MIN_DF,
                          max_df: int = feat.DEFAULT_MAX_DF) -> DataFrame:
    """Clean raw ad sections, then build the gram vocabulary of the cleaned records.

    Kept records (repeats included) of exactly two fields are the documents.
    """
    records = spread_if_small(read_table(spark, data_dir, "ad_records", ["record_id", "record"]), "record_id")
    cleaned = clean_records(records).select(F.col("record_id").alias("line_id"),
                                            F.col("record").alias("line"))
    parsed = _parse_labeled(cleaned)
    return feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(parsed),
                                                       min_df, max_df))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent grams (df >= 1% of lines) with their document frequency."""
    return sketches.approx_document_frequency(parse_labeled_lines(spark, data_dir))


def approx_distinct_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct grams per section label."""
    return sketches.approx_distinct_grams(parse_labeled_lines(spark, data_dir))
