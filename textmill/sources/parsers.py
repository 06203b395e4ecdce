"""Parsers for the line layouts the jobs exchange.

Each parser is a narrow projection over a line table. Malformed lines are
never fatal: a companion ``*_rejects`` function returns them with a reason so
a job can write them to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import split_tokens, tab_fields

def parse_labeled_lines(lines: DataFrame, line_col: str = "line",
                        id_col: str = "line_id") -> DataFrame:
    """Keep lines of exactly two TAB fields: ``text<TAB>label``.

    Returns ``line_id, label, text`` with both fields unchanged.
    """
    f = tab_fields(line_col)
    return (lines.select(F.col(id_col).alias("line_id"), f.alias("_f"))
                 .where(F.size("_f") == 2)
                 .select("line_id", F.col("_f")[1].alias("label"),
                         F.col("_f")[0].alias("text")))


def parse_tagged_lines(lines: DataFrame, line_col: str = "line",
                       id_col: str = "line_id", min_token_length: int = 2) -> DataFrame:
    """Parse ``tag<TAB>text<TAB>label`` lines, ignoring the tag.

    Lines with three or more fields give ``line_id, label, tokens``; tokens are
    the text's single-space pieces of ``min_token_length`` or more characters.
    """
    f = tab_fields(line_col)
    return (lines.select(F.col(id_col).alias("line_id"), f.alias("_f"))
                 .where(F.size("_f") >= 3)
                 .select("line_id", F.col("_f")[2].alias("label"),
                         split_tokens(F.col("_f")[1], min_token_length).alias("tokens")))


def tagged_line_rejects(lines: DataFrame, line_col: str = "line",
                        id_col: str = "line_id") -> DataFrame:
    """Tagged lines with fewer than three fields, set aside unchanged."""
    return (lines.where(F.size(tab_fields(line_col)) < 3)
                 .select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"),
                         F.lit("fields").alias("reason")))


def _classified(lines: DataFrame, line_col: str, id_col: str) -> DataFrame:
    f = tab_fields(line_col)
    staged = lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"),
                          f.alias("_f"))
    staged = staged.withColumn("_head", F.get("_f", 0)).withColumn("_body", F.get("_f", 1))
    staged = staged.withColumn(
        "_body", F.when(F.endswith("_body", F.lit(";")),
                        F.expr("substring(_body, 1, length(_body) - 1)")).otherwise(F.col("_body")))
    doc_id = F.col("_head").try_cast("bigint")
    pieces = F.split("_body", ";", -1)
    doc_ok = F.col("_head").rlike(r"\A-?[0-9]+\z") & doc_id.isNotNull()
    terms_ok = (F.col("_body").rlike(r"\A[0-9]+(;[0-9]+)*\z")
                & F.forall(pieces, lambda p: p.try_cast("int").isNotNull()))
    reason = (F.when(F.size("_f") != 2, F.lit("fields"))
               .when(~doc_ok, F.lit("doc_id"))
               .when(~terms_ok, F.lit("terms")))
    return staged.select("line_id", "line", reason.alias("reason"),
                         doc_id.alias("doc_id"),
                         F.transform(pieces, lambda p: p.try_cast("int")).alias("terms"))


def parse_encoded_corpus(lines: DataFrame, line_col: str = "line",
                         id_col: str = "line_id") -> DataFrame:
    """Parse ``doc_id<TAB>id;id;...`` lines into ``line_id, doc_id, terms``.

    Term order and repeats are kept; one trailing ``;`` is allowed. Invalid
    lines are left out (see :func:`encoded_corpus_rejects`).
    """
    return (_classified(lines, line_col, id_col)
            .where(F.col("reason").isNull())
            .select("line_id", "doc_id", F.col("terms").cast("array<int>").alias("terms")))


def encoded_corpus_rejects(lines: DataFrame, line_col: str = "line",
                           id_col: str = "line_id") -> DataFrame:
    """Lines :func:`parse_encoded_corpus` rejects, with the first failing check."""
    return (_classified(lines, line_col, id_col)
            .where(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))


def parse_term_dictionary(lines: DataFrame, line_col: str = "line",
                          order_col: str = "line_no") -> DataFrame:
    """``term replacement`` lines split at runs of spaces; the last listing wins.

    Further pieces are ignored and lines of fewer than two pieces dropped.
    Returns one row per distinct ``term`` with its ``replacement``.
    """
    pieces = F.split(F.rtrim(F.col(line_col), F.lit(" ")), " +", -1)
    return (lines.select(F.col(order_col).alias("_order"), pieces.alias("_p"))
                 .where(F.size("_p") >= 2)
                 .groupBy(F.col("_p")[0].alias("term"))
                 .agg(F.max_by(F.col("_p")[1], F.col("_order")).alias("replacement")))


def parse_stopwords(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct stop words exactly as stored, untrimmed and case kept."""
    return lines.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
