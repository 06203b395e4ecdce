"""Character n-gram features: tokens, grams, vocabulary and count vectors.

Grams are generated inside each row with higher-order functions, so a line's
grams never leave its task until they are aggregated: document frequency
explodes each line's *distinct* grams and counts them with a map-side
combined hash aggregate. To encode lines, the vocabulary is joined once to the
distinct words, and the lines' words to that table. Lines are
hash-partitioned by id once, so the per-line aggregates and the joins back
to the lines run without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import char_ngrams, split_tokens
from textmill.operators.ids import assign_contiguous_ids
from textmill.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from textmill.operators.layout import cluster_by_key
from textmill.session import ensure_checkpoint_dir

# Document-frequency bounds of the vocabulary; both are strict.
DEFAULT_MIN_DF = 1000
DEFAULT_MAX_DF = 1000000
MIN_GRAM = 3
MAX_GRAM = 10
INT32_MAX = 2**31 - 1


def tokenize(parsed: DataFrame, text_col: str = "text") -> DataFrame:
    """``line_id, label, tokens``: the text split at single spaces."""
    return parsed.select("line_id", "label", split_tokens(text_col).alias("tokens"))


def line_ngrams(parsed: DataFrame, text_col: str = "text", min_n: int = MIN_GRAM,
                max_n: int = MAX_GRAM) -> DataFrame:
    """``line_id, label, grams``: every within-word gram, in order, repeats kept."""
    grams = char_ngrams(split_tokens(text_col), min_n, max_n)
    return parsed.select("line_id", "label", grams.alias("grams"))


def distinct_line_grams(text, min_n: int = MIN_GRAM, max_n: int = MAX_GRAM):
    """The distinct grams of a text, from its distinct tokens."""
    return F.array_distinct(char_ngrams(F.array_distinct(split_tokens(text)), min_n, max_n))


def document_frequency(parsed: DataFrame, text_col: str = "text", min_n: int = MIN_GRAM,
                       max_n: int = MAX_GRAM) -> DataFrame:
    """``term, df``: the number of lines holding each gram at least once."""
    grams = parsed.select(F.explode(distinct_line_grams(F.col(text_col), min_n, max_n)).alias("term"))
    return grams.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def prune_vocabulary(frequencies: DataFrame, min_df: int = DEFAULT_MIN_DF,
                     max_df: int = DEFAULT_MAX_DF) -> DataFrame:
    """Terms with ``min_df < df < max_df`` (both bounds strict)."""
    return frequencies.where((F.col("df") > min_df) & (F.col("df") < max_df))


def index_vocabulary(pruned: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``term_id, term, df`` numbered from 0 by ascending df, ties by term.

    Strings compare in UTF-8 byte order, which is code-point order.
    """
    indexed = assign_contiguous_ids(pruned.select("term", "df"), ["df", "term"], "_id",
                                    num_partitions)
    return indexed.select(_checked_int(F.col("_id"), "term id").alias("term_id"), "term", "df")


def _checked_int(c, what: str):
    return F.when(c <= INT32_MAX, c.cast("int")).otherwise(
        F.raise_error(F.lit(f"{what} does not fit in 32 bits")))


def index_documents(parsed: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``row_id, line_id, label``: contiguous row ids in ascending line id order."""
    return assign_contiguous_ids(parsed.select("line_id", "label"), ["line_id"], "row_id",
                                 num_partitions).select("row_id", "line_id", "label")


def word_terms(parsed: DataFrame, vocabulary: DataFrame, text_col: str = "text",
               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``word, hits``: the vocabulary grams of each distinct word, with their places among its grams.

    Words without a vocabulary gram are left out. The table is checkpointed.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    words = parsed.select(F.explode(F.split(text_col, " ", -1)).alias("word")).where(
        F.length("word") >= MIN_GRAM).distinct()
    grams = words.select("word", F.posexplode(char_ngrams(F.array("word"))).alias("pos", "term"))
    vocab = broadcast_if_small(vocabulary.select("term", "term_id"), broadcast_bytes)
    return (grams.join(vocab, "term").groupBy("word")
                 .agg(F.sort_array(F.collect_list(F.struct("pos", "term_id"))).alias("hits")).checkpoint())


def encode_terms(parsed: DataFrame, vocabulary: DataFrame, text_col: str = "text",
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``line_id, term_ids``: each line's grams in order, vocabulary ids only.

    Lines left with no vocabulary gram keep an empty array.
    """
    known = broadcast_if_small(word_terms(parsed, vocabulary, text_col, broadcast_bytes), broadcast_bytes)
    # A word of n letters has n - 2 grams of three letters, n - 3 of four, and so on.
    sizes = F.transform("words", lambda w: F.greatest(F.least(F.length(w), F.lit(MAX_GRAM)) - MIN_GRAM + 1, F.lit(0)))
    grams = F.transform(F.arrays_zip("words", sizes.alias("sizes")), lambda w: (
        w["sizes"] * (2 * (F.length(w["words"]) - MIN_GRAM + 1) - w["sizes"] + 1) / 2).cast("int"))
    starts = F.aggregate(grams, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
    words = (cluster_by_key(parsed, "line_id").select("line_id", split_tokens(text_col).alias("words"))
             .select("line_id", F.explode_outer(F.arrays_zip("words", starts.alias("starts"))).alias("_w"))
             .select("line_id", F.col("_w.words").alias("word"), F.col("_w.starts").alias("start")))
    hits = F.transform("hits", lambda h: F.struct((h["pos"] + F.col("start")).alias("pos"), h["term_id"].alias("term_id")))
    return (words.join(known, "word", "left").groupBy("line_id")
                 .agg(F.sort_array(F.flatten(F.collect_list(hits))).alias("_hits"))
                 .select("line_id", F.transform("_hits", lambda h: h["term_id"]).alias("term_ids")))


def _vectors(docs: DataFrame, vocabulary: DataFrame, key_cols: list[str], text_col: str,
             broadcast_bytes: int) -> DataFrame:
    """``*key_cols, vector``: the counts of documents with a vocabulary gram, sorted by term id.

    Rows are exploded to words, not to their many grams; the grams of a
    document are counted inside its row.
    """
    words = word_terms(docs, vocabulary, text_col, broadcast_bytes).select(
        "word", F.transform("hits", lambda h: h["term_id"]).alias("ids"))
    found = (docs.select(*key_cols, F.explode(F.split(text_col, " ", -1)).alias("word"))
                 .join(broadcast_if_small(words, broadcast_bytes), "word")
                 .groupBy(*key_cols).agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("_ids")))
    ids = F.col("_ids")
    first = F.filter(F.sequence(F.lit(0), F.size(ids) - 1),
                     lambda i: (i == 0) | (F.get(ids, i) != F.get(ids, i - 1)))
    count = lambda start, n: F.coalesce(F.get("_first", n + 1), F.size(ids)) - start
    return found.select(*key_cols, "_ids", first.alias("_first")).select(*key_cols, F.transform(
        "_first", lambda start, n: F.struct(F.get(ids, start).alias("term_id"),
                                            count(start, n).cast("bigint").alias("tf"))).alias("vector"))


def term_cells(docs: DataFrame, vocabulary: DataFrame, key_cols: list[str],
               text_col: str = "text", broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``*key_cols, term_id, tf``: non-zero counts of vocabulary grams per document.

    With ``docs`` already hash-partitioned by its first key the per-document
    aggregate needs no shuffle while the table of words is broadcast.
    """
    return _vectors(docs, vocabulary, key_cols, text_col, broadcast_bytes).select(*key_cols, F.inline("vector"))


def term_count_vectors(parsed: DataFrame, vocabulary: DataFrame, text_col: str = "text",
                       broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``line_id, label, vector`` of raw vocabulary-term counts, sorted by id; empty when none."""
    parsed = cluster_by_key(parsed, "line_id")
    vectors = _vectors(parsed, vocabulary, ["line_id"], text_col, broadcast_bytes)
    empty = F.array().cast("array<struct<term_id:int,tf:bigint>>")
    return parsed.select("line_id", "label").join(vectors, "line_id", "left").select(
        "line_id", "label", F.coalesce("vector", empty).alias("vector"))


def row_labels(doc_index: DataFrame) -> DataFrame:
    """``row_id, label`` of every document, empty ones included."""
    return doc_index.select("row_id", "label")
