"""Topic-model jobs: corpus parsing, the tagged-text corpus, LDA training,
restart, held-out evaluation and reports.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import corpus as corpus_ops
from textmill.operators import lda_alias, lda_choice
from textmill.operators import lda_model as lm
from textmill.operators import lda_train as lt
from textmill.operators.joins import broadcast_if_small
from textmill.session import fresh_dir
from textmill.sources import parsers
from textmill.sources.tables import read_table

DEFAULT_TOPICS = 8
HOLDOUT_FOLDS = 5
# Numbers of topics among which a corpus chooses; reports use the middle one.
COMPARED_TOPICS = (8, 24, 48)
# The topic-training job sets both priors to this value.
JOB_PRIOR = 0.01
DEFAULT_SEED = 11

_ENCODED_FIELDS_SQL = r"""
WITH f AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
  FROM encoded_docs
), c AS (
  SELECT line_id, line, fields, fields[1] AS head,
         CASE WHEN suffix(fields[2], ';') THEN fields[2][1:length(fields[2]) - 1]
              ELSE fields[2] END AS body
  FROM f
), r AS (
  SELECT line_id, line, head, body,
    CASE WHEN len(fields) <> 2 THEN 'fields'
         WHEN NOT regexp_full_match(head, '-?[0-9]+') OR TRY_CAST(head AS BIGINT) IS NULL THEN 'doc_id'
         WHEN NOT regexp_full_match(body, '[0-9]+(;[0-9]+)*')
              OR list_bool_or(list_transform(string_split(body, ';'),
                              lambda p: TRY_CAST(p AS INTEGER) IS NULL)) THEN 'terms'
    END AS reason
  FROM c
)
"""

PARSE_ENCODED_CORPUS_SQL = _ENCODED_FIELDS_SQL + """
SELECT line_id, CAST(head AS BIGINT) AS doc_id,
       list_transform(string_split(body, ';'), lambda p: CAST(p AS INTEGER)) AS terms
FROM r WHERE reason IS NULL"""

VALIDATE_ENCODED_CORPUS_SQL = _ENCODED_FIELDS_SQL + """
SELECT line_id, line, reason FROM r WHERE reason IS NOT NULL"""

LDA_VOCABULARY_SIZE_SQL = f"""
SELECT CAST(max(list_max(terms)) AS BIGINT) + 1 AS vocab_size, count(*) AS n_docs,
       CAST(sum(len(terms)) AS BIGINT) AS n_tokens
FROM ({PARSE_ENCODED_CORPUS_SQL})"""

_TAGGED_SQL = r"""
WITH f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
  FROM tagged_lines
), parsed AS (
  SELECT line_id, fields[3] AS label,
         list_filter(string_split(fields[2], ' '), lambda x: length(x) >= 2) AS tokens
  FROM f WHERE len(fields) >= 3
), dict AS (
  SELECT term, arg_max(replacement, line_no) AS replacement FROM (
    SELECT line_no, p[1] AS term, p[2] AS replacement
    FROM (SELECT line_no, string_split_regex(rtrim(line, ' '), ' +') AS p FROM term_dictionary)
    WHERE len(p) >= 2)
  GROUP BY term
), stops AS (SELECT DISTINCT word FROM stopword_lines), tok AS (
  SELECT line_id, label, pos, t AS token
  FROM (SELECT line_id, label, unnest(tokens) AS t, unnest(range(1, len(tokens) + 1)) AS pos FROM parsed)
), mapped AS (
  SELECT tok.line_id, tok.label, tok.pos, coalesce(d.replacement, tok.token) AS token
  FROM tok LEFT JOIN dict d ON d.term = tok.token
), kept AS (
  SELECT * FROM mapped WHERE token NOT IN (SELECT word FROM stops)
), mapped_lines AS (
  SELECT p.line_id, p.label,
         coalesce((SELECT list(m.token ORDER BY m.pos) FROM mapped m WHERE m.line_id = p.line_id),
                  []::VARCHAR[]) AS tokens
  FROM parsed p
), clean_lines AS (
  SELECT p.line_id, p.label,
         coalesce((SELECT list(k.token ORDER BY k.pos) FROM kept k WHERE k.line_id = p.line_id),
                  []::VARCHAR[]) AS tokens
  FROM parsed p
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY df, token) - 1 AS INTEGER) AS term_id, token, df
  FROM (SELECT token, count(*) AS df FROM (SELECT DISTINCT line_id, unnest(tokens) AS token FROM clean_lines)
        GROUP BY token) WHERE df >= 5
)
"""

PARSE_TAGGED_LINES_SQL = _TAGGED_SQL + "SELECT line_id, label, tokens FROM parsed"
PARSE_TERM_DICTIONARY_SQL = _TAGGED_SQL + "SELECT term, replacement FROM dict"
PARSE_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopword_lines"
APPLY_TERM_DICTIONARY_SQL = _TAGGED_SQL + "SELECT line_id, label, tokens FROM mapped_lines"
REMOVE_STOPWORDS_SQL = _TAGGED_SQL + "SELECT line_id, label, tokens FROM clean_lines"
ENCODE_CORPUS_SQL = _TAGGED_SQL + """
SELECT c.line_id AS doc_id,
       coalesce((SELECT list(v.term_id ORDER BY k.pos) FROM kept k JOIN vocab v USING (token)
                 WHERE k.line_id = c.line_id), []::INTEGER[]) AS terms
FROM clean_lines c"""


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_docs", ["line_id", "line"])


def parse_encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``doc_id<TAB>id;...`` lines as ``line_id, doc_id, terms``."""
    return parsers.parse_encoded_corpus(_encoded(spark, data_dir))


def validate_encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed corpus lines with the reason, written to a quarantine folder."""
    out = fresh_dir(spark, "corpus-quarantine")
    parsers.encoded_corpus_rejects(_encoded(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("line_id", "line", "reason")


def lda_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.vocabulary_size(parse_encoded_corpus(spark, data_dir))


def lda_init_uniform(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Hashed-uniform topics for every token and each line's topic counts."""
    return lm.init_uniform(parse_encoded_corpus(spark, data_dir), num_topics, seed).select(
        "line_id", "doc_id", "terms", "topics", "topic_counts")


def lda_init_from_model(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Warm start from the model counted over a uniform start of the same corpus.

    Each token is drawn from that model's frozen weights with the line's
    uniform-start topic counts held fixed; topic counts are then recounted.
    """
    docs = parse_encoded_corpus(spark, data_dir)
    start = lm.init_uniform(docs, num_topics, seed)
    model = lm.model_from_assignments(start, num_topics, lm.num_terms_of(docs))
    return lt.warm_start(start, model, seed=seed + 1)


def lda_gibbs_sweep(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """One training sweep from a uniform start; returns the new assignments."""
    docs = parse_encoded_corpus(spark, data_dir)
    start = lm.init_uniform(docs, num_topics, seed)
    model = lm.model_from_assignments(start, num_topics, lm.num_terms_of(docs))
    return lt.sweep_once(start, model, seed=seed, iteration=1)


def lda_train(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
              total_iter: int = lt.DEFAULT_TOTAL_ITER, burn_in: int = lt.DEFAULT_BURN_IN) -> DataFrame:
    """Train with the library defaults; returns every line's last assignment."""
    result = lt.train_lda(parse_encoded_corpus(spark, data_dir), num_topics, total_iter, burn_in,
                          seed=DEFAULT_SEED)
    return result.assignments


def lda_topic_training(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                       total_iter: int = lt.DEFAULT_TOTAL_ITER,
                       burn_in: int = lt.DEFAULT_BURN_IN) -> DataFrame:
    """The topic-training job on a corpus folder; returns the averaged counts."""
    result = topic_pipeline(spark, _encoded(spark, data_dir),
                            read_table(spark, data_dir, "term_dictionary"),
                            read_table(spark, data_dir, "stopword_lines"),
                            num_topics, total_iter, burn_in,
                            quarantine_path=fresh_dir(spark, "corpus-quarantine"))
    return result.model.counts


def lda_training_restart(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                         total_iter: int = lt.DEFAULT_TOTAL_ITER, burn_in: int = lt.DEFAULT_BURN_IN,
                         stop_after: int = 75) -> DataFrame:
    """Train, stop after ``stop_after`` iterations, resume from the snapshot.

    The resumed run finishes the remaining iterations and returns the
    averaged model; it equals an uninterrupted run's model exactly.
    """
    docs = parse_encoded_corpus(spark, data_dir)
    run_dir = fresh_dir(spark, "lda-restart")
    try:
        lt.train_lda(docs, num_topics, total_iter, burn_in, seed=DEFAULT_SEED, run_dir=run_dir,
                     stop_after=stop_after)
    except lt.TrainingInterrupted:
        pass
    return lt.resume_lda(spark, run_dir).model.counts


def heldout_score(test_docs: DataFrame, model: lm.TopicModel) -> DataFrame:
    """Tokens of unseen lines with their probability ``p`` after folding the lines into the model."""
    v = model.num_terms
    inferred = lt.infer_topics(test_docs, model)
    test = (test_docs.join(inferred, "line_id")
            .select("line_id", F.filter("terms", lambda w: (w >= 0) & (w < v)).alias("terms"),
                    F.col("counts").alias("topic_counts")))
    return lm.score_tokens(test, model)


def lda_heldout_perplexity(spark: SparkSession, data_dir: str, num_topics: int = DEFAULT_TOPICS,
                           folds: int = HOLDOUT_FOLDS) -> DataFrame:
    """Train on lines whose id is not divisible by ``folds``, score the rest.

    ``perplexity`` folds each test line into the averaged model; ``baseline``
    scores the same tokens with smoothed training term frequencies.
    """
    docs = parse_encoded_corpus(spark, data_dir)
    held_out = F.col("line_id") % folds == 0
    train_docs, test_docs = docs.where(~held_out), docs.where(held_out)
    model = lt.train_lda(train_docs, num_topics, seed=DEFAULT_SEED).model
    freq = (train_docs.select(F.explode("terms").alias("term_id"))
            .groupBy("term_id").agg(F.count(F.lit(1)).alias("freq")))
    n_train = train_docs.agg(F.sum(F.size("terms"))).collect()[0][0] or 0
    q = (F.coalesce(F.col("freq"), F.lit(0)) + 0.01) / F.lit(n_train + 0.01 * model.num_terms)
    scored = heldout_score(test_docs, model).join(broadcast_if_small(freq), "term_id", "left")
    return scored.agg(F.count(F.lit(1)).alias("n_tokens"),
                      F.exp(-F.avg(F.log("p"))).alias("perplexity"),
                      F.exp(-F.avg(F.log(q))).alias("baseline"))


def lda_topic_coherence(spark: SparkSession, data_dir: str, num_topics: int = COMPARED_TOPICS[1],
                        total_iter: int = lt.DEFAULT_TOTAL_ITER) -> DataFrame:
    """How well the top ten terms of each topic of a trained model go together."""
    docs = parse_encoded_corpus(spark, data_dir)
    counts = lda_topic_training(spark, data_dir, num_topics, total_iter)
    return lda_choice.topic_coherence(docs, counts, num_topics)


def lda_choose_topic_count(spark: SparkSession, data_dir: str,
                           candidates: Sequence[int] = COMPARED_TOPICS, folds: int = HOLDOUT_FOLDS,
                           total_iter: int = lt.DEFAULT_TOTAL_ITER) -> DataFrame:
    """Held-out perplexity and coherence of models with several numbers of topics.

    The models are trained side by side. The one with the highest mean
    coherence is chosen, of equal ones the smaller.
    """
    docs = parse_encoded_corpus(spark, data_dir)
    held_out = F.col("line_id") % folds == 0
    train_docs, test_docs = docs.where(~held_out), docs.where(held_out)

    def judge(num_topics: int) -> tuple:
        model = lt.train_lda(train_docs, num_topics, total_iter, seed=DEFAULT_SEED).model
        score = heldout_score(test_docs, model).agg(
            F.count(F.lit(1)).alias("n"), F.exp(-F.avg(F.log("p"))).alias("perplexity")).collect()[0]
        topics = lda_choice.topic_coherence(train_docs, model.counts, num_topics)
        return num_topics, score.n, score.perplexity, topics.agg(F.avg("coherence")).collect()[0][0]

    candidates = sorted(set(candidates))
    with ThreadPoolExecutor(len(candidates)) as pool:
        judged = list(pool.map(judge, candidates))
    best = max(judged, key=lambda row: (row[3] if row[3] is not None else -math.inf, -row[0]))
    return spark.createDataFrame(
        [(*row, row is best) for row in judged],
        "num_topics int, n_tokens bigint, perplexity double, coherence double, chosen boolean")


def lda_fit_priors(spark: SparkSession, data_dir: str, num_topics: int = COMPARED_TOPICS[1],
                   total_iter: int = lt.DEFAULT_TOTAL_ITER) -> DataFrame:
    """How common each topic is: its fitted prior and how many lines hold it how often."""
    trained = lda_alias.train_sparse_lda(parse_encoded_corpus(spark, data_dir), num_topics, total_iter,
                                         seed=DEFAULT_SEED, fit_priors=True)
    priors = spark.createDataFrame(list(enumerate(trained.alphas.tolist())), "topic int, alpha double")
    histograms = lda_alias.topic_histograms(trained.assignments).groupBy("topic").agg(
        F.sum(F.col("c") * F.col("lines")).alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("c", "lines"))).alias("histogram"))
    none = F.array().cast(histograms.schema["histogram"].dataType)
    return priors.join(histograms, "topic", "left").select(
        "topic", "alpha", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("histogram", none).alias("histogram"))


def lda_many_topics(spark: SparkSession, data_dir: str, num_topics: int = 1000, total_iter: int = 60) -> DataFrame:
    """Averaged counts of a model with very many topics, of which each line uses few."""
    return lda_alias.train_sparse_lda(parse_encoded_corpus(spark, data_dir), num_topics, total_iter,
                                      alpha=JOB_PRIOR, beta=JOB_PRIOR, seed=DEFAULT_SEED).model.counts


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_lines", ["line_id", "line"])


def parse_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and tokens of tagged lines; short lines go to a quarantine folder."""
    lines = _tagged(spark, data_dir)
    parsers.tagged_line_rejects(lines).write.parquet(fresh_dir(spark, "tagged-quarantine"))
    return parsers.parse_tagged_lines(lines)


def parse_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_term_dictionary(read_table(spark, data_dir, "term_dictionary"))


def parse_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_stopwords(read_table(spark, data_dir, "stopword_lines"))


def build_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants of the tagged lines' words with their main forms, also written as ``term replacement`` lines."""
    out = fresh_dir(spark, "term-dictionary")
    corpus_ops.build_dictionary(parsers.parse_tagged_lines(_tagged(spark, data_dir))).write.parquet(f"{out}/forms")
    forms = spark.read.parquet(f"{out}/forms")
    forms.select(F.concat_ws(" ", "term", "replacement").alias("value")).write.text(f"{out}/lines")
    return forms


def apply_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.map_and_filter_tokens(parsers.parse_tagged_lines(_tagged(spark, data_dir)),
                                            parse_term_dictionary(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.map_and_filter_tokens(parsers.parse_tagged_lines(_tagged(spark, data_dir)),
                                            parse_term_dictionary(spark, data_dir),
                                            parse_stopwords(spark, data_dir))


def build_tagged_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(encoded corpus, token vocabulary) of the tagged lines."""
    clean = remove_stopwords(spark, data_dir).persist()
    vocab = corpus_ops.token_vocabulary(clean)
    return corpus_ops.encode_corpus(clean, vocab), vocab


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus; also writes it as text lines and the vocabulary with ids."""
    corpus, vocab = build_tagged_corpus(spark, data_dir)
    out = fresh_dir(spark, "encoded-corpus")
    corpus_ops.corpus_lines(corpus).write.text(f"{out}/corpus")
    vocab.write.parquet(f"{out}/vocabulary")
    return spark.read.text(f"{out}/corpus").select(
        F.split("value", "\t", 2).alias("_f")).select(
        F.col("_f")[0].cast("bigint").alias("doc_id"),
        F.when(F.col("_f")[1] == "", F.array().cast("array<int>"))
         .otherwise(F.split(F.col("_f")[1], ";").cast("array<int>")).alias("terms"))


def lda_topics_from_tagged_text(spark: SparkSession, data_dir: str,
                                num_topics: int = DEFAULT_TOPICS, top_k: int = 10) -> DataFrame:
    """Tagged lines -> dictionary -> stop words -> corpus -> LDA -> report.

    One row per document with at least one vocabulary token: its label,
    dominant topic and share, and that topic's ``top_k`` tokens.
    """
    corpus, vocab = build_tagged_corpus(spark, data_dir)
    labels = remove_stopwords(spark, data_dir).select(F.col("line_id").alias("doc_id"), "label")
    docs = corpus.where(F.size("terms") > 0).select(F.col("doc_id").alias("line_id"), "doc_id", "terms")
    result = lt.train_lda(docs, num_topics, seed=DEFAULT_SEED)
    top = (lm.top_terms(result.model, top_k)
           .join(broadcast_if_small(vocab.select("term_id", "token")), "term_id", "left")
           .groupBy("topic")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("_t"))
           .select("topic", F.transform("_t", lambda x: x["token"]).alias("top_tokens")))
    dominant = lm.dominant_topic(result.assignments, num_topics, result.model.alpha)
    return (dominant.join(labels, "doc_id").join(F.broadcast(top), "topic")
            .select("doc_id", "label", "topic", F.col("theta").alias("share"), "top_tokens"))


def topic_pipeline(spark: SparkSession, corpus_lines: DataFrame, dictionary_lines: DataFrame,
                   stopword_lines: DataFrame, num_topics: int,
                   total_iter: int = lt.DEFAULT_TOTAL_ITER, burn_in: int = lt.DEFAULT_BURN_IN,
                   run_dir: str | None = None, quarantine_path: str | None = None) -> lt.LdaResult:
    """The topic-training job over an encoded corpus with alpha = beta = 0.01.

    Loads the dictionary and stop words as the job does (the corpus is
    already encoded, so they are not applied), sets malformed corpus lines
    aside (optionally writing them to ``quarantine_path``), trains and returns
    the averaged model and the last assignments.
    """
    parsers.parse_term_dictionary(dictionary_lines).count()
    parsers.parse_stopwords(stopword_lines).count()
    if quarantine_path:
        parsers.encoded_corpus_rejects(corpus_lines).write.parquet(quarantine_path)
    docs = parsers.parse_encoded_corpus(corpus_lines)
    return lt.train_lda(docs, num_topics, total_iter, burn_in, alpha=JOB_PRIOR, beta=JOB_PRIOR,
                        seed=DEFAULT_SEED, run_dir=run_dir)
