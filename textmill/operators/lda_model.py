"""Topic-model tables and the LDA quantities computed from them.

A topic model is a long table ``topic, term_id, count`` holding only non-zero
cells, plus K (topics), V (vocabulary size), alpha and beta. Documents carry
``terms`` (term ids in order), ``topics`` (one per token) and
``topic_counts`` (n_dk, length K). Everything here is a DataFrame
expression: explode tokens next to small per-term arrays, aggregate with
map-side combining, and never gather a corpus-sized table on the driver.

Formulas, with n_kw the count of term w in topic k, n_k its sum over terms
and n_dk the document's tokens in topic k:

* training weight  (n_kw - e + beta) / (n_k - e + V*beta) * (n_dk - e + alpha),
  e = 1 for the token's own topic, else 0;
* frozen weight    the same with e = 0;
* phi              (n_kw + beta) / (n_k + V*beta);
* theta            (n_dk + alpha) / (N_d + K*alpha);
* perplexity       exp(-sum over tokens of ln(sum_k phi*theta) / tokens).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small

DEFAULT_ALPHA = 0.1
DEFAULT_BETA = 0.01
MODEL_SCHEMA = "topic int, term_id int, count double"


@dataclass
class TopicModel:
    """Sparse topic-term counts with the sizes and priors that go with them."""

    counts: DataFrame
    num_topics: int
    num_terms: int
    alpha: float = DEFAULT_ALPHA
    beta: float = DEFAULT_BETA

    def topic_totals(self) -> list[float]:
        """n_k for every topic (a K-element driver list)."""
        totals = dict(self.counts.groupBy("topic").agg(F.sum("count")).collect())
        return [float(totals.get(k, 0.0)) for k in range(self.num_topics)]


def check_iterations(total_iter: int, burn_in: int) -> None:
    """The sampler needs ``total_iter > burn_in > 0``."""
    if not (total_iter > burn_in > 0):
        raise ValueError(f"need total_iter > burn_in > 0, got {total_iter} and {burn_in}")


def vocabulary_size(docs: DataFrame) -> DataFrame:
    """``vocab_size, n_docs, n_tokens``; V is the largest term id plus one."""
    return docs.agg((F.max(F.array_max("terms")).cast("bigint") + 1).alias("vocab_size"),
                    F.count(F.lit(1)).alias("n_docs"),
                    F.sum(F.size("terms")).cast("bigint").alias("n_tokens"))


def num_terms_of(docs: DataFrame) -> int:
    v = vocabulary_size(docs).collect()[0]["vocab_size"]
    return int(v or 0)


def hashed_topic(seed: int, key: Column, pos: Column, num_topics: int) -> Column:
    """A topic in [0, K) from a 64-bit hash of (seed, key, position).

    The draw depends on the row's key and position only, so it is the same
    under any partitioning and on task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key, pos), F.lit(num_topics)).cast("int")


def topic_counts_of(topics: Column, num_topics: int) -> Column:
    """n_dk of a topics array as ``array<bigint>`` of length K."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_topics - 1)),
                       lambda k: F.size(F.filter(topics, lambda t: t == k)).cast("bigint"))


def init_uniform(docs: DataFrame, num_topics: int, seed: int = 0) -> DataFrame:
    """Every token gets a hashed-uniform topic; adds ``topics`` and ``topic_counts``."""
    topics = F.transform("terms", lambda w, i: hashed_topic(seed, F.col("line_id"), i, num_topics))
    with_topics = docs.withColumn("topics", topics)
    return with_topics.withColumn("topic_counts", topic_counts_of(F.col("topics"), num_topics))


def tokens_with_topics(assignments: DataFrame, *extra: str) -> DataFrame:
    """One row per token: ``*extra, pos, term_id, topic``."""
    zipped = F.arrays_zip(F.col("terms"), F.col("topics"))
    return (assignments.select(*extra, F.posexplode(zipped).alias("pos", "_t"))
                       .select(*extra, F.col("pos").cast("int").alias("pos"),
                               F.col("_t.terms").alias("term_id"),
                               F.col("_t.topics").alias("topic")))


def count_topics(assignments: DataFrame) -> DataFrame:
    """``topic, term_id, count`` (bigint) from every token's assignment."""
    return (tokens_with_topics(assignments)
            .groupBy("topic", "term_id").agg(F.count(F.lit(1)).alias("count")))


def model_from_assignments(assignments: DataFrame, num_topics: int, num_terms: int,
                           alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA) -> TopicModel:
    counts = count_topics(assignments).select(
        "topic", "term_id", F.col("count").cast("double").alias("count"))
    return TopicModel(counts, num_topics, num_terms, alpha, beta)


def merge_models(left: TopicModel, right: TopicModel) -> TopicModel:
    """Cell-by-cell sum; sizes and priors come from ``left``."""
    summed = (left.counts.unionByName(right.counts)
              .groupBy("topic", "term_id").agg(F.sum("count").alias("count")))
    return TopicModel(summed.select("topic", "term_id", F.col("count").cast("double")),
                      left.num_topics, left.num_terms, left.alpha, left.beta)


def average_models(counts_by_iteration: DataFrame, total_iter: int, burn_in: int) -> DataFrame:
    """Mean counts of iterations ``burn_in + 1 .. total_iter``.

    Input ``iteration, topic, term_id, count``; cells missing from an
    iteration count as zero. Returns the non-zero means.
    """
    check_iterations(total_iter, burn_in)
    kept = counts_by_iteration.where((F.col("iteration") > burn_in) & (F.col("iteration") <= total_iter))
    return (kept.groupBy("topic", "term_id")
                .agg((F.sum("count") / F.lit(float(total_iter - burn_in))).alias("count"))
                .where(F.col("count") != 0))


def _term_count_arrays(model: TopicModel) -> DataFrame:
    """``term_id, nkw``: each term's dense count array over the K topics."""
    k_range = F.sequence(F.lit(0), F.lit(model.num_topics - 1))
    per_term = (model.counts.groupBy("term_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("topic", "count"))).alias("_m")))
    return per_term.select("term_id", F.transform(
        k_range, lambda k: F.coalesce(F.element_at("_m", k), F.lit(0.0))).alias("nkw"))


def phi_arrays(model: TopicModel, topic_totals: list[float] | None = None) -> DataFrame:
    """``term_id, phi``: phi of each term with a count, as a K-array."""
    totals = topic_totals if topic_totals is not None else model.topic_totals()
    denom = F.array(*[F.lit(t + model.num_terms * model.beta) for t in totals])
    return _term_count_arrays(model).select(
        "term_id", F.zip_with("nkw", denom, lambda c, d: (c + model.beta) / d).alias("phi"))


def phi(model: TopicModel) -> DataFrame:
    """``topic, term_id, phi`` for every topic and every term in [0, V)."""
    spark = model.counts.sparkSession
    v, k = model.num_terms, model.num_topics
    grid = spark.range(0, k * v).select((F.col("id") / v).cast("int").alias("topic"),
                                        (F.col("id") % v).cast("int").alias("term_id"))
    totals = spark.createDataFrame(list(enumerate(model.topic_totals())), "topic int, n_k double")
    # K rows: one total per topic.
    joined = (grid.join(model.counts, ["topic", "term_id"], "left")
                  .join(F.broadcast(totals), "topic"))
    value = (F.coalesce(F.col("count"), F.lit(0.0)) + model.beta) / (F.col("n_k") + v * model.beta)
    return joined.select("topic", "term_id", value.alias("phi"))


def theta_array(topic_counts: Column, num_topics: int, alpha: float) -> Column:
    n_d = F.aggregate(topic_counts, F.lit(0.0), lambda acc, c: acc + c)
    return F.transform(topic_counts, lambda c: (c + alpha) / (n_d + num_topics * alpha))


def theta(assignments: DataFrame, num_topics: int, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """``line_id, topic, theta`` for every document and topic."""
    th = theta_array(F.col("topic_counts"), num_topics, alpha)
    return (assignments.select("line_id", F.posexplode(th).alias("topic", "theta"))
                       .select("line_id", F.col("topic").cast("int"), "theta"))


def dominant_topic(assignments: DataFrame, num_topics: int, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """``line_id, doc_id, topic, theta``: the largest n_dk, ties to the smaller topic."""
    tc = F.col("topic_counts")
    best = (F.array_position(tc, F.array_max(tc)) - 1).cast("int")
    th = theta_array(tc, num_topics, alpha)
    return assignments.select("line_id", "doc_id", best.alias("topic"),
                              F.element_at(th, best + 1).alias("theta"))


def _array_table_bytes(model: TopicModel) -> int:
    """Memory of a table with one array of K doubles per term."""
    return model.num_terms * (8 * model.num_topics + 56)


def score_tokens(assignments: DataFrame, model: TopicModel,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Tokens with ``p = sum_k phi[k][w] * theta[d][k]``, ids outside [0, V) dropped."""
    totals = model.topic_totals()
    phis = phi_arrays(model, totals)
    floor = F.array(*[F.lit(model.beta / (t + model.num_terms * model.beta)) for t in totals])
    th = theta_array(F.col("topic_counts"), model.num_topics, model.alpha)
    tokens = (assignments.select("line_id", th.alias("theta"), F.explode("terms").alias("term_id"))
                         .where((F.col("term_id") >= 0) & (F.col("term_id") < model.num_terms)))
    joined = tokens.join(broadcast_if_small(phis, broadcast_bytes, _array_table_bytes(model)), "term_id", "left")
    phi_w = F.coalesce(F.col("phi"), floor)
    p = F.aggregate(F.zip_with(phi_w, F.col("theta"), lambda a, b: a * b), F.lit(0.0),
                    lambda acc, x: acc + x)
    return joined.select("line_id", "term_id", p.alias("p"))


def perplexity(assignments: DataFrame, model: TopicModel,
               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``perplexity, n_tokens``: every token scored once under phi and theta."""
    scored = score_tokens(assignments, model, broadcast_bytes)
    agg = scored.agg(F.sum(F.log("p")).alias("_s"), F.count(F.lit(1)).alias("n_tokens"))
    return agg.select(F.exp(-F.col("_s") / F.col("n_tokens")).alias("perplexity"), "n_tokens")


def perplexity_repeat_counting(assignments: DataFrame, model: TopicModel,
                               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Perplexity where a term seen c times in a line scores ln(c*p) per occurrence.

    Kept for comparison with scores computed that way; it is never above
    :func:`perplexity`.
    """
    scored = score_tokens(assignments, model, broadcast_bytes)
    cells = scored.groupBy("line_id", "term_id").agg(F.count(F.lit(1)).alias("c"), F.first("p").alias("p"))
    agg = cells.agg(F.sum(F.col("c") * F.log(F.col("c") * F.col("p"))).alias("_s"),
                    F.sum("c").alias("n_tokens"))
    return agg.select(F.exp(-F.col("_s") / F.col("n_tokens")).alias("perplexity"),
                      F.col("n_tokens").cast("bigint"))


def model_vectors(model: TopicModel) -> DataFrame:
    """``topic, total, indices, values``: dense totals and one sparse vector per topic."""
    spark = model.counts.sparkSession
    per_topic = (model.counts.groupBy("topic")
                 .agg(F.sum("count").alias("total"),
                      F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("_v")))
    topics = spark.range(model.num_topics).select(F.col("id").cast("int").alias("topic"))
    out = topics.join(per_topic, "topic", "left")
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    return out.select(
        "topic", F.coalesce(F.col("total"), F.lit(0.0)).cast("double").alias("total"),
        F.coalesce(F.transform("_v", lambda s: s["term_id"]), empty_i).alias("indices"),
        F.coalesce(F.transform("_v", lambda s: s["count"].cast("double")), empty_v).alias("values"))


def model_from_vectors(vectors: DataFrame) -> DataFrame:
    """``topic, term_id, count`` back from per-topic sparse vectors."""
    return (vectors.select("topic", F.inline(F.arrays_zip(F.col("indices"), F.col("values"))))
                   .select("topic", F.col("indices").alias("term_id"),
                           F.col("values").cast("double").alias("count")))


def top_terms(model: TopicModel, k: int = 10) -> DataFrame:
    """``topic, rank, term_id, phi``: each topic's ``k`` most probable terms.

    Ties go to the smaller term id, so zero-count terms fill a short topic
    from the smallest ids. A per-topic ``row_number() <= k`` lets Spark keep
    only ``k`` rows per topic in each task before the shuffle.
    """
    spark = model.counts.sparkSession
    totals = model.topic_totals()
    fill = min(model.num_terms, 2 * k)
    grid = spark.range(0, model.num_topics * fill).select(
        (F.col("id") / fill).cast("int").alias("topic"),
        (F.col("id") % fill).cast("int").alias("term_id"),
        F.lit(0.0).alias("count"))
    cands = (model.counts.unionByName(grid)
             .groupBy("topic", "term_id").agg(F.max("count").alias("count")))
    w = Window.partitionBy("topic").orderBy(F.col("count").desc(), F.col("term_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    n_k = F.element_at(F.array(*[F.lit(t) for t in totals]), F.col("topic") + 1)
    value = (F.col("count") + model.beta) / (n_k + model.num_terms * model.beta)
    return ranked.select("topic", F.col("rank").cast("int"), "term_id", value.alias("phi"))


def topic_weights(assignments: DataFrame, model: TopicModel,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``line_id, pos, topic, weight_train, weight_frozen`` for every token and topic."""
    totals = model.topic_totals()
    nkw = _term_count_arrays(model)
    tokens = tokens_with_topics(assignments, "line_id", "topic_counts")
    joined = tokens.join(broadcast_if_small(nkw, broadcast_bytes, _array_table_bytes(model)), "term_id", "left")
    zeros = F.array(*[F.lit(0.0)] * model.num_topics)
    exploded = joined.select(
        "line_id", "pos", F.col("topic").alias("own"),
        F.posexplode(F.arrays_zip(F.coalesce(F.col("nkw"), zeros).alias("c"),
                                  F.array(*[F.lit(t) for t in totals]).alias("n"),
                                  F.col("topic_counts").cast("array<double>").alias("d")))
         .alias("topic", "_z"))
    e = F.when(F.col("topic") == F.col("own"), F.lit(1.0)).otherwise(F.lit(0.0))
    v_beta = model.num_terms * model.beta
    c, n, d = F.col("_z.c"), F.col("_z.n"), F.col("_z.d")
    train = (c - e + model.beta) / (n - e + v_beta) * (d - e + model.alpha)
    frozen = (c + model.beta) / (n + v_beta) * (d + model.alpha)
    return exploded.select("line_id", "pos", F.col("topic").cast("int"),
                           train.alias("weight_train"), frozen.alias("weight_frozen"))
