import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from textmill.operators import lda_model as lm

DOC_SCHEMA = "line_id bigint, doc_id bigint, terms array<int>, topics array<int>, topic_counts array<bigint>"


@pytest.fixture(scope="module")
def tiny(spark):
    # Two made-up documents with fixed topics, K = 2.
    rows = [(0, 0, [0, 0, 1], [0, 0, 1], [2, 1]), (1, 1, [1, 2], [1, 1], [0, 2])]
    assignments = spark.createDataFrame(rows, DOC_SCHEMA)
    return assignments, lm.model_from_assignments(assignments, 2, 3)


def test_vocabulary_size(tiny):
    row = lm.vocabulary_size(tiny[0]).collect()[0]
    assert (row.vocab_size, row.n_docs, row.n_tokens) == (3, 2, 5)


def test_counts(tiny):
    model = tiny[1]
    assert model.topic_totals() == [2.0, 3.0]
    cells = {(r.topic, r.term_id): r["count"] for r in model.counts.collect()}
    assert cells == {(0, 0): 2.0, (1, 1): 2.0, (1, 2): 1.0}


def test_topic_weights(tiny):
    w = {(r.line_id, r.pos, r.topic): (r.weight_train, r.weight_frozen)
         for r in lm.topic_weights(*tiny).collect()}
    assert w[(0, 0, 0)][0] == pytest.approx(1.078641, abs=1e-6)
    assert w[(0, 0, 1)][0] == pytest.approx(0.003630, abs=1e-6)
    assert w[(0, 0, 0)][1] == pytest.approx(2.079310, abs=1e-6)
    assert w[(0, 0, 1)][1] == pytest.approx(0.003630, abs=1e-6)


def test_phi_and_theta(tiny):
    phi = {(r.topic, r.term_id): r.phi for r in lm.phi(tiny[1]).collect()}
    expected = [[0.990148, 0.004926, 0.004926], [0.003300, 0.663366, 0.333333]]
    for k in range(2):
        for w in range(3):
            assert phi[(k, w)] == pytest.approx(expected[k][w], abs=1e-6)
    theta = {(r.line_id, r.topic): r.theta for r in lm.theta(tiny[0], 2).collect()}
    assert theta[(0, 0)] == pytest.approx(0.656250) and theta[(1, 1)] == pytest.approx(0.954545, abs=1e-6)


def test_perplexity(tiny):
    assert lm.perplexity(*tiny).collect()[0].perplexity == pytest.approx(2.1919, abs=1e-4)
    assert lm.perplexity_repeat_counting(*tiny).collect()[0].perplexity == pytest.approx(1.6612, abs=1e-4)


def test_vectors_round_trip(tiny):
    vectors = {r.topic: (r.total, r.indices, r.values) for r in lm.model_vectors(tiny[1]).collect()}
    assert vectors == {0: (2.0, [0], [2.0]), 1: (3.0, [1, 2], [2.0, 1.0])}
    back = sorted(tuple(r) for r in lm.model_from_vectors(lm.model_vectors(tiny[1])).collect())
    assert back == sorted(tuple(r) for r in tiny[1].counts.collect())


def test_top_terms_fill_from_smallest_ids(tiny):
    top = [(r.topic, r.rank, r.term_id) for r in lm.top_terms(tiny[1], 3).orderBy("topic", "rank").collect()]
    assert top == [(0, 1, 0), (0, 2, 1), (0, 3, 2), (1, 1, 1), (1, 2, 2), (1, 3, 0)]


def test_merge_and_average(spark, tiny):
    merged = lm.merge_models(tiny[1], tiny[1])
    assert sorted(tuple(r) for r in merged.counts.collect()) == [(0, 0, 4.0), (1, 1, 4.0), (1, 2, 2.0)]
    by_iter = tiny[1].counts.withColumn("iteration", F.lit(3)).unionByName(
        tiny[1].counts.withColumn("iteration", F.lit(1)))
    avg = lm.average_models(by_iter, total_iter=4, burn_in=2)
    assert sorted(tuple(r) for r in avg.collect()) == [(0, 0, 1.0), (1, 1, 1.0), (1, 2, 0.5)]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up corpus: even documents use terms 0-9, odd ones terms 10-19.
    rows = []
    for d in range(200):
        base = 0 if d % 2 == 0 else 10
        draws = random.Random(d)
        rows.append((d, d, [base + draws.randrange(10) for _ in range(40)]))
    return spark.createDataFrame(rows, "line_id bigint, doc_id bigint, terms array<int>")


def test_init_uniform_is_balanced_and_partition_free(spark, planted):
    a = lm.init_uniform(planted.repartition(1), 4, seed=3)
    b = lm.init_uniform(planted.repartition(5), 4, seed=3)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    shares = [r["count"] / 8000 for r in a.select(F.explode("topics").alias("t")).groupBy("t").count().collect()]
    assert all(abs(s - 0.25) < 0.02 for s in shares)
