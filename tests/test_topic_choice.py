"""Training with many topics, fitted priors and coherence, on documents made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from textmill.plans import topic_jobs

DOCS = "line_id bigint, doc_id bigint, terms array<int>"


def planted_rows(draw, topics, shares, lines, words=12):
    """Lines of one topic each; topic t has the terms from t * words on."""
    return [(i, i, [t * words + draw.randrange(words) for _ in range(draw.randint(5, 40))])
            for i, t in enumerate(draw.choices(range(topics), shares, k=lines))]


@pytest.fixture(scope="module")
def planted(spark):
    return spark.createDataFrame(planted_rows(random.Random(1), 6, [8, 4, 2, 1, 1, 1], 400), DOCS).repartition(3).persist()


def purity(assignments, words=12):
    """The share of tokens whose topic belongs to the block of their term."""
    pairs = Counter((w // words, t) for r in assignments.collect() for w, t in zip(r.terms, r.topics))
    best = Counter()
    for (_, topic), n in pairs.items():
        best[topic] = max(best[topic], n)
    return sum(best.values()) / sum(pairs.values())


def test_one_number_of_topics_is_chosen(spark, sf_small):
    rows = topic_jobs.lda_choose_topic_count(spark, sf_small, candidates=(6, 2, 6), total_iter=8).collect()
    assert [r.num_topics for r in rows] == [2, 6] and sum(r.chosen for r in rows) == 1
    assert len({r.n_tokens for r in rows}) == 1 and max(rows, key=lambda r: r.coherence).chosen


def test_reported_priors_match_their_histograms(spark, sf_small):
    rows = topic_jobs.lda_fit_priors(spark, sf_small, num_topics=5, total_iter=8).collect()
    assert sorted(r.topic for r in rows) == list(range(5))
    assert all(r.n_tokens == sum(h.c * h.lines for h in r.histogram) and r.alpha > 0 for r in rows)
    total = topic_jobs.lda_vocabulary_size(spark, sf_small).collect()[0].n_tokens
    assert sum(r.n_tokens for r in rows) == total
