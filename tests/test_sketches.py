from helpers import duck

from textmill.operators import sketches
from textmill.plans import feature_jobs as fj


def test_frequent_grams_within_bounds(spark, sf_mid):
    approx = dict(fj.approx_document_frequency(spark, sf_mid).collect())
    exact = dict(fj.document_frequency(spark, sf_mid).collect())
    n = fj.parse_labeled_lines(spark, sf_mid).count()
    assert all(term in approx for term, df in exact.items() if df >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(df - exact[t]) <= 0.001 * n for t, df in approx.items())


def test_sampling_rate_shrinks_with_corpus_size():
    assert sketches.sample_fraction(1_000, 300_000, 0.01, 0.01) == 1.0
    small = sketches.sample_fraction(10**9, 3 * 10**11, 0.01, 0.01)
    assert 0 < small < 1e-3


def test_distinct_grams_within_two_percent(spark, sf_mid):
    approx = dict(fj.approx_distinct_grams(spark, sf_mid).collect())
    sql = ("WITH p AS (" + fj.CHAR_NGRAMS_SQL + ") SELECT label, count(DISTINCT g) "
           "FROM (SELECT label, unnest(grams) AS g FROM p) GROUP BY label")
    exact = dict(duck(sf_mid).sql(sql).fetchall())
    assert set(approx) >= set(exact)
    for label, est in approx.items():
        true = exact.get(label, 0)
        assert abs(est - true) <= 0.02 * max(true, 1), label


def test_label_without_grams_reports_zero(spark):
    # Made-up lines: one label whose texts are all shorter than three letters.
    rows = [(1, "a", "chef de"), (2, "a", "chef"), (3, "b", "de la"), (4, "b", "")]
    parsed = spark.createDataFrame(rows, "line_id bigint, label string, text string")
    got = dict(sketches.approx_distinct_grams(parsed).collect())
    assert got == {"a": 3.0, "b": 0.0}
