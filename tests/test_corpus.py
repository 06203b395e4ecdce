import pytest
from helpers import assert_same, duck
from textmill.plans import topic_jobs as tj
from textmill.sources import parsers


def test_dictionary_last_listing_wins(spark):
    lines = spark.createDataFrame([(0, "chefs  chef"), (1, "chefs cheffe extra"), (2, "seul"), (3, ""),
                                   (4, " lead x"), (5, "a\tb c")], "line_no bigint, line string")
    got = {r.term: r.replacement for r in parsers.parse_term_dictionary(lines).collect()}
    assert got == {"chefs": "cheffe", "": "lead", "a\tb": "c"}


def test_tagged_line_tokens(spark):
    lines = spark.createDataFrame([(1, "fr\tl équipe r d\tdescription"), (2, "fr\tdeux"), (3, "fr\ta bb\tx\textra")],
                                  "line_id bigint, line string")
    got = {r.line_id: (r.label, r.tokens) for r in parsers.parse_tagged_lines(lines).collect()}
    assert got == {1: ("description", ["équipe"]), 3: ("x", ["bb"])}
    assert [r.line_id for r in parsers.tagged_line_rejects(lines).collect()] == [2]


def test_encoded_corpus_checks(spark):
    # Made-up corpus lines, valid and malformed.
    rows = [(1, "7\t0;0;1"), (2, "8\t3;4;"), (3, "side file line"), (4, "9\t"), (5, "x\t1"),
            (6, "10\t1;a"), (7, "11\t-1"), (8, "12\t2147483648"), (9, "\t1;2"), (10, "-5\t2\t"),
            (11, "13\t1;;2"), (12, "99999999999999999999\t1")]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    parsed = {r.line_id: (r.doc_id, r.terms) for r in parsers.parse_encoded_corpus(lines).collect()}
    assert parsed == {1: (7, [0, 0, 1]), 2: (8, [3, 4]), 10: (-5, [2])}
    reasons = {r.line_id: r.reason for r in parsers.encoded_corpus_rejects(lines).collect()}
    assert reasons == {3: "fields", 4: "fields", 5: "doc_id", 6: "terms", 7: "terms", 8: "terms",
                       9: "doc_id", 11: "terms", 12: "doc_id"}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["parse_encoded_corpus", "validate_encoded_corpus", "lda_vocabulary_size",
                                  "parse_tagged_lines", "parse_term_dictionary", "parse_stopwords",
                                  "apply_term_dictionary", "remove_stopwords", "encode_corpus"])
def test_matches_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(tj, name)(spark, data_dir), duck(data_dir), getattr(tj, name.upper() + "_SQL"))
