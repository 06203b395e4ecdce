import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from textmill.functions.text import char_ngrams, split_tokens
from textmill.operators import features as feat
from textmill.operators.ids import assign_contiguous_ids
from textmill.plans import feature_jobs as fj
from textmill.sources.parsers import parse_labeled_lines
from textmill.sources.text_files import read_lines


def grams_of(spark, words):
    df = spark.createDataFrame([(words,)], "w array<string>")
    return df.select(char_ngrams("w").alias("g")).collect()[0].g


def test_gram_examples(spark):
    assert grams_of(spark, ["de"]) == []
    assert grams_of(spark, ["abc"]) == ["abc"]
    assert grams_of(spark, ["chef"]) == ["che", "hef", "chef"]
    assert grams_of(spark, ["aaaa"]) == ["aaa", "aaa", "aaaa"]
    assert len(grams_of(spark, ["développeur"])) == 44


@pytest.mark.parametrize("length", [3, 7, 10, 11, 25])
def test_gram_count_law(spark, length):
    expected = (length - 2) * (length - 1) // 2 if length <= 10 else 8 * length - 44
    assert len(grams_of(spark, ["x" * length])) == expected


def test_tokens_split_on_single_spaces(spark):
    df = spark.createDataFrame([(" a  b c ",)], "t string")
    assert df.select(split_tokens("t").alias("k")).collect()[0].k == ["a", "b c"]


@pytest.fixture(scope="module")
def small_corpus(spark):
    # Made-up labelled lines: four documents, one with no vocabulary gram.
    rows = [(10, "description", "chef chef"), (11, "profil recherche", "chez"),
            (12, "description", "chef aaaa"), (13, "description", "de la")]
    return spark.createDataFrame(rows, "line_id bigint, label string, text string")


def test_small_vocabulary(small_corpus):
    vocab = feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(small_corpus), 1, 4))
    assert sorted(tuple(r) for r in vocab.collect()) == [(0, "chef", 2), (1, "hef", 2), (2, "che", 3)]
    vocab = feat.index_vocabulary(feat.prune_vocabulary(feat.document_frequency(small_corpus), 1, 3))
    assert sorted(r.term for r in vocab.collect()) == ["chef", "hef"]


@pytest.mark.parametrize("parts", [1, 7])
def test_contiguous_ids_do_not_depend_on_partitions(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(3)
    ids = assign_contiguous_ids(df, ["k"], "rid", num_partitions=parts)
    assert [tuple(r) for r in ids.orderBy("rid").collect()] == [(i, i) for i in range(1000)]


BOUNDED = ["prune_vocabulary", "index_vocabulary", "encode_terms", "term_count_vectors",
           "coordinate_matrix"]


@pytest.mark.parametrize("name", ["parse_labeled_lines", "tokenize_lines", "char_ngrams",
                                  "document_frequency", "index_documents", "row_labels"] + BOUNDED)
def test_matches_duckdb(spark, sf_mid, name):
    sql = getattr(fj, name.upper() + "_SQL")
    if name in BOUNDED:
        df = getattr(fj, name)(spark, sf_mid, min_df=100, max_df=500)
        sql = sql.replace("df > 1000 AND df < 1000000", "df > 100 AND df < 500")
    else:
        df = getattr(fj, name)(spark, sf_mid)
    assert_same(df, duck(sf_mid), sql)


def test_odd_lines_match_duckdb(spark, odd_dir):
    assert_same(fj.parse_labeled_lines(spark, odd_dir), duck(odd_dir), fj.PARSE_LABELED_LINES_SQL)
    assert_same(fj.document_frequency(spark, odd_dir), duck(odd_dir), fj.DOCUMENT_FREQUENCY_SQL)


def test_factorization_pipeline_writes_all_outputs(spark, small_corpus, tmp_path):
    lines = small_corpus.select("line_id", F.concat_ws("\t", "text", "label").alias("line"))
    out = str(tmp_path / "job")
    matrix, factors = fj.factorization_pipeline(spark, lines, out, rank=2, iterations=3,
                                                min_df=1, max_df=4)

    def read(name):
        return sorted(r.value for r in spark.read.text(f"{out}/{name}").collect())

    assert read("vocabulary") == ["che\t3", "chef\t2", "hef\t2"]
    assert len(read("matrix")) == 7 and "((0,0),2)" in read("matrix")
    assert read("labels") == ["(0,description)", "(1,profil recherche)", "(2,description)", "(3,description)"]
    docs = [line.split(";") for line in read("factors_document")]
    assert sorted(int(d[0]) for d in docs) == [0, 1, 2] and all(len(d) == 3 for d in docs)
    assert len(read("factors_term")) == 3


def test_read_lines_and_parse(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("chef chef\tdescription\nno tab here\na\tb\tc\n\tdescription\n", encoding="utf-8")
    lines = read_lines(spark, str(path), min_partitions=2)
    assert lines.count() == 4 and lines.rdd.getNumPartitions() >= 2
    parsed = sorted((r.label, r.text) for r in parse_labeled_lines(lines).collect())
    assert parsed == [("description", ""), ("description", "chef chef")]


def test_each_distinct_word_is_encoded_once(spark):
    parsed = spark.createDataFrame([(1, "a", "abcd ab abcd"), (2, "b", "xabc abcd"), (2, "b", "abcd xabc"), (None, "c", "abc")],
                                   "line_id bigint, label string, text string")
    vocabulary = spark.createDataFrame([(0, "abc", 3), (1, "abcd", 2)], "term_id int, term string, df bigint")
    words = {r.word: [tuple(h) for h in r.hits] for r in feat.word_terms(parsed, vocabulary).collect()}
    assert words == {"abcd": [(0, 0), (2, 1)], "xabc": [(1, 0)], "abc": [(0, 0)]}
    assert sorted(r.term_ids for r in feat.encode_terms(parsed, vocabulary).collect()) == [[0], [0, 0, 1, 0, 0, 1], [0, 1, 0, 1]]
    cells = {(r.line_id, r.term_id): r.tf for r in feat.term_cells(parsed, vocabulary, ["line_id"]).collect()}
    assert cells == {(1, 0): 2, (1, 1): 2, (2, 0): 4, (2, 1): 2, (None, 0): 1}


def test_matrix_export_keeps_no_second_copy_of_the_cells(spark, tmp_path):
    # Made-up lines; "chef" is in all of them, so that its grams pass the lower bound.
    spark.range(1001).select(F.col("id").alias("line_id"), F.lit("chef\tdescription").alias("line")).write.parquet(
        str(tmp_path / "ad_lines.parquet"))
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = kept()
    lines = fj.export_matrix_text(spark, str(tmp_path))
    assert lines.count() == 3003 and lines.where("text = '((1000,2),1)'").count() == 1
    assert kept() <= before
