import pytest

from textmill.operators import language as lang_ops

# Made-up language samples: short French and English passages.
SAMPLES = [
    (1, "fr", "le chef de projet recherche une équipe pour les missions de la société"),
    (2, "FR ", "nous recherchons un développeur pour notre équipe et les clients"),
    (3, "en", "the project manager is looking for a team for the missions of the company"),
    (4, "en", "we are looking for a developer for our team and the customers"),
    (5, None, "unlabelled text is skipped"),
    (6, "en", "12345 !!!"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    samples = spark.createDataFrame(SAMPLES, "sample_id bigint, lang string, text string")
    return lang_ops.train_language_profiles(samples)


def test_training_counts(profiles):
    rows = {(r.lang, r.gram): (r.n, r["count"], r.total) for r in profiles.collect()}
    assert {lang for lang, _ in rows} == {"fr", "en"}
    assert " " not in {g for _, g in rows}
    n, count, _ = rows[("fr", " l")]
    assert n == 2 and count >= 2
    totals = {}
    for (lang, _), (n, count, total) in rows.items():
        totals.setdefault((lang, n), [0, total])[0] += count
    assert all(s == t for s, t in totals.values())


def test_detection_examples(spark, profiles):
    lines = spark.createDataFrame(
        [(1, "le chef recherche une équipe\tdescription"), (2, "le chef recherche une équipe\tdescription"),
         (3, "the manager is looking for a team"), (4, "12345 !!!"), (5, "")],
        "line_id bigint, line string")
    detected = {r.line_id: r.lang for r in lang_ops.detect_language(lines, profiles, "line").collect()}
    assert detected == {1: "fr", 2: "fr", 3: "en", 4: "DetectorException", 5: "DetectorException"}
    kept = lang_ops.separate_language(lang_ops.detect_language(lines, profiles, "line"), "fr")
    assert sorted((r.line_id, r.key) for r in kept.collect()) == [
        (1, "fr"), (2, "fr"), (4, "DetectorException"), (5, "DetectorException")]


def test_bad_profiles_fail(spark):
    bad = spark.createDataFrame([("fr", {"a": 1}, [1, 2]), ("fr", {"b": 1}, [1, 2, 3])],
                                "name string, freq map<string,bigint>, n_words array<bigint>")
    with pytest.raises(lang_ops.ProfileError):
        lang_ops.explode_language_profiles(bad)
    empty = spark.createDataFrame([("", {}, [1, 2, 3])], "name string, freq map<string,bigint>, n_words array<bigint>")
    with pytest.raises(lang_ops.ProfileError):
        lang_ops.explode_language_profiles(empty)


def test_json_profiles(spark, tmp_path):
    path = tmp_path / "profiles.json"
    path.write_text('{"name": "fr", "freq": {"a": 3, " l": 2, "les": 1}, "n_words": [3, 2, 1]}\n', encoding="utf-8")
    rows = lang_ops.explode_language_profiles(lang_ops.read_language_profiles_json(spark, str(path))).collect()
    assert sorted((r.gram, r.n, r["count"], r.total) for r in rows) == [(" l", 2, 2, 2), ("a", 1, 3, 3), ("les", 3, 1, 1)]


@pytest.mark.parametrize("parts", [1, 7])
def test_detection_does_not_depend_on_partitions(spark, sf_small, parts):
    lines = spark.read.parquet(f"{sf_small}/ad_lines.parquet").select("line_id", "line")
    profiles = lang_ops.explode_language_profiles(spark.read.parquet(f"{sf_small}/lang_profiles.parquet"))
    base = sorted(tuple(r) for r in lang_ops.detect_language(lines, profiles, "line")
                  .select("line_id", "lang").collect())
    other = lang_ops.detect_language(lines.repartition(parts), profiles, "line")
    assert sorted(tuple(r) for r in other.select("line_id", "lang").collect()) == base


def test_repeated_keys_keep_every_copy(spark, profiles):
    # Made-up re-delivered records: the same id and text arriving three times.
    rows = [(7, "le chef recherche une équipe"), (7, "le chef recherche une équipe"),
            (7, "le chef recherche une équipe"), (8, "the manager is looking for a team"), (9, "123")]
    df = spark.createDataFrame(rows, "record_id bigint, record string")
    got = sorted((r.record_id, r.lang) for r in
                 lang_ops.detect_language(df, profiles, "record").collect())
    assert got == [(7, "fr"), (7, "fr"), (7, "fr"), (8, "en"), (9, "DetectorException")]


def test_no_profiles_means_undetectable(spark, profiles):
    lines = spark.createDataFrame([(1, "le chef")], "line_id bigint, line string")
    got = lang_ops.detect_language(lines, profiles.limit(0), "line").collect()
    assert [(r.line_id, r.lang) for r in got] == [(1, "DetectorException")]
