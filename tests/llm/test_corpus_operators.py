"""Operators over whole corpora against brute force; every text here is made up for the test."""

import hashlib
import itertools
import math
import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textmill.llm import components, decontaminate, exact_dedup, katz, near_dedup, quality, revisits

SCHEMA = "doc_id bigint, text string, kept string, `class id` int"


def words(draw, count, of=3000):
    return [f"w{draw.randint(0, of)}" for _ in range(count)]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        base = words(draw, draw.randint(30, 300))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 3)):
            copy = list(base)
            for at in draw.sample(range(len(copy)), max(1, len(copy) // 60)):
                copy[at] = "edit"
            texts.append(" ".join(copy).upper())
    texts += [texts[0], None, "", "one two", "One, two!", "?!"]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]


def test_exact_copies_across_batches(spark, corpus):
    df = spark.createDataFrame(corpus, SCHEMA)
    index = exact_dedup.create_index(spark, buckets=2)
    rows = exact_dedup.deduplicate(df, index).collect()
    lower = {r[0]: (r[1] or "").lower() for r in corpus}
    sizes = Counter((r[1] or "").lower() for r in corpus)
    for r in rows:
        assert r.keep_id == max(i for i, t in lower.items() if t == lower[r.doc_id])
        assert r.group_size == sizes[lower[r.doc_id]]
        assert r.text_sha256 == hashlib.sha256(lower[r.doc_id].encode()).hexdigest()
    assert len(rows) == len(corpus) and sum(r.kept for r in rows) == len(sizes)
    again = exact_dedup.deduplicate(df.unionByName(spark.createDataFrame([(999, "new", "x", 1)], SCHEMA)), index)
    assert [r.doc_id for r in again.where("kept").collect()] == [999]
    assert exact_dedup.deduplicate(df.limit(0), index).count() == 0


def test_rows_without_or_with_one_id_keep_every_text(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "d"), (7, "d")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = exact_dedup.deduplicate(df, exact_dedup.create_index(spark, buckets=2)).where("kept").collect()
    assert sorted(r.text for r in kept) == ["a", "b", "c", "d"]


def test_a_batch_that_failed_after_the_index_learned_it_can_run_again(spark):
    index = exact_dedup.create_index(spark, buckets=2)
    first = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id bigint, text string")
    second = spark.createDataFrame([(4, "b"), (5, "c")], first.schema)
    kept = lambda df, name: sorted(r.doc_id for r in exact_dedup.deduplicate(df, index, batch_name=name)
                                   .where("kept").collect())
    assert [kept(first, "monday"), kept(first, "monday"), kept(second, "tuesday"), kept(first, "wednesday"),
            kept(second, "tuesday")] == [[2, 3], [2, 3], [5], [], [5]]
    assert spark.table(index).count() == 3


def test_near_copies_are_classed_as_by_brute_force(spark, corpus):
    def shingled(text):
        found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split() or list(text or "")
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}

    sets = {r[0]: shingled(r[1]) for r in corpus}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert len(got) == len(corpus) and {r.doc_id: r.class_id for r in got} == root
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_one_text_are_one_class_whatever_its_id(spark, monkeypatch):
    draw = random.Random(5)
    base = words(draw, 300)
    copies = []
    for i in range(60):
        copy = list(base)
        for at in draw.sample(range(0, 300, 6), 5):
            copy[at] = f"edit{i}"
        copies.append(copy)
    numbered = [near_dedup.words_of(pa.array([" ".join(c)]))[0] for c in [base, *copies]]
    assert all(near_dedup.similar(numbered[0], n) for n in numbered[1:])
    assert not any(near_dedup.similar(a, b) for a, b in itertools.combinations(numbered[1:9], 2))
    rows = [(i, " ".join(c)) for i, c in enumerate([*copies, base])]
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 6000)
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(0, 61)}


def test_copies_among_unlike_texts_with_the_same_passages_are_found(spark):
    draw = random.Random(6)
    base = words(draw, 300)
    texts = []
    for i, edits in enumerate([*[9] * 40, 0, 2]):
        text = list(base)
        for at in draw.sample(range(0, 300, 6), edits):
            text[at] = f"edit{i}"
        texts.append((i, " ".join(text)))
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {**{i: i for i in range(41)}, 41: 40}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, i) for i in range(51, 90)] + [(7, 7), (91, 90)]
    df = spark.createDataFrame(links, "a bigint, b bigint")
    # A limit of few links leads through rounds over several tasks.
    for most in (components.JOINED_LINKS, 5):
        got = components.connected_components(df.repartition(4), most).collect()
        assert {r.node: r.component for r in got} == {
            **dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(50, 90), 50), 90: 90, 91: 90}
    assert components.connected_components(df.limit(0)).count() == 0


def test_benchmark_items_are_found_with_replaced_words(spark):
    draw = random.Random(8)
    item, other = words(draw, 30), words(draw, 30)
    changed = [w if i % 8 else "changed" for i, w in enumerate(item)]
    docs = [(1, " ".join(words(draw, 50) + item + words(draw, 9))), (2, ", ".join(changed).upper()),
            (3, " ".join(item[:12] + words(draw, 40))), (4, None), (5, ""), (None, " ".join(item)), (2, "again")]
    items = [(10, " ".join(item)), (10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "too short")]
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.at_word) for r in found) == [(1, 10, 50), (2, 10, 0)]


def test_parts_of_benchmark_items_and_short_ones_are_found(spark):
    draw = random.Random(9)
    item, long, short = words(draw, 30), words(draw, 200), ["one", "short", "item"]
    around = lambda part: " ".join(words(draw, 40) + part + words(draw, 40))
    docs = [(1, around(long[100:])), (2, around(item[:15] + ["added"] + item[15:])), (3, around(item[:14] + item[15:])),
            (4, around(short)), (5, around(short[:2])), (6, "One short item!"), (7, around(long[50:62]))]
    items = [(10, " ".join(item)), (11, " ".join(long)), (12, " ".join(short))]
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 11), (2, 10), (3, 10), (4, 12), (6, 12)]
    places = {r.doc_id: r.at_word for r in found}
    assert (places[1], places[4], places[6]) == (40, 40, 0)
    assert all(abs(places[i] - 40) <= decontaminate.MAX_SHIFT for i in (2, 3))


def test_backoff_model_is_normalised_and_scores_texts(spark):
    texts = [(i, t) for i, t in enumerate(["a b a c", "A b", "b a b d", None, "c c a b", "d a"])]
    model = katz.fit(spark.createDataFrame(texts, "doc_id bigint, text string"))
    known = model.words.count()
    assert (model.tokens, known) == (22, 5)
    # Texts of one word after "a": their probabilities differ only in that word and the end after it.
    pairs = {(r.before, r.word): r["count"] for r in spark.createDataFrame(texts, "doc_id bigint, text string").select(
        F.coalesce("text", F.lit("")).alias("text")).transform(lambda d: katz._counted(d, pairs=True)).collect()}
    rows = {r.word: r for r in model.words.collect()}
    gains = {r.pair: r.gain for r in model.pairs.collect()}
    import numpy as np
    for before in rows:
        total = 10 ** (model.unseen + rows[before].backoff)
        for word, r in rows.items():
            key = int(katz._pair(np.array([before]).view(np.uint64), np.array([word]).view(np.uint64)).view(np.int64)[0])
            assert (key in gains) == ((before, word) in pairs)
            total += 10 ** (r.chance + rows[before].backoff + gains.get(key, 0))
        assert math.isclose(total, 1, rel_tol=1e-9)
    scored = katz.score(spark.createDataFrame([(1, None), (2, "zz"), (None, "a")], "doc_id bigint, text string"), model)
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in scored.collect()} == {(1, 1, 1), (2, 2, 1), (None, 2, 2)}


def test_unseen_followers_cost_little(spark):
    """Words that were always followed by the same word still leave room for others."""
    texts = spark.createDataFrame([(i, "of the cat sat") for i in range(10)], "doc_id bigint, text string")
    model = katz.fit(texts)
    new = spark.createDataFrame([(0, "of the cat sat"), (1, "of cat"), (2, "dog")], texts.schema)
    scored = {r.text: r for r in new.join(katz.score(new, model), "doc_id").collect()}
    # Ten of ten followers were seen: half an occurrence is free, shared by the other known words and the unknown.
    seen, whole = 9.5 / 10, 50 + 0.5 * 6
    known = 10.5 / whole
    assert math.isclose(scored["of the cat sat"].score, 5 * math.log10(seen), rel_tol=1e-9)
    others = 0.05 / (1 - known) * known
    assert math.isclose(scored["of cat"].score, math.log10(seen) + 2 * math.log10(others), rel_tol=1e-9)
    assert scored["of cat"].score > scored["of cat"].base_score - 3
    assert math.isclose(scored["dog"].base_score, math.log10(0.5 / whole) + math.log10(known), rel_tol=1e-9)


def test_backoff_model_in_many_parts_equals_plain_counting(spark, monkeypatch):
    """Enough words, made up for the test, that the rare ones are looked up in other tasks than the texts."""
    monkeypatch.setattr(katz, "PART_TOKENS", 1000)
    draw = random.Random(3)
    texts = [[f"w{int(draw.paretovariate(0.6))}" for _ in range(200)] for _ in range(120)]
    schema = "doc_id bigint, text string"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    root = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in root.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    earlier = shuffled()
    model = katz.fit(spark.createDataFrame(rows[:100], schema))
    scored = katz.score(spark.createDataFrame(rows, schema), model)
    for _ in range(50):
        if shuffled() <= earlier:
            break
        time.sleep(0.2)
    assert shuffled() <= earlier

    pairs = Counter(p for t in texts[:100] for p in zip([None, *t], [*t, None]))
    count, kept, chance = Counter(), Counter(), Counter()
    for (_, word), n in pairs.items():
        count[word] += n
    whole = sum(count.values()) + 0.5 * (len(count) + 1)
    discount = katz.good_turing(Counter(pairs.values()))
    for (before, word), n in pairs.items():
        kept[before] += n * discount.get(n, 1)
        chance[before] += (count[word] + 0.5) / whole
    most = {w: min(kept[w], count[w] - 0.5) for w in count}

    def probability(before, word):
        own = (count[word] + 0.5) / whole
        if (before, word) in pairs:
            n = pairs[before, word]
            return n * discount.get(n, 1) * most[before] / kept[before] / count[before]
        if before not in count:
            return own
        return own * (1 - most[before] / count[before]) / max(1 - chance[before], 0.5 / whole)

    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        tokens = [*t, None]
        assert (found[i].n_tokens, found[i].n_known) == (201, sum(w in count for w in tokens))
        assert math.isclose(found[i].base_score, sum(math.log10((count[w] + 0.5) / whole) for w in tokens), rel_tol=1e-9)
        assert math.isclose(found[i].score, sum(math.log10(probability(*p)) for p in zip([None, *t], tokens)), rel_tol=1e-9)


def test_quality_rules_on_held_out_texts(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        text = words(draw, 60)
        rows.append((i, " ".join(w + "&&&" for w in text) if i % 4 == 0 else " ".join(text) + ".", int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    rules = quality.fit(df, df.where("doc_id % 5 != 0"), trees=4)
    assert all((r.score >= 0.5) == bool(r.quality) for r in quality.score(df.where("doc_id % 5 = 0"), rules).collect())
    odd = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0)], "doc_id bigint, text string, SCORE double")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, rules).collect())
    assert quality.score(odd, quality.fit(df, df.limit(0))).first().score == 0.5


def test_revisits_take_the_latest_earlier_response(spark):
    ok, same = "HTTP/1.1 200 OK\r\nETag: \"{}\"\r\nContent-Length: 9\r\nServer: a", "HTTP/1.1 304 Not Modified\r\nETag: W/\"{}\"\r\n{}"
    rows = [(1, "response", "HTTP://Host:80/a#x", "2026-01-01 10:00:00", ok.format(1)),
            (2, "response", "http://host/a", "2026-01-03 10:00:00", ok.format(2)),
            (3, "revisit", "http://host/a", "2026-01-02 09:00:00", same.format(1, "Server: b\r\nContent-Length: 0")),
            (4, "revisit", "http://host/a", "2026-01-03 10:00:00", same.format(3, "")),
            (5, "revisit", "http://host/a", "2026-01-01 09:00:00", same.format(1, "")),
            (6, "revisit", "http://host/a", "2026-01-09 09:00:00", None),
            (7, "revisit", None, "2026-01-09 09:00:00", None), (8, "revisit", "http://host/a", None, None)]
    df = spark.createDataFrame(rows, "record_id bigint, warc_type string, target_uri string, at string, http_headers string")
    got = {r.record_id: r for r in revisits.resolve_revisits(df.withColumn("warc_date", F.col("at").cast("timestamp"))).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        3: (1, "resolved"), 4: (1, "changed"), 5: (None, "missing"), 6: (2, "unchecked"), 7: (None, "missing"),
        8: (None, "missing")}
    assert got[3].headers == {"etag": 'W/"1"', "content-length": "9", "server": "b"}


def test_headers_of_a_connection_are_not_merged(spark):
    rows = [(1, "response", "http://h/", 0, "HTTP/1.1 200 OK\r\nETag: 1\r\nX-Hop: old"),
            (2, "response", "http://h/", 0, "HTTP/1.1 200 OK\r\nETag: 1\r\nX-Hop: of the larger id"),
            (3, "revisit", "http://h/", 9000, "HTTP/1.1 304 Not Modified\r\nETag: 1\r\nConnection: close, X-Hop\r\n"
                                              "Keep-Alive: timeout=5\r\nX-Hop: new\r\nAge: 3")]
    df = spark.createDataFrame([*rows, rows[2]], "record_id bigint, warc_type string, target_uri string, at int, http_headers string")
    df = df.withColumn("warc_date", F.timestamp_seconds("at"))
    found = revisits.resolve_revisits(df).collect()
    assert [(r.response_id, r.headers) for r in found] == [(2, {"etag": "1", "x-hop": "of the larger id", "age": "3"})] * 2
    assert revisits.resolve_revisits(df.limit(0)).count() == 0
