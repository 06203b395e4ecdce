"""Encoding by ranks, the filter audit and vector codes against plain computations; the data is made up for the test."""

import base64
import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken

from textmill.llm import filter_audit, rank_bpe, vector_codes

PARTS = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'ll", "'", "re", "1", "½", "é", "日本", "?!",
         "the", "ing", "aaaa", "<|endoftext|>", "​", "İ", "\U0001f600", "_", "xq" * 40, "\0"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def known(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=rank_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ranks_encode_as_the_known_library(spark, rank_file, known):
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += [None, "", " ", "\n\n", "x" * 5000, "=" * 1001, "é" * 700, "ab" * 300 + "ba" * 99, "a", "a"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, IDS string")
    encoded = rank_bpe.encode(df.repartition(3), rank_file)
    assert encoded.columns == ["doc_id", "text", "ids"]
    rows = rank_bpe.decode(encoded, rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == known.encode_ordinary(row.text or ""), row.text
        assert bytes(row.decoded) == (row.text or "").encode()
    assert rank_bpe.encode(df.limit(0), rank_file).count() == 0
    broken = spark.createDataFrame([([127],), ([None, 10 ** 6, -1],), (None,)], "ids array<int>")
    assert [bytes(r.decoded) for r in rank_bpe.decode(broken, rank_file).collect()] == [known.decode_bytes([127]), b"", b""]


def test_long_texts_are_encoded_in_stretches_with_the_same_tokens(rank_file, known):
    draw = random.Random(6)
    text = "".join(draw.choice(PARTS + [" the", " of,", "\nand"]) for _ in range(20000))
    ranks = rank_bpe.Ranks(open(rank_file, "rb").read())
    data = np.frombuffer(text.encode(), np.uint8)
    parts = list(rank_bpe.stretches(data, 500))
    assert len(parts) > 50 and b"".join(p.tobytes() for p in parts) == text.encode()
    found = np.concatenate([ranks.encode(p, np.array([0, len(p)]))[0] for p in parts])
    assert found.tolist() == known.encode_ordinary(text)


def test_every_character_is_cut_as_the_pattern_says(rank_file, known):
    ranks = rank_bpe.Ranks(open(rank_file, "rb").read())
    texts = [f"a{chr(i)}1{chr(i)} {chr(i)}b'{chr(i)}" for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    encoded = [t.encode() for t in texts]
    cuts = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    flat, counts = ranks.encode(np.frombuffer(b"".join(encoded), np.uint8), cuts)
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts):
        assert flat[end - count:end].tolist() == known.encode_ordinary(text), ascii(text)


def test_filter_audit_equals_its_sql(spark):
    draw = random.Random(4)
    words = ["alpha", "Beta", "GAMMA", "the", "of", "a|b", "x", "é", "\U0001f600"]
    texts = [" ".join(draw.choices(words[:draw.randint(1, 9)], k=draw.choice([0, 1, 40, 49, 50, 60, 300])))
             for _ in range(60)]
    texts += [" ".join(f"word{i}" for i in range(70)), "\n\x0b lead and end \t", None, "", None, "x " * 20000]
    rows = [(i, draw.choice([*texts, texts[0]]), draw.choice(["a", "b", None, ""]), "mine") for i in range(500)]
    marks = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 700, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, failed string").repartition(4)
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.filter_cells(docs, labels))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    want = con.sql(filter_audit.FILTER_AUDIT_SQL)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
    assert got.count() == 3 * 600
    assert filter_audit.audit_orders(filter_audit.filter_cells(docs.limit(0), labels)).count() == 0


def test_filter_audit_counts_one_of_repeated_rows_as_the_first(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id int, text string, source string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (None, 1, 1)], "doc_id int, quality int, toxic int")
    cells = filter_audit.filter_cells(docs, labels).collect()
    assert sorted((r.failed, r.n, r.good, r.toxic) for r in cells) == [(1, 1, 0, 0), (17, 2, 2, 2)]


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds with every distance computed."""
    points = np.floor(256 * np.array([v for _, v in vectors], np.float64)).astype(np.int64)
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].copy()
    assigned = lambda: ((points[:, None] - books) ** 2).sum(axis=3).argmin(axis=1)
    for _ in range(rounds):
        nearest = assigned()
        for part in range(parts):
            for entry in range(len(books)):
                own = points[nearest[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    nearest = assigned()
    errors = ((points - np.take_along_axis(books, nearest[:, :, None], axis=0)) ** 2).sum(axis=(1, 2))
    digest = ",".join(str(x) for x in books.transpose(1, 0, 2).ravel())
    return {i: ("".join(f"{c:02x}" for c in code), int(error)) for (i, _), code, error in zip(
        vectors, nearest, errors)}, hashlib.sha256(digest.encode()).hexdigest()


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_vector_codes_equal_plain_rounds(spark, spread):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 32)).astype(np.float32)
    vectors = [(i, (centres[i % 12] + spread * draw.normal(size=32)).astype(np.float32).tolist()) for i in range(3000)]
    # One vector makes up a third of all, and some are equally far from two entries.
    vectors += [(i, vectors[7][1]) for i in range(3000, 4500)]
    odd = [(-5, None), (-4, []), (-3, [1.0] * 31 + [None]), (-2, [float("nan")] * 32), (-1, [float("inf")] * 32),
           (9000, [1.0] * 16), (9001, [1.0] * 31)]
    df = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id int, embedding array<float>, Code string")
    books = vector_codes.fit(df.repartition(5), parts=8, entries=16)
    want, digest = plain_codes(vectors, 8, 16, 2)
    rows = vector_codes.encode(df, books).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and len(rows) == len(vectors)
    assert books.sha256() == digest


def test_whole_subtrees_are_assigned():
    draw = np.random.default_rng(9)
    entries = np.array([[0, 0], [1000, 0], [0, 1000], [0, 1000]], np.float64)
    points = np.floor(entries[draw.integers(0, 4, 5000)] + draw.normal(size=(5000, 2)) * 20)
    order, starts, chosen = vector_codes.assign(points, entries[:3])
    assert len(starts) < 60
    found = np.empty(len(points), int)
    found[order] = np.repeat(chosen, np.diff(np.append(starts, len(order))))
    assert (found == vector_codes.nearest(points, entries)).all()


def test_vector_codes_of_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id int, embedding array<float>")
    books = vector_codes.fit(empty)
    assert vector_codes.encode(empty, books).count() == 0 and books.sha256() == hashlib.sha256(b"").hexdigest()
    rows = spark.createDataFrame([(1, [0.5] * 16), (1, [0.5] * 16), (None, [0.25] * 16)], empty.schema)
    coded = vector_codes.encode(rows, vector_codes.fit(rows)).collect()
    assert [r.error for r in coded] == [0, 0, 0] and len({r.code for r in coded}) == 2
