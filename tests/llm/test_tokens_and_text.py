"""Row-wise operators against plain computations; every text here is made up for the test."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from textmill.llm import bpe, html_template, language_id, licences

ODD_TEXTS = [None, "", " ", "\n\n", "a", "!!!", "été  déjà\tvu ", "x" * 5000, "the the the", "<|endoftext|> b"]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "mine", 1) for i, t in enumerate(ODD_TEXTS)] + [(1, "", "mine", 1), (None, "b", "mine", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, IDS string, `n words` int").repartition(3)


def test_encoding_equals_the_reference_tokenizer(vocabulary_path):
    draw = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "'s", "'ll", "1", "½", "é", "日本", "?!", "the",
             "ing", "aaaa", "<|endoftext|>", "​", "İ", "\U0001f600", "_", "xq" * 40]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    known = Tokenizer.from_file(vocabulary_path)
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_vocabulary(vocabulary_path)))
    ours = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)]
    assert ours == [x.ids for x in known.encode_batch(texts, add_special_tokens=False)]


def test_tokens_round_trip_with_odd_rows(spark, odd, vocabulary_path):
    encoded = bpe.encode(odd, vocabulary_path)
    assert encoded.columns == ["doc_id", "text", "n words", "ids"]
    rows = bpe.decode(encoded, vocabulary_path).collect()
    assert len(rows) == 12 and all(r.decoded == (r.text or "") for r in rows)
    assert bpe.encode(odd.limit(0), vocabulary_path).count() == 0
    broken = spark.createDataFrame([([127],), ([None, 10 ** 6],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe.decode(broken, vocabulary_path).collect()] == ["�", "", ""]


def test_licence_places_and_spans(odd, spark):
    texts = ["All rights reserved. ALL RIGHTS  reserved, all rights", "Licensed under CC BY-NC 4.0.",
             "x Released under the MIT License. y", "released under the", "under the GNU General Public License now"]
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    found = {r.text: r for r in found}
    assert [(p.label, p.word) for p in found[texts[0]].phrases] == [("reserved", 0), ("reserved", 3)]
    assert [s.label for s in found[texts[1]].spans] == ["cc-by-nc-4.0"]
    assert [(s.label, s.first_word, s.words) for s in found[texts[2]].spans] == [("mit", 1, 5)]
    assert not found[texts[3]].spans and [p.label for p in found[texts[4]].phrases] == ["gpl"]
    rows = licences.find_licences(odd).collect()
    assert all(r.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())) for r in rows)


GRANT = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
         "as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
         "later version.")


@pytest.mark.parametrize("notice, label", [
    (GRANT.format("program", "General", "2"), "gpl-2.0"), (GRANT.format("program", "General", "3"), "gpl-3.0"),
    (GRANT.format("library", "Lesser General", "2.1"), "lgpl-2.1"),
    (GRANT.format("program", "Affero General", "3"), "agpl-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa-4.0"),
    ("Licensed under CC BY-NC-SA 3.0", "cc-by-nc-sa-3.0"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0")])
def test_each_notice_has_its_own_label_alone(notice, label):
    scanner = licences.Scanner(licences.PHRASES, licences.NOTICES)
    texts = pa.array([notice, None, "", "other words " * 9 + notice, "word"])
    _, spans = scanner.scan(*licences.word_hashes(texts, licences.LETTERS))
    assert [[s["label"] for s in found] for found in spans] == [[label], [], [], [label], []]


def test_phrases_stand_where_a_plain_search_finds_them():
    draw = random.Random(7)
    pool = "all rights reserved cc by general public license gnu the version 2 other".split()
    texts = [" ".join(draw.choices(pool, k=draw.randint(0, 200))) for _ in range(200)]
    scanner = licences.Scanner(licences.PHRASES, licences.NOTICES)
    found, _ = scanner.scan(*licences.word_hashes(pa.array(texts), licences.LETTERS))
    for text, places in zip(texts, found):
        words = text.split()
        want = {(label, at) for label, phrase in licences.PHRASES.items() for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()}
        assert {(p["label"], p["word"]) for p in places} == want and len(places) == len(want)


def test_automaton_finds_the_longest_known_run():
    draw = random.Random(2)
    sequences = [[draw.randint(0, 3) for _ in range(12)] for _ in range(4)]
    runs = {tuple(s[a:b]) for s in sequences for a in range(12) for b in range(a + 1, 13)}
    text = [draw.randint(0, 4) for _ in range(400)]
    for at, (_, length) in enumerate(licences.SuffixAutomaton(sequences).read(text)):
        best = max((n for n in range(1, min(12, at + 1) + 1) if tuple(text[at + 1 - n:at + 1]) in runs), default=0)
        assert length == best


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<div class="menu"><p>Home</p><p>News</p></div>{body}<footer>All pages</footer></body></html>"""


def test_page_text_is_that_of_the_article(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>One <b>two\n three<br>four<p>Five</p><form>no</form>" \
              "<div class='comments'><p>me too</p></div></article>"
    pages = [(i, f"http://Host.example/{i}", PAGE.format(body=article)) for i in range(3)]
    pages += [(3, None, None), (4, "x", ""), (5, "http://a/", "<p>left < right")]
    got = {r.page_id: r.text for r in html_template.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "A & B\nOne two three four\nFive"), 3: "", 4: "", 5: "left < right"}


def test_template_text_is_left_out_without_an_article(spark):
    pages = [(i, "http://h/", f"<div><div>Welcome</div><section><p>text {i}</p></section><div>Bye</div></div>")
             for i in range(8)]
    got = html_template.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert all(r.text == f"text {r.page_id}" for r in got)


def test_languages_are_told_apart(spark, odd):
    samples = {"en": "the house of the people and their work was here", "fr": "la maison des gens et leur travail est ici",
               "de": "das haus der leute und ihre arbeit war hier"}
    draw = random.Random(1)
    rows = [(i, lang, " ".join(draw.choices(text.split(), k=12))) for i in range(60) for lang, text in samples.items()]
    df = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "doc_id bigint, lang string, text string")
    model = language_id.fit(df.where("doc_id % 4 != 2"))
    held = language_id.identify(df.where("doc_id % 4 = 2"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held)
    found = {r.text: (r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()}
    assert found[None] == found[""] == found["!!!"] == ("und", 0) and found["a"][0] != "und"
    assert language_id.fit(df.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(df, None).collect()} == {"und"}


def test_template_text_is_left_out_within_an_article(spark):
    pages = [(i, "http://h/", f"<article class='post'><p>text {i}</p><div class='x1'><p>Read our app</p></div>"
                              f"<p>more {i}</p></article>") for i in range(8)]
    got = html_template.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert all(r.text == f"text {r.page_id}\nmore {r.page_id}" for r in got)


def texts_of(spark, pages):
    rows = [(i, "http://h/", page) for i, page in enumerate(pages)]
    found = html_template.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_headings_that_many_pages_have_stay_with_their_text(spark):
    page = "<article><h2>Introduction</h2><p>why {0}</p><h2>Results</h2><p>what {0}</p><h3>Our app</h3><p>Get it</p></article>"
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [
        f"Introduction\nwhy {i}\nResults\nwhat {i}" for i in range(8)]


def test_copies_of_one_article_are_no_template(spark):
    page = "<article><h1>Title</h1><p>The first paragraph.</p><p>The second paragraph.</p>{}</article>"
    text = "Title\nThe first paragraph.\nThe second paragraph."
    assert texts_of(spark, [page.format("")] * 7 + [page.format("<p>Updated.</p>")]) == [text] * 7 + [f"{text}\nUpdated."]


def test_template_tells_the_article_on_pages_without_helpful_tags(spark):
    """Links that differ from page to page are no template text, but stand in a slot of their own."""
    page = ("<div class=a1><div class=b1><p>Welcome to us</p></div><h1>Title {0}</h1><div class=b2><p>A long text on the "
            "subject of this page, number {0}.</p><p>Its second paragraph, also number {0}.</p></div>"
            "<div class=b3><p>Latest: {0}</p></div><div class=b4><p>Bye</p></div></div>")
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [
        f"Title {i}\nA long text on the subject of this page, number {i}.\nIts second paragraph, also number {i}."
        for i in range(8)]


def test_classes_that_do_not_nest_are_no_template():
    root, token = html_template.ROOT, lambda t, parent: {"token": t, "parent": parent}
    page = [token(root, root), token(1, root), token(2, 1)]
    inner = [token(10, 2), token(11, 10), token(12, 1), token(13, 20)]
    strewn = [token(30, 20), token(31, 10), token(32, 2)]
    assert sorted(html_template.nested([page, inner, [token(20, 2)], strewn])) == sorted([root, 1, 2, 10, 11, 12])


@pytest.mark.parametrize("name", ["comment-list", "newsletter-signup", "cookie-banner", "site-footer"])
def test_parts_of_names_mark_what_is_not_article(name):
    page = f"<article><svg-icon></svg-icon><p>text</p><div class='{name}'>no</div><p class='no-sidebar'>more</p></article>"
    assert html_template.article_text(page, set()) == "text\nmore"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article><p>text</p></article>", "<body class='sidebar'><article><p>text</p></article>",
    "<article class='post has-comments'><p>text</p><div class='comments'>no</div></article>",
    "<div class='widget'><main class='search'><p>text</p></main></div><div class='menu'>no</div>",
    "<body class='no-sidebar'><p>text</p><div class='sidebar'>no</div>"])
def test_names_around_an_article_do_not_exclude_it(page):
    assert html_template.article_text(page, set()) == "text"


def test_texts_are_encoded_and_decoded_in_small_parts(spark, vocabulary_path, monkeypatch):
    monkeypatch.setattr(bpe, "with_batch_columns", lambda *given: given[-1])
    words = spark.createDataFrame([("a", [1])], "text string, ids array<int>")
    assert bpe.encode(words, vocabulary_path) <= 1 << 18 and bpe.decode(words, vocabulary_path) <= 1 << 18
