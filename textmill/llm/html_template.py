"""Main text of web pages, found by deducing the template of each host.

A page is read as tokens: elements with the path that leads to them, and
blocks of text with theirs. Tokens that occur equally often in each of a
host's pages share an occurrence vector and form an equivalence class. Classes
found in many pages, each nested in one other, are the host's template. The text
that is not part of it fills the template's slots. Where a page marks its
article, the article's slots are the text; elsewhere those of the innermost
template element that holds most of the page's own text are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from textmill.llm.batches import others, quoted, with_batch_columns
from textmill.llm.joins import attach_by_key
from textmill.operators.joins import DEFAULT_BROADCAST_BYTES, table_bytes

# A class belongs to the template if it has this many tokens, in this many of
# the host's pages and in this share of them.
MIN_CLASS_TOKENS = 3
MIN_PAGES = 5
MIN_PAGE_SHARE = 0.5

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)(?=[\s/>]|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*)>?"
    r"|<[!?/][^>]*>?|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
# Elements that end when another of the same name begins.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HOLDS_UNNESTED = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "blockquote"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements, and words of names in class, id or role, that hold no article text beside or inside
# an article. On the page, the article itself or what is around it they say nothing of its text.
ASIDE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "footer", "login", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar",
               "social", "sponsor", "sponsored", "subscribe", "widget"}
# Names with these words tell what an element has or lacks, not what it is.
STATE_WORDS = {"closed", "disabled", "enabled", "free", "has", "hide", "no", "not", "open", "with", "without"}
# Beside an article; inside it a header has the article's title.
HEADER_NAMES = {"header", "main-header", "site-header"}
ARTICLE = {"article", "main"}

# Elements that can hold a whole article, and the share of a page's own text that
# one of them must have to be taken for it.
CONTAINERS = {"html", "body", "div", "section", "center"}
MIN_TEXT_SHARE = 0.7

# Pages with the same long blocks count as one page. Those are the longest ones, this
# many, and all with this share of the page's text.
LONGEST_BLOCKS = 3
LONG_BLOCK_SHARE = 0.1


def names_aside(name: str) -> bool:
    """Whether a class name, id or role is that of an element without article text."""
    words = re.split(r"[^a-z0-9]+", name)
    return not ASIDE_WORDS.isdisjoint(words) and STATE_WORDS.isdisjoint(words)


def blocks(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The tokens of a page: ``(path, text, in article, aside)``; elements have no text.

    Text is decoded, with each run of white space as one space; inline
    elements and line breaks do not end a block.
    """
    # Open elements: name, path, in article, aside by an element, aside by a name.
    opened: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
    text: list[str] = []

    def block() -> Iterator[tuple[str, str, bool, bool]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            _, path, article, aside, named = opened[-1]
            yield path, joined, article, aside or named

    for piece in PIECES.finditer(page):
        if piece["text"]:
            text.append(piece["text"])
            continue
        name = (piece["name"] or "").lower()
        if name in EMPTY:
            if name in ("br", "hr"):
                text.append(" ")
            continue
        if not name or name in INLINE:
            continue
        yield from block()
        names = [x[0] for x in opened]
        if piece["end"]:
            if name in names[1:]:
                del opened[len(names) - 1 - names[::-1].index(name):]
            continue
        if name in UNNESTED:
            for at in range(len(names) - 1, 0, -1):
                if names[at] == name:
                    del opened[at:]
                    break
                if names[at] in HOLDS_UNNESTED:
                    break
        values = [v.strip("\"'").lower() for v in NAMES.findall(piece["attributes"])]
        words = [w for v in values for w in re.split(r"[^a-z0-9]+", v) if w]
        _, path, article, aside, named = opened[-1]
        aside = aside or name in ASIDE_ELEMENTS or not article and name == "header"
        if name in ARTICLE and not article:
            named = False
        elif name not in ("html", "body"):
            whole = {w for v in values for w in v.split()}
            named = named or any(map(names_aside, whole)) or not article and not HEADER_NAMES.isdisjoint(whole)
        opened.append((name, f"{path}/{'.'.join([name, *words])}", article or name in ARTICLE, aside, named))
        yield opened[-1][1], "", opened[-1][2], aside or named
    yield from block()


def token(path: str, text: str) -> int:
    """The 64-bit number of an element or a block of text."""
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}") - (1 << 63)


def article_text(page: str, template: set[int]) -> str:
    """The article's blocks, one a line.

    They are the slots of the marked article, or of the element that
    ``main_element`` finds if the page marks none. A heading that many pages
    have, such as "Results", belongs to the text that follows it.
    """
    found = [(path, text, article) for path, text, article, aside in blocks(page) if text and not aside]
    marked = [b for b in found if b[2]]
    found = [(path, text, token(path, text) not in template) for path, text, _ in marked or found]
    if not marked and template:
        within = main_element([(path, text) for path, text, slot in found if slot], template)
        found = [b for b in found if f"{b[0]}/".startswith(f"{within}/") or b[2] and element_name(b[0]) == "h1"]
    kept: list[str] = []
    following = ""
    for path, text, slot in reversed(found):
        heads = element_name(path) in HEADINGS and f"{following}/".startswith(path.rpartition("/")[0] + "/")
        if slot or following and heads:
            kept.append(text)
            following = path
        else:
            following = ""
    # A host that repeats one article has no slots in it; then all of it is the text.
    return "\n".join(reversed(kept) if kept else [text for _, text, _ in found])


def element_name(path: str) -> str:
    """The name of the last element of a path."""
    return path.rpartition("/")[2].partition(".")[0]


def main_element(slots: list[tuple[str, str]], template: set[int]) -> str:
    """The path of the innermost template element with most of the text in ``slots``, or an empty one."""
    sizes: Counter[str] = Counter()
    for path, text in slots:
        while path:
            sizes[path] += len(text)
            path = path.rpartition("/")[0]
    enough = MIN_TEXT_SHARE * sum(len(text) for _, text in slots)
    return max((path for path, size in sizes.items() if size >= enough and element_name(path) in CONTAINERS
                and token(path, "") in template), key=len, default="")


def page_tokens(page: str) -> tuple[dict[int, int], Counter[int], int]:
    """The element around each token of a page, the token's number, and a hash of the long blocks.

    The page itself is a token around all others.
    """
    parents, times, found = {ROOT: ROOT}, Counter([ROOT]), set()
    for path, text, _, aside in blocks(page):
        number = token(path, text)
        parents[number] = token(path if text else path.rpartition("/")[0], "")
        times[number] += 1
        if text and not aside:
            found.add(text)
    texts = sorted(found, key=lambda t: (-len(t), t))
    enough = LONG_BLOCK_SHARE * sum(map(len, texts))
    return parents, times, token("", "\n".join(t for i, t in enumerate(texts) if i < LONGEST_BLOCKS or len(t) >= enough))


ROOT = token("", "")


def nested(classes: list[list[dict]]) -> list[int]:
    """The tokens of those classes that nest into one another.

    ``classes`` has the ``token`` and its ``parent`` for each member. A class
    stands in the class around most of its outermost members; members that stand
    elsewhere share its occurrences by chance, and a class of few tokens does.
    """
    class_of = {m["token"]: number for number, members in enumerate(classes) for m in members}
    parent_of = {m["token"]: m["parent"] for members in classes for m in members}
    template: list[int] = []
    for number, members in enumerate(classes):
        around: dict[int, int | None] = {}
        for member in members:
            at = member["token"]
            first = None
            while at != ROOT and at in parent_of:
                at = parent_of[at]
                if class_of.get(at) == number:
                    first = number
                    break
                first = class_of.get(at) if first is None else first
            around[member["token"]] = first
        outer = Counter(a for a in around.values() if a != number)
        home = min(outer, key=lambda a: (-outer[a], a is not None, a or 0), default=None)
        own = [t for t, a in around.items() if a in (number, home)]
        if len(own) >= MIN_CLASS_TOKENS:
            template += own
    return template


def host_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` its number of different ``pages`` and the tokens of its ``template``.

    ``pages`` has ``host`` and ``html``. Copies of one article count as one
    page. Occurrence vectors are compared by an order-free sum of hashes over all
    pages of the host, so that they are never gathered. Only tokens of at least
    ``MIN_PAGE_SHARE`` of the pages are, which are at most twice as many as a
    page has on average.
    """
    def make_worker():
        def worker(texts: pa.Array) -> list[pa.Array]:
            found = [page_tokens(page or "") for page in texts.to_pylist()]
            return [pa.array([look for _, _, look in found], pa.int64()),
                    pa.array([[{"token": t, "parent": parents[t], "times": n} for t, n in sorted(times.items())]
                              for parents, times, _ in found], TOKEN_ROWS)]
        return worker

    number = StructType([StructField("token", LongType()), StructField("parent", LongType()),
                         StructField("times", IntegerType())])
    fields = StructType([StructField("look", LongType()), StructField("tokens", ArrayType(number))])
    counted = with_batch_columns(pages, "html", fields, make_worker, drop=["html"])
    different = counted.groupBy("host", "look").agg(F.min("tokens").alias("tokens"))
    vectors = (different.select("host", "look", F.inline("tokens"))
               .groupBy("host", "token").agg(
                   F.min("parent").alias("parent"), F.count("*").alias("in_pages"),
                   F.sum(F.xxhash64("look", "times").cast("decimal(38,0)")).alias("vector"))
               .where(F.col("in_pages") >= MIN_PAGES).checkpoint())
    sizes = vectors.where(F.col("token") == ROOT).select("host", F.col("in_pages").alias("pages"))
    classes = (vectors.join(sizes, "host").where(F.col("in_pages") >= MIN_PAGE_SHARE * F.col("pages"))
               .groupBy("host", "pages", "in_pages", "vector")
               .agg(F.sort_array(F.collect_list(F.struct("token", "parent"))).alias("members"))
               .groupBy("host", "pages").agg(F.sort_array(F.collect_list("members")).alias("classes")))

    def make_nester():
        return lambda hosts: [pa.array([nested(c) for c in hosts.to_pylist()], pa.list_(pa.int64()))]

    return with_batch_columns(classes, "classes", StructType([StructField("template", ArrayType(LongType()))]),
                              make_nester, drop=["classes"])


TOKEN_ROWS = pa.list_(pa.struct([("token", pa.int64()), ("parent", pa.int64()), ("times", pa.int32())]))


def extract_text(df: DataFrame, page: str = "html", url: str = "url", page_id: str = "page_id",
                 column: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the main text of each page as ``column``, replacing one of that name.

    Blocks of the article are joined by line breaks. Null and empty pages give
    an empty text; long pages are read whole, and repeated rows give repeated
    texts. Pages without a host are taken for one host's; a host with few
    different pages has no template, and then only the roles of elements count.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(quoted(url)), r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    templates = host_templates(df.select(host.alias("host"), F.col(quoted(page)).alias("html"))).checkpoint()
    size = table_bytes(templates)
    staged = df.select(*[F.col(quoted(c)) for c in others(df, ["page_host"])], host.alias("page_host"))
    templates = templates.withColumnRenamed("host", "page_host")
    if size <= DEFAULT_BROADCAST_BYTES:
        joined = staged.join(F.broadcast(templates), "page_host", "left")
    else:
        joined = attach_by_key(staged, templates, "page_host", "pages", F.xxhash64(quoted(page_id)), df.count())
    joined = joined.select(*[F.col(quoted(c)) for c in others(df, ["page_host"])],
                           F.struct(F.col(quoted(page)).alias("html"), "template").alias("page_input"))

    def make_worker():
        def worker(rows: pa.Array) -> list[pa.Array]:
            pages, templates = rows.flatten()
            return [pa.array([article_text(p or "", set(t or ())) for p, t in
                              zip(pages.to_pylist(), templates.to_pylist())], pa.string())]
        return worker

    return with_batch_columns(joined, "page_input", StructType([StructField(column, StringType())]),
                              make_worker, drop=["page_input", *drop])
