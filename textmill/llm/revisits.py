"""Web-archive revisit records joined with the response they repeat.

A crawler that is told "304 Not Modified" stores a revisit record without a
body. The page it stands for is the latest full response of the same URL
before it. The validators of both are compared, and the headers that such an
answer may update are merged into those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body; a 304 answer cannot change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type"]

# Headers that concern one connection. So do those that ``Connection`` names.
CONNECTION_HEADERS = ["connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info",
                      "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """The URL with lower-case scheme and host, no default port, no fragment, and a path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    start = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    start = F.regexp_replace(F.regexp_replace(start, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    return F.concat(start, F.when((start != "") & ~F.startswith(rest, F.lit("/")), F.concat(F.lit("/"), rest))
                    .otherwise(rest))


def parse_headers(block: Column) -> Column:
    """The header lines of an HTTP block as a map from lower-case names to values.

    Repeated headers are joined by commas; the status line and lines without
    a colon are passed over.
    """
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:/]+:"))
    pairs = F.transform(lines, lambda x: F.struct(F.lower(F.substring_index(x, ":", 1)).alias("name"),
                                                  F.trim(F.regexp_replace(x, "^[^:]*:", "")).alias("value")))
    names = F.array_distinct(pairs["name"])
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_join(
        F.transform(F.filter(pairs, lambda p: p["name"] == n), lambda p: p["value"]), ", ")))


def _tag(headers: Column) -> Column:
    """The entity tag without the mark of a weak one."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame, period: str = "hour") -> DataFrame:
    """One row per revisit record with the response that it repeats.

    ``records`` has ``record_id``, ``warc_type`` (``response`` or ``revisit``),
    ``target_uri``, ``warc_date`` (timestamp) and ``http_headers`` (the HTTP
    status line and headers). Full responses are those of status 200. Returns
    ``record_id``, ``url``, ``warc_date``, ``response_id``, ``response_date``,
    ``outcome`` and merged ``headers``. The outcome is ``resolved``, ``changed``
    if a validator that both have differs, ``unchecked`` if they share none, or
    ``missing`` without an earlier response; the last has the revisit's own
    headers. Of responses at one time the one with the largest id counts; a
    revisit without a URL or date is missing its response. Repeated records give
    repeated rows.

    A URL's records are looked through one ``period`` at a time, and only the
    last response of each goes on to the next, so that a URL with most of all
    records is spread over as many tasks as it has periods.
    """
    headers = parse_headers(F.col("http_headers"))
    status = F.regexp_extract("http_headers", r"^HTTP/\S+\s+(\d+)", 1)
    rows = records.where(F.col("warc_type").isin("response", "revisit")).select(
        "record_id", "warc_date", canonical_url(F.col("target_uri")).alias("url"),
        (F.col("warc_type") == "revisit").alias("is_revisit"), status.alias("status"),
        headers.alias("own"), F.date_trunc(period, "warc_date").alias("period"))
    rows = rows.where("is_revisit OR status = '200'")
    response = F.when(~F.col("is_revisit") & F.col("warc_date").isNotNull() & F.col("url").isNotNull(),
                      F.struct("warc_date", "record_id", F.col("own").alias("headers")))
    # Revisits come first among records of one time: only earlier responses count.
    earlier = Window.partitionBy("url", "period").orderBy(
        "warc_date", F.col("is_revisit").desc(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("found", F.last(response, ignorenulls=True).over(earlier)).where("is_revisit")

    periods = rows.groupBy("url", "period").agg(
        F.max_by(response, F.when(response.isNotNull(), F.struct("warc_date", "record_id"))).alias("last"))
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("url", "period", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = F.coalesce("found", "carried")
    joined = within.join(carried, ["url", "period"], "left").withColumn("response", F.when(
        F.col("warc_date").isNotNull(), found)).drop("found", "carried")

    theirs = F.col("response.headers")
    same_tag = _tag(F.col("own")) == _tag(theirs)
    same_date = F.col("own")["last-modified"] == theirs["last-modified"]
    outcome = (F.when(F.col("response").isNull(), "missing")
               .when(F.coalesce(same_tag, same_date).isNull(), "unchecked")
               .when(F.coalesce(same_tag, same_date), "resolved").otherwise("changed"))
    named = F.transform(F.split(F.coalesce(F.col("own")["connection"], F.lit("")), ","), lambda n: F.lower(F.trim(n)))
    update = F.map_filter("own", lambda name, _: ~name.isin(BODY_HEADERS + CONNECTION_HEADERS)
                          & ~F.array_contains(named, name))
    merged = F.when(F.col("response").isNull(), F.col("own")).otherwise(F.map_concat(
        F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(update), name)), update))
    return joined.select("record_id", "url", "warc_date", F.col("response.record_id").alias("response_id"),
                         F.col("response.warc_date").alias("response_date"), outcome.alias("outcome"),
                         merged.alias("headers"))
