"""Resolve "not modified" records of a web archive to the response that they repeat.

A revisit record holds no payload: the server answered that the page had not changed. Each one
is joined to the latest earlier full response of the same canonical URL, its validators are
compared with that response's, and the headers that such an answer may update are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "304 Not Modified" answer may send for the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
DEFAULT_PORT = r"^(http://[^/?]*?):80(?=[/?]|$)|^(https://[^/?]*?):443(?=[/?]|$)"


def canonical_url(url: Column) -> Column:
    """The URL with lower-case scheme and host, sorted query, no default port and no fragment."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)
    rest = F.substr(bare, F.length(host) + 1)
    path, query = F.substring_index(rest, "?", 1), F.regexp_extract(rest, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    whole = F.concat(
        F.lower(host),
        F.when((path == "") & (host != ""), "/").otherwise(path),
        F.when(sorted_query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )
    return F.regexp_replace(whole, DEFAULT_PORT, "$1$2")


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _tag(headers: Column) -> Column:
    """The entity tag for weak comparison."""
    return F.regexp_replace(_header(headers, "etag"), "^W/", "")


def lower_names(headers: Column) -> Column:
    """Header map with lower-case names; of names that then repeat, the first sorted one counts."""
    entries = F.transform(F.array_sort(F.map_entries(headers)), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"]))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    first = F.aggregate(
        entries, empty, lambda kept, e: F.when(F.exists(kept, lambda k: k["key"] == e["key"]), kept).otherwise(F.array_append(kept, e))
    )
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """One row per revisit record, with the response that it repeats and its merged headers.

    ``records`` has record_id, url, fetched_at, kind ("response" or "revisit"), status and
    headers (a map). ``resolution`` is "matched" (a validator agrees), "unchecked" (the two
    share no kind of validator), "changed" (a validator differs) or "missing" (no earlier full
    response); the last two have no merged headers. Entity tags decide before modification
    dates. Equal times are ordered by record_id, and a response at a revisit's own time counts
    as earlier if its id is smaller. Records without a URL or time are "missing".

    The search runs within one URL and ``span`` of time; what the spans before it end with is
    carried over from a table of one row per URL and span, so a hot URL is spread over tasks.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at",
        F.date_trunc(span, "fetched_at").alias("span"), "kind", lower_names(F.col("headers")).alias("headers"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"),
    )
    lost = F.col("page").isNull() | F.col("fetched_at").isNull()
    rows = rows.filter((F.col("kind") == "revisit") | F.col("full"))
    response = F.when(F.col("full"), F.struct("fetched_at", "record_id", "headers"))
    by_time = Window.partitionBy("page", "span").orderBy("fetched_at", "record_id")
    near = rows.filter(~lost).withColumn("near", F.last(response, ignorenulls=True).over(by_time)).filter("kind = 'revisit'")

    latest = F.max_by(response, F.when(F.col("full"), F.struct("fetched_at", "record_id")))
    ends = rows.filter(~lost).groupBy("page", "span").agg(latest.alias("last_full"))
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("page", "span", F.last("last_full", ignorenulls=True).over(before).alias("carried"))

    found = near.join(ends, ["page", "span"], "left").withColumn("found", F.coalesce("near", "carried"))
    found = found.select("record_id", "page", "fetched_at", "headers", "found").unionByName(
        rows.filter(lost & (F.col("kind") == "revisit")).select("record_id", "page", "fetched_at", "headers"),
        allowMissingColumns=True,
    )
    old, new = F.col("found.headers"), F.col("headers")
    tags, dates = _tag(new) == _tag(old), _header(new, "last-modified") == _header(old, "last-modified")
    agrees = F.coalesce(tags, dates)
    resolution = (
        F.when(F.col("found").isNull(), "missing").when(agrees.isNull(), "unchecked").when(agrees, "matched").otherwise("changed")
    )
    updates = F.map_filter(new, lambda k, v: k.isin(UPDATED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    usable = F.col("resolution").isin("matched", "unchecked")
    return found.withColumn("resolution", resolution).select(
        "record_id", F.col("page").alias("canonical_url"), "fetched_at", "resolution",
        F.when(usable, F.col("found.record_id")).alias("response_id"),
        F.when(usable, F.col("found.fetched_at")).alias("response_fetched_at"),
        F.when(usable, merged).alias("headers"),
    )
