"""Resolving "not modified" captures of a web archive to the responses they stand for.

A crawler that is told a page has not changed stores a revisit record: the
new headers, but no page. The page is that of the latest earlier full
response for the same address. This module finds it by an as-of join on
canonical URL and time, checks that the validators agree, and merges the
headers as a cache would.

A single address may hold a large share of all captures. Time is therefore
cut into spans: the join looks for the response inside the span, and a
table of each span's last response supplies what came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADERS = "array<struct<name: string, value: string>>"
# Headers of a 304 response that never replace stored ones: those that describe
# the body, which a 304 does not have, and those of one connection only.
KEPT_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range",
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
URL = r"^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host, port, path and query in one form; NULL for NULL.

    Drops scheme, user, fragment, a leading ``www.`` and default ports,
    lower-cases the host, and sorts the parameters.
    """
    part = lambda i: F.regexp_extract(url, URL, i)
    host = F.regexp_replace(F.rtrim(F.lower(part(2))), r"^www\d*\.|\.$", "")
    port = F.when(part(3).isin("", "80", "443"), F.lit("")).otherwise(F.concat(F.lit(":"), part(3)))
    path = F.when(part(4) == "", F.lit("/")).otherwise(F.rtrim(part(4)))
    query = F.array_join(F.array_sort(F.filter(F.split(part(5), "&"), lambda p: p != "")), "&")
    return F.when(url.isNotNull(), F.concat(host, port, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit(""))))


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, in any case; NULL if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, with those of the revisit in place of stored ones of the same name."""
    allowed = F.filter(fresh, lambda h: ~F.coalesce(F.lower(h["name"]).isin(*KEPT_HEADERS), F.lit(True)))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), allowed)


def resolve_revisits(records: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, response_id, outcome, headers, payload_digest, payload_bytes.

    ``records`` has record_id, kind (``response`` or ``revisit``), url,
    captured_at, headers (an array of name and value), payload_digest and
    payload_bytes. ``outcome`` is

    - ``resolved``: the latest earlier response fits; headers are merged and
      the payload columns are the response's;
    - ``changed``: its entity tag, or its date of last change if no tag was
      sent, differs from the revisit's, so the page is unknown;
    - ``missing``: the address has no earlier response.

    In the last two cases headers are the revisit's own and the payload
    columns NULL. Of responses at one instant the one with the largest
    record_id counts, and a response at the revisit's own instant is not
    earlier. A NULL url or time leaves a revisit missing; NULL headers are
    none. Repeated revisits each give a row; records of other kinds and
    other columns are ignored; an empty table gives no rows.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    response = F.struct("at", "record_id", "headers", "payload_digest", "payload_bytes")
    events = (
        records.where(F.col("kind").isin("response", "revisit"))
        .select(
            "record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("address"), at.alias("at"),
            F.coalesce("headers", F.expr(f"cast(array() as {HEADERS})")).alias("headers"), "payload_digest", "payload_bytes",
        )
        .withColumn("response", F.when((F.col("kind") == "response") & F.col("at").isNotNull(), response))
        .withColumn("span", F.floor(F.col("at") / (span_seconds * 1_000_000)))
    )
    placed = events.where("address is not null and at is not null")
    spans = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier_spans = (
        placed.groupBy("address", "span").agg(F.max("response").alias("latest"))
        .select("address", "span", F.last("latest", ignorenulls=True).over(spans).alias("before"))
    )
    inside = Window.partitionBy("address", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("inside", F.max("response").over(inside)).where("kind = 'revisit'").join(earlier_spans, ["address", "span"])
    lost = events.where("kind = 'revisit' and (address is null or at is null)").withColumn("stored", F.col("response"))
    columns = ["record_id", "url", "captured_at", "headers", "stored"]
    matched = found.withColumn("stored", F.coalesce("inside", "before")).select(*columns).unionAll(lost.select(*columns))

    stored = F.col("stored")
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    changed = F.when(
        tag(F.col("headers")).isNotNull(), ~tag(F.col("headers")).eqNullSafe(tag(stored["headers"]))
    ).otherwise(F.coalesce(header(F.col("headers"), "last-modified") != header(stored["headers"], "last-modified"), F.lit(False)))
    outcome = F.when(stored.isNull(), "missing").when(changed, "changed").otherwise("resolved")
    resolved = F.col("outcome") == "resolved"
    return matched.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", stored["record_id"].alias("response_id"), "outcome",
        F.when(resolved, merged_headers(stored["headers"], F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, stored["payload_digest"]).alias("payload_digest"),
        F.when(resolved, stored["payload_bytes"]).alias("payload_bytes"),
    )
