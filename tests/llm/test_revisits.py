import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sensorlake.llm.revisits import KEPT_HEADERS, canonical_url, resolve_revisits

RECORDS = (
    "record_id bigint, kind string, url string, captured_at timestamp, headers array<struct<name: string, value: string>>, "
    "payload_digest string, payload_bytes bigint, address string, span string"
)
START = datetime(2026, 1, 1)


def _records(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], RECORDS)


def test_addresses_in_one_form(spark):
    same = [
        ("HTTP://www.Example.com:80/a?b=2&a=1#top", "example.com/a?a=1&b=2"),
        ("https://user:pw@example.com", "example.com/"),
        ("http://example.com:8080/A/", "example.com:8080/A/"),
        (None, None),
    ]
    df = spark.createDataFrame(same, "url string, want string")
    assert df.where(~canonical_url(F.col("url")).eqNullSafe(F.col("want"))).count() == 0


def _expected(rows, revisit):
    """The outcome found by looking through all earlier responses."""
    _, _, url, at, headers, _, _ = revisit
    earlier = [r for r in rows if r[1] == "response" and r[2] == url and None not in (url, at, r[3]) and r[3] < at]
    if not earlier:
        return None, "missing", headers or [], None
    stored = max(earlier, key=lambda r: (r[3], r[0]))
    first = lambda hs, name: next((v for n, v in hs or [] if n.lower() == name), None)
    tag, date = first(headers, "etag"), first(headers, "last-modified")
    if tag is not None and tag.removeprefix("W/") != (first(stored[4], "etag") or "").removeprefix("W/"):
        return stored[0], "changed", headers, None
    if tag is None and date and first(stored[4], "last-modified") not in (None, date):
        return stored[0], "changed", headers, None
    fresh = [h for h in headers or [] if h[0].lower() not in KEPT_HEADERS]
    names = {n.lower() for n, _ in fresh}
    return stored[0], "resolved", [h for h in stored[4] or [] if h[0].lower() not in names] + fresh, stored[5]


def test_revisits_equal_a_search_of_all_responses(spark):
    draw = random.Random(2)
    rows = []
    for i in range(500):
        kind = draw.choice(["response", "revisit", "revisit", "request"])
        url = draw.choice(["http://a.com/", "http://a.com/", "http://b.com/x", None])
        at = draw.choice([None, *(START + timedelta(hours=draw.randrange(400)) for _ in range(20))])
        headers = [("ETag", draw.choice(['"1"', 'W/"1"', '"2"']))] * draw.randrange(2) + [("Last-Modified", draw.choice("xy"))] * draw.randrange(2)
        headers += [("Content-Length", str(i)), ("Cache-Control", str(i)), ("X-Only", "r")][: draw.randrange(4)]
        rows.append((i, kind, url, at, draw.choice([headers, headers, headers, None]), f"d{i}", i))
    want = {r[0]: _expected(rows, r) for r in rows if r[1] == "revisit"}
    for span_seconds in (7200, 86_400 * 365):
        got = resolve_revisits(_records(spark, rows), span_seconds).collect()
        assert len(got) == len(want)
        assert {r["record_id"]: (r["response_id"], r["outcome"], [tuple(h) for h in r["headers"]], r["payload_digest"]) for r in got} == want


def test_no_records_give_no_rows(spark):
    assert resolve_revisits(_records(spark, [])).count() == 0
