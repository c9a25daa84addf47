"""Web archives by round trip and address rules against a plain loop; all pages are made up."""

from __future__ import annotations

import base64
import hashlib
from urllib.parse import quote

from stationlake.llm.url_rules import Rule, judge_urls
from stationlake.llm.web_archive import assemble_captures, read_records, write_archives

PAGES = [(3, "http://a.example/x", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (4, "http://c.example/\r\nX: y", ""),
         (None, "u", "<p>é</p>"), (5, "http://d.example/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 3), (1, "http://b.example/", "<p>é</p>")]


def test_captures_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch_dir}/warc", "2024-01-31T00:00:00Z")
    captures = assemble_captures(read_records(spark, f"{scratch_dir}/warc")).collect()
    assert len(captures) == len(PAGES)
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    found = sorted((c["metadata"][0]["block"].decode().strip(), c["response"]["payload_digest"], c["response"]["payload_bytes"]) for c in captures)
    assert found == sorted((f"page: {'' if i is None else i}".strip(), digest(t), len((t or "").encode())) for i, _, t in PAGES)
    by_id = {c["capture_id"]: c for c in captures}
    for c in captures:
        assert c["request"]["type"] == "request" and len(c["metadata"]) == 1
        if c["response"]["type"] == "revisit":
            assert by_id[c["response"]["refers_to"]]["response"]["payload_digest"] == c["response"]["payload_digest"]
        else:
            assert digest(c["response"]["block"].split(b"\r\n\r\n", 1)[1].decode()) == c["response"]["payload_digest"]
    # Three rows hold the same page: the one with the smallest id is stored once.
    same = [c for c in captures if c["response"]["payload_digest"] == digest("<p>é</p>")]
    stored = [c for c in same if c["response"]["type"] == "response"]
    assert len(same) == 4 and [c["metadata"][0]["block"] for c in stored] == [b"page: 1\r\n"]


def test_small_payloads_are_always_stored(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", t) for i, t in enumerate(["a", "a", "long page", "long page"])], "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/warc", "2024-01-31T00:00:00Z", min_revisit_bytes=5)
    kinds = [r["type"] for r in read_records(spark, f"{scratch_dir}/warc").collect()]
    assert kinds.count("response") == 3 and kinds.count("revisit") == 1


def test_rules_against_a_plain_loop(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/ads"), Rule("block", "é", "/")]
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/", "http://a.example.com/en/1", "http://example.com/EN/",
            "http://x.net/adserver", "http://xnet/ads", "http://é/", "http://com", "http://com/?a://b/", "x://y.com:80/en/", "http://example.com\n/en/"]
    urls += ["http://h/" + quote("ü/")] * 2
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(frame, rules, default="allow").orderBy("page_id").collect()
    for url, row in zip(urls, rows, strict=True):
        rest = (url or "").partition("://")[2]
        end = next((k for k, c in enumerate(rest) if c in "/?#"), len(rest))
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host, path, best and best.text, best.verdict if best else "allow"), url
    assert judge_urls(frame.limit(0), rules).count() == 0
    assert judge_urls(frame, []).where("rule is not null").count() == 0
