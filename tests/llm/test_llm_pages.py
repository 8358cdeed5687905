"""Operators on pages.  All pages and URLs are made up for the tests."""

import gzip

import pytest

from marketlens.llm.url_filter import judge_urls
from marketlens.llm.warc import archives, digest, read_archives, records


def test_records_come_back(spark):
    pages = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 300_000, 6: "<p>é</p>"}
    rows = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h, "z") for i, h in pages.items()], "page_id long, url string, html string, sha1 string")
    got = {r.page_id: r for r in read_archives(archives(rows, archive_bytes=1000)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 6, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    for i, html in pages.items():
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), digest(data))
        assert got[i].payload == (None if got[i].refers_to else data)
    assert read_archives(archives(rows.limit(0))).count() == 0


def test_archives_are_plain_gzip_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "http://a.example/", "one"), (2, None, "two")], "page_id long, url string, html string").coalesce(1)
    content = bytes(archives(rows).first().content)
    (tmp_path / "a.warc.gz").write_bytes(content)
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 2
    assert read_archives(spark.read.format("binaryFile").load(str(tmp_path))).count() == 2
    with pytest.raises(ValueError):
        list(records(content[:-20]))


def test_longest_rule_wins_and_the_rest_is_learned(spark):
    urls = ["http://x.NET/a", "https://www.example.net/en/1", "http://example.net", "http://a.example.com/de/x?y", "http://badexample.com/de/", None,
            "no scheme", "http://cheap-pills.test/buy", "http://library.test/books", "http://q.org#/fr/"]
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = [(f"http://{x}{i}.test/", "block") for x in ("pills", "cheap-", "buy-pills") for i in range(5)]
    table += [(f"http://{x}{i}.test/", "allow") for x in ("library", "books", "school") for i in range(5)]
    labelled = spark.createDataFrame(table, "url string, verdict string")
    got = {r.page_id: r for r in judge_urls(rows, labelled).collect()}
    assert [got[i].rule for i in range(10)] == ["net/", "example.net/en/", None, "example.com/de/", None, None, None, None, None, None]
    assert (got[0].host, got[0].path, got[5].host, got[9].host, got[9].path) == ("x.net", "/a", "", "q.org", "")
    assert (got[7].verdict, got[8].verdict) == ("block", "allow")
    assert judge_urls(rows.limit(0), labelled.limit(0)).count() == 0
