"""URL verdicts against a plain search through all entries."""

from __future__ import annotations

import random

import pytest

from farelake.llm import queries, url_filter

ENTRIES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.net", "/en/ads"),
    ("allow", "a.example.net", "/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
    ("block", "", "/private/"),
    ("allow", "twice.org", "/"),
    ("block", "twice.org", "/"),
    ("allow", "twice.org", "/"),
]


def _searched(url):
    """The longest fitting entry by comparing with each of them."""
    rest = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host = rest.split("/")[0].lower()
    path = rest[len(host) :]
    fitting = [
        (len(of.split(".")) if of else 0, len(begun), verdict == "block", of + begun, verdict)
        for verdict, of, begun in ENTRIES
        if (not of or host == of or host.endswith("." + of)) and path.startswith(begun)
    ]
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_longest_entry_decides(spark):
    rng = random.Random(3)
    hosts = ["net", "NET", "example.net", "www.Example.net", "a.example.net", "b.a.example.net", "badexample.net", "twice.org", "x.org", "example.com", "", "."]
    paths = ["", "/", "/en", "/en/", "/en/ads", "/en/adsense/1", "/en//ads", "/de/x", "/fr/", "/private/1", "/a/private/"]
    urls = [f"{rng.choice(['http://', 'https://', '//', ''])}{host}{path}{rng.choice(['', '?q=/en/', '#x://y'])}" for host in hosts for path in paths]
    urls += [None, "", "://", "a?b://net/", "http://net/" + "deep/" * 5000]
    pages = spark.createDataFrame([(number % 90, url, "x", "y") for number, url in enumerate(urls)], "page_id long, url string, verdict string, host string")
    found = url_filter.judged(pages, ENTRIES)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert [tuple(row) for row in found.collect()] == [(number % 90, *_searched(url)) for number, url in enumerate(urls)]
    assert url_filter.judged(pages.limit(0), ENTRIES).isEmpty()


def test_unusable_entries_are_refused(monkeypatch):
    with pytest.raises(ValueError, match="neither"):
        url_filter.trie([("drop", "net", "/")])
    monkeypatch.setattr(url_filter, "MAX_ENTRIES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        url_filter.trie(ENTRIES)


def test_page_verdicts(spark, tmp_path):
    urls = ["http://a.example.net/en/1", "http://a.example.net/es/1", "http://example.com/de/", "http://x.org/fr/2", "http://x.org/en/", "http://net", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {
        0: ("example.net/en/", "allow"),
        1: ("net/", "block"),
        2: ("example.com/de/", "block"),
        3: ("org/fr/", "allow"),
        **dict.fromkeys((4, 5, 6), (None, "allow")),
    }
