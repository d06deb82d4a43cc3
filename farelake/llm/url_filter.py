"""URL filter: allow and block entries in a trie of reversed host labels and path segments.

An entry covers its host and all subdomains, for paths that begin with its
path.  Of several entries that cover a URL the longest one decides: the one
with most host labels, then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.text import strings

ALLOW, BLOCK = "allow", "block"
# The trie is sent to every executor; a million entries take about half a gigabyte there.
MAX_ENTRIES = 1_000_000

_LOWER = {code: code + 32 for code in range(65, 91)}
_VERDICT = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])


@dataclass
class _Node:
    """Children by the next label or whole segment, and the entries that end here by the beginning of the next segment."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    entries: dict[str, tuple[str, str]] = field(default_factory=dict)


def parts(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://`` or for a null URL."""
    rest = (url or "").partition("://")[2]
    before = min((at for at in (rest.find("?"), rest.find("#")) if at >= 0), default=len(rest))
    host, slash, path = rest[:before].partition("/")
    return host.translate(_LOWER), slash + path


def trie(entries: Iterable[tuple[str, str, str]]) -> _Node:
    """The trie of (verdict, host, path) entries, at most ``MAX_ENTRIES``; of equal ones a block entry holds.

    An empty host stands for all hosts.
    """
    root = _Node()
    for number, (verdict, host, path) in enumerate(entries):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"neither {ALLOW} nor {BLOCK}: {verdict}")
        if number >= MAX_ENTRIES:
            raise ValueError(f"more than {MAX_ENTRIES} entries do not fit an executor")
        node, host = root, host.translate(_LOWER)
        for label in reversed(host.split(".")) if host else ():
            node = node.labels.setdefault(label, _Node())
        *whole, begun = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, _Node())
        if node.entries.get(begun, (ALLOW,))[0] == ALLOW:
            node.entries[begun] = (verdict, host + path)
    return root


def longest_match(root: _Node, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and text of the longest entry that covers the host and path, if any does."""
    node, hosts = root, [root]
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for node in reversed(hosts):
        found = None
        for segment in segments:
            fitting = [begun for begun in node.entries if segment.startswith(begun)]
            if fitting:
                found = node.entries[max(fitting, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def verdict(pages: DataFrame, entries: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> Callable[[str], Column]:
    """A column function of a URL column: host, path, the deciding entry (null if none covers the URL) and verdict."""
    root = pages.sparkSession.sparkContext.broadcast(trie(entries))

    def judge(urls: pa.Array) -> pa.Array:
        found = []
        for url in strings(urls):
            host, path = parts(url)
            decision, rule = longest_match(root.value, host, path) or (otherwise, None)
            found.append({"host": host, "path": path, "rule": rule, "verdict": decision})
        return pa.array(found, _VERDICT)

    return F.arrow_udf(judge, "host string, path string, rule string, verdict string")


def judged(pages: DataFrame, entries: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    Pages that no entry covers, among them those without a URL, get the
    verdict ``otherwise``.  Each row is judged on its own, so repeated rows
    give repeated results, and an empty table gives none.
    """
    return pages.select("page_id", verdict(pages, entries, otherwise)("url").alias("_verdict")).select("page_id", "_verdict.*")
