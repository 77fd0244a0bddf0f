"""Judge URLs by allow and block rules held in one trie of reversed host labels and path segments.

A rule names a host and the start of a path.  It fits the host itself and all its
subdomains.  Of the rules that fit, the longest (host and path together) decides.
The trie is sent to the tasks with the function; its size is that of the rule list,
which is configuration and does not grow with the pages.

A null URL, or one without ``://``, has an empty host and path.  URLs that no rule
fits get the default verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # verdict, host, start of the path
RULE = "/rule"  # no host label and no path segment holds a slash before its end
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
HOST = re.compile(r"[^/?#]*")
PATH = re.compile(r"[^?#]*")
SEGMENT = re.compile(r"[^/]*/|[^/]+")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = HOST.match(rest)[0]
    return host.translate(ASCII_LOWER), PATH.match(rest, len(host))[0]


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: host labels from the last to the first, then under ``/`` the path's segments."""
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *whole, last = SEGMENT.findall(path) or [""]
        if last.endswith("/"):
            whole, last = [*whole, last], ""
        for segment in whole:
            node = node.setdefault(segment, {})
        # What follows the last slash of a rule is the start of a segment, not a whole one.
        node.setdefault(RULE, []).append((last, host + path, verdict))
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits."""
    best, node = None, trie
    segments = [*SEGMENT.findall(path), ""]
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        under = node.get("/")
        for segment in segments:
            if under is None:
                break
            for start, rule, verdict in under.get(RULE, ()):
                if segment.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            under = under.get(segment)
    return best


def judge_urls(url: str | Column, rules: Iterable[Rule], default: str = "allow") -> Column:
    """A struct of host, path, rule (null if none fits) and verdict for a URL column."""
    trie = build_trie(rules)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judged(urls: pa.Array) -> pa.Array:
        hosts, paths = zip(*(split_url(u.as_py()) for u in urls)) if len(urls) else ((), ())
        found = [longest_rule(trie, h, p) or (None, default) for h, p in zip(hosts, paths)]
        columns = [hosts, paths, [f[0] for f in found], [f[1] for f in found]]
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"]
        )

    return judged(url)
