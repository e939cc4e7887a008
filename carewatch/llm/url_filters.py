"""Allow and block lists for URLs, looked up in one trie.

Rules name a host and the start of a path. The trie holds host labels from the
last to the first and then path segments, so one walk along a URL meets every
rule that fits it, and the last one met is the longest. Lists too long for
every executor to hold are joined with the URLs instead.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session

ALLOW, BLOCK = "allow", "block"
# Every executor gets the whole trie, so longer lists are joined.
MOST_RULES = 1_000_000

RULES = "host string, path string, verdict string"
DEFAULT_RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
                 ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK)]

_AUTHORITY = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")
_TO_LOWER = str.maketrans({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in lower case and the path; both are empty without ://."""
    start = (url or "").find("://")
    if start < 0:
        return "", ""
    host = _AUTHORITY.match(url, start + 3)
    return host[0].translate(_TO_LOWER), _PATH.match(url, host.end())[0]


@dataclass
class Node:
    """A host label or path segment: what may follow it, and rules that end within the next segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    endings: dict[str, tuple[str, str]] = field(default_factory=dict)
    # The different lengths of endings, longest first.
    lengths: list[int] = field(default_factory=list)


class UrlTrie:
    """Rules (host, path start, verdict) for lookup by the longest match: host first, then path."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root = Node()
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.translate(_TO_LOWER).split(".")):
                node = node.labels.setdefault(label, Node())
            *whole, ending = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            node.endings[ending] = (host + path, verdict)
            if len(ending) not in node.lengths:
                node.lengths = sorted([*node.lengths, len(ending)], reverse=True)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, as its text and verdict."""
        node, found = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = self._along_path(node, segments) or found
        return found

    @staticmethod
    def _along_path(node: Node | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            for length in node.lengths:
                if segment[:length] in node.endings and length <= len(segment):
                    found = node.endings[segment[:length]]
                    break
            node = node.segments.get(segment)
            if node is None:
                break
        return found


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = DEFAULT_RULES, otherwise: str = ALLOW) -> DataFrame:
    """Judge every page by its URL: page_id, host, path, rule, verdict.

    A URL that no rule fits, or that is null or has no host, gets the verdict
    ``otherwise`` and a null rule. Repeated rows are judged each, an empty table
    gives no rows, and columns other than page_id and url are not read. Of equal
    rules, the last one counts.
    """
    if len(rules) > MOST_RULES:
        last = {(host.translate(_TO_LOWER), path): (host, path, verdict) for host, path, verdict in rules}
        return judge_by_join(pages, pages.sparkSession.createDataFrame(list(last.values()), RULES), otherwise)
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.match(*p) or (None, otherwise) for p in parts]
            columns = [[h for h, _ in parts], [p for _, p in parts], [r for r, _ in found], [v for _, v in found]]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def judge_by_join(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """The result of ``judge`` for a table of rules (host, path, verdict) of any length.

    A URL meets the rules of its host and of all parent domains. For each of
    these, only path starts of lengths that its rules have are looked up, so a
    host with very many rules costs its URLs no more than one with a few. Of
    equal rules, one that blocks counts. Rules with a null are left out.
    """
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy(_lower(F.col("host")).alias("domain"), F.col("path").alias("start"))
             .agg(F.max(F.struct("verdict", F.concat("host", "path").alias("rule"))).alias("found")))
    rules = session.materialize(rules, "rules")
    lengths = session.materialize(rules.select("domain", F.length("start").alias("length")).distinct(), "lengths")

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    pages = pages.select("page_id", _lower(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    labels = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    tried = (pages.select("host", "path").distinct().select("host", "path", F.explode(labels).alias("labels"))
             .withColumn("domain", F.expr("substring_index(host, '.', -labels)")).join(lengths, "domain")
             .where(F.col("length") <= F.length("path")).withColumn("start", F.left("path", "length")))
    best = (tried.join(rules, ["domain", "start"]).groupBy("host", "path")
            .agg(F.max_by("found", F.struct("labels", "length")).alias("found")))
    # Stored first, so that Spark can split the pages of a URL that very many of them share.
    best = session.materialize(best, "best")
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole pages table by the default rules."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
