"""Allow and block pages by URL patterns.

A rule is a pattern over the page's host and path.  ``*`` stands for any
characters, ``^`` for a separator or the end, and a leading ``||`` anchors the
pattern at a host or any of its subdomains.  Every pattern that has a whole
word in it is filed under the word that is rarest among the URLs to judge; a
URL only meets the rules filed under its own words, and only for those does a
regular expression run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import lower_ascii

BROADCAST_BYTES = 32 * 1024 * 1024


class UrlRule(NamedTuple):
    """A pattern, its verdict, and its priority over other rules that fit."""

    pattern: str
    verdict: str
    priority: int = 0


#: Advertising, tracking and spam addresses, and help pages worth keeping on any host.
COMMON_RULES = (
    UrlRule("||ads-track.", "block"),
    UrlRule(".ads-track.", "block"),
    UrlRule("/ads/", "block"),
    UrlRule("/adserver/", "block"),
    UrlRule("||doubleclick.", "block"),
    UrlRule("-pills.", "block"),
    UrlRule("||casino^", "block"),
    UrlRule(".casino.", "block"),
    UrlRule("/viagra^", "block"),
    UrlRule("/wp-login.php", "block"),
    UrlRule("/cgi-bin/", "block"),
    UrlRule("/privacy-policy^", "allow", 1),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def pattern_regex(pattern: str) -> str:
    """The regular expression, over host followed by path, that a pattern stands for."""
    anchored = pattern.startswith("||")
    parts = {"*": r"[\s\S]*", "^": r"(?:[^A-Za-z0-9_.%-]|\z)"}
    body = "".join(parts.get(c) or re.escape(c) for c in pattern[2 * anchored:])
    return (r"\A(?:[^/]*\.)?" if anchored else "") + body


def whole_words(pattern: str) -> list[str]:
    """Words that stand whole in every URL the pattern fits."""
    anchored = pattern.startswith("||")
    body = pattern[2 * anchored:]
    words = []
    for m in re.finditer(r"[A-Za-z0-9]+", body):
        left = body[m.start() - 1] != "*" if m.start() else anchored
        right = m.end() < len(body) and body[m.end()] != "*"
        if left and right:
            words.append(m[0].lower())
    return words


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``pattern``, ``priority`` and ``verdict`` to the pages.

    Of the rules that fit, the highest priority wins, then the longest pattern,
    then the first in the alphabet.  A URL that no rule fits gets ``default``
    and a null pattern; so does a null URL, whose host and path are empty.
    Repeated pages are all kept.  Input columns of the same names are replaced.
    """
    added = ["host", "path", "pattern", "priority", "verdict"]
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in added]
    judged = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")
    hits = _winners(judged.select(target.alias("_target")), rules)
    return (judged.withColumn("_target", target).join(hits, "_target", "left")
            .select(*(F.col(f"`{c}`") for c in kept), "host", "path", "_rule.pattern", "_rule.priority",
                    F.coalesce("_rule.verdict", F.lit(default)).alias("verdict")))


def _winners(targets: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """The winning rule of each distinct host and path that some rule fits."""
    spark = targets.sparkSession
    words = F.array_distinct(F.regexp_extract_all(lower_ascii(F.col("_target")), F.lit("[a-z0-9]+"), F.lit(0)))
    of_rule = {rule: whole_words(rule.pattern) for rule in dict.fromkeys(rules)}
    known = sorted({w for ws in of_rule.values() for w in ws})
    # one row for each word of the rules at most, whatever the number of pages
    counts = dict(targets.select(F.explode(F.array_intersect(words, F.lit(known).cast("array<string>"))).alias("w"))
                  .groupBy("w").count().collect()) if known else {}
    index = [(min(ws, key=lambda w: (counts.get(w, 0), w), default=""), pattern_regex(r.pattern), r.priority,
              len(r.pattern), r.pattern, r.verdict) for r, ws in of_rule.items()]
    schema = "_word string, regex string, priority int, size int, pattern string, verdict string"
    filed = spark.createDataFrame(index, schema)
    if sum(len(str(row)) for row in index) <= BROADCAST_BYTES:
        filed = F.broadcast(filed)
    # rules with no whole word are filed under the empty word, which every URL has
    candidates = targets.select("_target", F.explode(F.concat(words, F.array(F.lit("")))).alias("_word"))
    best = F.max_by(F.struct("pattern", "priority", "verdict"),
                    F.struct("priority", "size", F.col("pattern").alias("p")))
    return (candidates.join(filed, "_word").where(F.expr("_target rlike regex"))
            .groupBy("_target").agg(best.alias("_rule")))
