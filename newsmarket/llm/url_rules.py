"""Allow and block decisions for URLs, carried over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.llm.components import connected_components
from newsmarket.session import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*\shref\s*=\s*["']?([^"'\s>]+)"""
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_REFRESH = r"""(?is)<meta\b(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*;\s*url\s*=\s*["']?([^"'\s>]+)"""


class UrlRule(NamedTuple):
    """A host with all its subdomains and the start of a path, to allow or to block."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _node(url: str) -> Column:
    """One number for all spellings of an address that differ in the case of scheme and host."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    return F.xxhash64(F.concat(F.translate(root, _UPPER, _LOWER), F.substr(F.col(url), F.length(root) + 1)))


def absolute_url(link: Column, page: Column) -> Column:
    """Where a link on the page leads: a whole address, or one relative to the page's scheme, host or folder.

    An empty link stays empty.
    """
    scheme, root = F.regexp_extract(page, r"(?s)^(.*?:)//", 1), F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    path = url_path(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*\z", ""))
    own = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    target = F.when(own.startswith("/"), own).when(own == "", path).otherwise(F.concat(folder, own))
    return (F.when((link == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(scheme, link))
            .otherwise(F.concat(root, _without_dots(target), F.substr(link, F.length(own) + 1))))


def _without_dots(path: Column) -> Column:
    """The path with its steps ``.`` and ``..`` taken."""
    steps = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/", -1)
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda a, step: (
        F.when(step == ".", a).when(step == "..", F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(1))))
        .otherwise(F.concat(a, F.array(step)))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def page_redirects(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` URLs of pages that name another address for themselves.

    Those are canonical links and refresh headers in the HTML outside of
    comments, and the redirects that servers give as a rule: to https, without
    ``www.`` and without a fragment.
    """
    plain = F.regexp_replace(F.regexp_replace("url", r"(?s)#.*$", ""), r"(?i)^https?://(www\.)?", "https://")
    shown = F.when(F.contains("html", F.lit("<!--")), F.regexp_replace("html", _COMMENT, " ")).otherwise(F.col("html"))
    named = [absolute_url(F.regexp_extract(shown, pattern, 1), F.col("url")) for pattern in (_CANONICAL, _REFRESH)]
    return (pages.where("url is not null").select(F.col("url").alias("source"), F.explode(F.array(plain, *named)).alias("target"))
            .where("target <> '' and target <> source"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest rule that fits a URL decides; ``rules`` is a short list that
    becomes part of the plan.  A URL without a rule follows its aliases, which
    are all addresses connected by ``redirects`` (``source``, ``target``):
    allow if a rule allows one of them, else block if a rule blocks one, else
    allow.  A null URL, or one without ``://``, has an empty host and path, no
    rule and the verdict allow.  Columns of those names in ``pages`` are
    replaced; repeated pages are judged alike.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    redirects = stage(redirects.select("source", "target"), "redirects")  # often searched for in whole pages, so only once
    nodes = redirects.select(_node("source").alias("a"), _node("target").alias("b"))
    urls = redirects.select(F.col("source").alias("url")).union(redirects.select("target")).distinct()
    groups = connected_components(nodes)
    aliases = urls.select(_node("url").alias("node"), _decision(rules).alias("ruled")).join(groups, "node")
    said = aliases.groupBy("component").agg(F.max(F.col("ruled.verdict") == "allow").alias("allowed"),
                                            F.max(F.col("ruled.verdict") == "block").alias("blocked"))
    spread = groups.join(said.where("allowed or blocked"), "component").select(
        F.col("node").alias("_node"), F.when(F.col("allowed"), "allow").otherwise("block").alias("_spread"))
    judged = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          _decision(rules).alias("_ruled"), _node("url").alias("_node"))
    return judged.join(spread, "_node", "left").select(
        *kept, "host", "path", F.col("_ruled.rule").alias("rule"),
        F.coalesce("_ruled.verdict", "_spread", F.lit("allow")).alias("verdict"))


def _decision(rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as a struct of its text and verdict, else null."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fits, none)
