"""Allow and block decisions for pages, shared by all addresses of a page.

A rule names a host and the beginning of a path and holds for the host's subdomains too; the longest fitting
rule decides. Pages point to each other by redirects (``<meta http-equiv="refresh">``) and canonical links
(``<link rel="canonical">``). Addresses connected that way are aliases of one page, so an address
without a rule takes its aliases' decision, and there an allow outweighs any block. What is
left is allowed. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.sizing import broadcast_if_small
from wattline.llm.urls import url_host, url_path

_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments resolved."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda found, part: F.when(part == ".", found)
        .when(part == "..", F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1))))
        .otherwise(F.concat(found, F.array(part))),
    )
    return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """Host, path and query string, which tell pages apart; null without ``://``. The scheme and the fragment do not count."""
    path = F.when(url_path(url) == "", F.lit("/")).otherwise(_without_dots(url_path(url)))
    return F.when(url.contains("://"), F.concat(url_host(url), path, F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)))


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b): the addresses (host, path and query string) of a page and of the page that it redirects to or calls canonical.

    Relative targets are resolved against the page's own URL; those of other kinds, such as ``mailto:``, are ignored.
    """
    tags = pages.where(F.col("url").contains("://")).select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0))).alias("tag"))
    target = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _TARGET, 1)
    )
    found = tags.select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")).where("target <> ''")
    site, path = F.concat(F.lit("http://"), url_host(F.col("url"))), url_path(F.col("url"))
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    whole = (
        F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(F.col("target").startswith("#"), F.lit(None))
        .when(F.col("target").startswith("?"), F.concat(site, path, "target"))
        .otherwise(F.concat(site, folder, "target"))
    )
    return found.select(_address(F.col("url")).alias("a"), _address(whole).alias("b")).where("a <> b").distinct()


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict): the longest fitting rule of each (host, path) that has one; of equal ones an allow."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    return (
        addresses.select("host", "path", F.explode(ends).alias("rule_host"))
        .join(broadcast_if_small(named), "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rules`` has host, path and verdict, ``allow`` or ``block``. A null URL or one without ``://`` has an
    empty host and path and is allowed. ``rule`` is null where no rule fits the page's own address.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address"))
    edges = alias_edges(pages).checkpoint()
    targets = edges.select("b").union(edges.select("a")).toDF("address")  # also addresses without a page here
    host, whole_path = F.substring_index("address", "/", 1), F.substring_index("address", "?", 1)
    aliases = targets.select("address", host.alias("host"), whole_path.substr(F.length(host) + 1, F.length("address")).alias("path")).distinct()
    decided = fitting_rules(located.select("host", "path").union(aliases.select("host", "path")).distinct(), rules).checkpoint()
    groups = connected_components(edges)
    member = groups.union(groups.select("component", "component").distinct()).toDF("address", "component")
    ruled = aliases.join(broadcast_if_small(decided), ["host", "path"]).select("address", "verdict")
    shared = member.join(ruled, "address").groupBy("component").agg(F.min("verdict").alias("shared"))  # "allow" sorts first
    inherited = member.join(shared, "component").select("address", "shared").checkpoint()
    return (
        located.join(broadcast_if_small(decided), ["host", "path"], "left")
        .join(broadcast_if_small(inherited), "address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
    )
