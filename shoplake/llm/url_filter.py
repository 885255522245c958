"""Judge page addresses by host and path rules, and their aliases with them.

Pages that redirect to each other or name the same canonical address are one
page under several names. The names form a graph; its connected components are
found with distributed joins, and a component that a rule blocks is blocked as
a whole, unless a rule allows one of its names. A page that a rule fits always
follows that rule. Relative targets are resolved as browsers do, against the
page's base address if it names one and else its own url.

Urls that differ in their query are different pages.

Defined results: a null url or one without ``://`` has an empty host and path,
fits no rule and has no aliases, so it is allowed; repeated rows get equal
verdicts; null or empty html names no aliases; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import smallest_reachable
from shoplake.llm.storage import cut


class UrlRule(NamedTuple):
    """Fits ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def resolved(url: str, base: str, target: str) -> str:
    """The full address of a link ``target`` on the page ``url``; ``base`` may be empty."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", target):
        return target
    try:
        return urljoin(urljoin(url, base), target)
    except ValueError:
        return target


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased and the path, both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null. ``rules`` is a short table."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """A number for the page behind a url: scheme, ``www.``, fragment and a last slash of the path aside."""
    host, path = host_and_path(url)
    name = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", ""), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1))
    return F.when(host != "", F.xxhash64(name))


def alias_links(pages: DataFrame) -> DataFrame:
    """Addresses that a page joins by a canonical link or a redirect in its html: a, b, and b's url as target."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REDIRECT, 1))
    marked = pages.where(F.lower("html").rlike("canonical|http-equiv"))
    named = marked.select("url", address(F.col("url")).alias("a"), F.regexp_extract("html", BASE, 1).alias("base"), F.explode(targets).alias("target"))
    full = named.where("a is not null and target != ''").select("a", F.udf(resolved, "string", useArrow=True)("url", "base", "target").alias("target"))
    return full.select("a", address(F.col("target")).alias("b"), "target").where("b is not null")


def judge_urls(pages: DataFrame, rules=RULES, links: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``links`` adds pairs of urls, such as a crawler's redirect log, to the links
    found in the html. Link targets are judged by the rules whether or not they
    are among the pages.
    """
    def ruled_by(url: Column) -> Column:
        return fitting_rule(*host_and_path(url), rules)

    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    found = found.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("own"))
    named = alias_links(pages)
    if links is not None:
        one, two = (F.col(f"`{c}`") for c in links.columns)
        # Both ends count as targets, since neither has to be a page here.
        pairs = links.select(address(one).alias("a"), address(two).alias("b"), F.array(one, two).alias("ends")).where("a is not null and b is not null")
        named = named.unionByName(pairs.select("a", "b", F.explode("ends").alias("target")))
    named = cut(named)
    groups = cut(smallest_reachable(named.select("a", "b")))
    ruled = (found.where("own is not null").select("address", "own.verdict")
             .unionByName(named.select(address(F.col("target")).alias("address"), ruled_by(F.col("target")).getField("verdict").alias("verdict")).where("verdict is not null"))
             .groupBy("address").agg(F.max(F.col("verdict") == "block").alias("blocks"), F.max(F.col("verdict") == "allow").alias("allows")))
    # An address without links is a component of its own.
    ruled = (ruled.join(groups, F.col("address") == F.col("id"), "left")
             .groupBy(F.coalesce("component", "address").alias("group"))
             .agg(F.max("blocks").alias("blocks"), F.max("allows").alias("allows")))
    blocked = ruled.where("blocks and not allows").select("group")
    names = (blocked.join(groups, F.col("group") == F.col("component"), "left")
             .select(F.coalesce("id", "group").alias("blocked_address")).distinct())
    judged = found.join(names, F.col("address") == F.col("blocked_address"), "left")
    verdict = F.coalesce("own.verdict", F.when(F.col("blocked_address").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
