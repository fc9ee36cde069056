"""Filtering pages by address, with decisions that reach all addresses of a page.

A blocked site often stays reachable under other addresses.  Pages tell about those themselves: by a canonical link or by
a redirect.  The addresses that such links join form components, and what the rules say about one address of a
component holds for those that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.components import connected_components
from leaselens.operators.joins import left_join_non_null
from leaselens.session import cut_lineage


class Rule(NamedTuple):
    """Fits all addresses on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; NULL without one."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty if the url has no ``://``."""
    rest = F.coalesce(_after_scheme(url), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else NULL; of equally long ones, allowing rules come first."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What tells pages apart: host, path and query.  Scheme and fragment do not count, and an empty path is ``/``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.when(_after_scheme(url).isNotNull(), F.concat(host, F.when(path == "", "/").otherwise(path), query))


def _resolved(target: Column, url: Column) -> Column:
    """A link's target as a full url, given the url of its page; NULL for targets other than pages."""
    host, path = host_and_path(url)
    folder = F.regexp_extract(path, "^(.*/)?", 1)
    site = F.concat(F.lit("http://"), host)
    joined = F.concat(F.when(folder == "", "/").otherwise(folder), target)
    steps = F.aggregate(F.split(F.regexp_extract(joined, "^[^?#]*", 0), "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step)))))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target)).when(target.startswith("?"), F.concat(site, path, target))
            .when(~target.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:|$)"), F.concat(site, F.array_join(steps, "/"), F.regexp_extract(joined, r"^[^?#]*(\?.*)", 1))))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` urls of the canonical links and of the redirects (``http-equiv="refresh"``) in the pages' markup."""
    tags = pages.select(F.col(url).alias("source"), F.explode(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*("[^"]*\bcanonical\b|'[^']*\bcanonical\b|canonical\b)"""),
                       F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?\s*refresh\b"""),
                     F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    named = tags.select("source", F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&")).alias("target")).where("target != ''")
    return named.select("source", _resolved(F.col("target"), F.col("source")).alias("target"))


def inherited_verdicts(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``address`` and the verdict ``inherited`` from its component: allow if a rule allows any address in it, else block if one blocks any.

    ``links`` holds urls, ``source`` and ``target``.
    """
    joined = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a is not null and b is not null")
    members = cut_lineage(connected_components(joined))
    verdict = longest_rule(*host_and_path(F.concat(F.lit("://"), F.col("node"))), rules).verdict
    decided = members.select("root", verdict.alias("verdict")).where("verdict is not null").groupBy("root").agg(F.min("verdict").alias("inherited"))
    return members.join(decided, "root").select(F.col("node").alias("address"), "inherited")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None,
                key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Say for each page whether its address is allowed.

    The longest of the ``rules`` that fits a url decides.  They become part of the query plan, so this is for lists of up
    to some hundred rules.  Where none fits, the page gets the verdict of the other addresses that canonical links and redirects
    join it with (directly or through others), where an allowing rule takes precedence over a blocking one; without any, it is
    allowed.  ``redirects`` may add links that a crawler has seen, as urls ``source`` and ``target``.

    One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule`` (host and path of the rule that fits, else NULL) and
    ``verdict`` (allow or block).  A NULL url, or one without ``://``, has an empty host and path and is allowed.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("decision"), address(F.col(url)).alias("_address"))
    # Only pages without a rule need what their other addresses tell.
    judged = judged.select(F.col(key), "host", "path", "decision.rule", "decision.verdict", F.when(F.col("decision").isNull(), F.col("_address")).alias("address"))
    joined = left_join_non_null(judged, [inherited_verdicts(links, rules)], "address")
    return joined.select(F.col(key), "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
