"""Judge URLs by host and path rules, and pass block decisions on to aliases.

A site can offer one page under many URLs. Pages name their canonical URL, and
some redirect by a refresh tag. These links, in either direction, make URLs
aliases of each other. If any alias of a page is blocked by a rule, the page is
blocked too, unless a rule of its own explicitly allows it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components, saved


@dataclass(frozen=True)
class Rule:
    """``action`` ("allow" or "block") for a host, its subdomains, and paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    url, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, parts, 2)


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and action of the longest rule that fits, null if none does."""

    def pick(value: str) -> Column:
        found = F.lit(None).cast("string")
        for rule in sorted(rules, key=lambda r: len(r.text)):
            fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
            found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
        return found

    return pick("text"), pick("action")


def _node(url: Column) -> Column:
    """A URL without scheme, fragment and closing slash, its host in lower case; null if it has no host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), query))


def alias_links(pages: DataFrame) -> DataFrame:
    """URL pairs (``url``, ``other``) from canonical links and refresh redirects in the pages' heads."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    told = F.filter(tags, lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    tag = F.col("tag")
    href = F.trim(F.regexp_extract(tag, r"(?i)(?:\bhref\s*=\s*|\burl\s*=\s*)[\"']?([^\"'>\s]+)", 1))
    host, path = host_and_path(F.col("url"))
    folder = F.regexp_replace(F.when(path == "", "/").otherwise(path), "[^/]*$", "")
    absolute = (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.startswith("//"), F.concat(F.lit("http:"), href))
        .when(href.startswith("/"), F.concat(F.lit("http://"), host, href))
        .otherwise(F.concat(F.lit("http://"), host, folder, href))
    )
    return pages.select("url", F.explode(told).alias("tag")).where((href != "") & F.col("url").isNotNull()).select("url", absolute.alias("other"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The verdict for every page's URL.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The
    longest rule that fits decides. Without one, a page is blocked if a rule
    blocks any URL that chains of canonical links and redirects connect with it,
    and else allowed. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Null pages have no links; repeated rows give repeated
    results; an empty table gives no rows.

    Returns page_id, host, path, rule (null if none fits), verdict and
    by_alias, which tells that an alias decided.
    """
    links = saved(alias_links(pages))
    classes = connected_components(links.select(_node(F.col("url")).alias("a"), _node(F.col("other")).alias("b")))
    urls = links.select(F.explode(F.array("url", "other")).alias("url"))
    blocked = urls.where(first_rule(*host_and_path(F.col("url")), rules)[1] == "block").select(_node(F.col("url")).alias("node")).distinct()
    bad = blocked.join(classes, "node").select("component").distinct()
    aliases = classes.join(bad, "component").select("node", F.lit(True).alias("by_alias"))

    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"), _node(F.col("url")).alias("node"))
    text, action = first_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": text, "action": action}).join(aliases, "node", "left")
    by_alias = F.col("action").isNull() & F.coalesce("by_alias", F.lit(False))
    verdict = F.coalesce("action", F.when(by_alias, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), by_alias.alias("by_alias"))
