"""Allow and block rules for web pages, carried over to pages' aliases.

A page stands for the same content as the page it redirects to and the page it
names as canonical. Addresses joined by such links form one component, found
by distributed connected components; a block rule on one member blocks the
members without a rule of their own, unless a member is explicitly allowed.

All of it runs as DataFrame expressions. A null url, or one without ``://``,
has an empty host and path, fits no rule and is allowed. Repeated rows get the
same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from distrilytics.llm.components import component_roots
from distrilytics.llm.tables import attach, shared_table

Rule = tuple[str, str, str]
"""A host without scheme, a path prefix that starts with /, and allow or block."""

_CANONICAL = r"""(?i)<link\s[^>]*rel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\s[^>]*http-equiv\s*=\s*["']?refresh\b[^>]*>"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, "^(?s).*?://", ""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule whose host is the page's or a parent domain and whose
    path begins the page's; of equally long ones, an allow rule."""
    name, verdict = F, F
    for i, (rule_host, rule_path, kind) in enumerate(sorted(rules, key=lambda r: (-len(r[0] + r[1]), r[2]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = name.when(fits, rule_host + rule_path), verdict.when(fits, kind)
    if not rules:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return name, verdict


def address(url: Column) -> Column:
    """A url without scheme, fragment and a closing slash, the host in lower
    case: forms that servers redirect to each other."""
    host = F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(rest, r"/(?=$|\?)", "")))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    def step(done: Column, segment: Column) -> Column:
        return (F.when(segment == ".", done).when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                .otherwise(F.concat(done, F.array(segment))))

    segments = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    carried_out = F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/"))
    return F.when(path.contains("/."), carried_out).otherwise(path)


def resolved(link: Column, url: Column) -> Column:
    """The absolute url of a link on the page ``url``; null if there is none,
    as for an empty link or one to a mail address."""
    site = F.regexp_extract(url, "^[^:/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(url, "^[^:/?#]*://[^/?#]*([^?#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "^.*/", 0))
    whole = (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
             .when((link == "") | (site == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
             .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^[^:]*:", 0), link))
             .when(link.startswith("/"), F.concat(site, link))
             .when(link.startswith("?"), F.concat(site, path, link))
             .when(link.startswith("#"), F.concat(F.regexp_extract(url, "^[^#]*", 0), link))
             .otherwise(F.concat(site, folder, link)))
    parts = "^([^:/?#]*://[^/?#]*)([^?#]*)((?s).*)$"
    return F.concat(F.regexp_extract(whole, parts, 1), _without_dots(F.regexp_extract(whole, parts, 2)), F.regexp_extract(whole, parts, 3))


def _target(html: Column, url: Column) -> Column:
    """The absolute url that a page redirects to or names as canonical."""
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), r"""(?i)href\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"""(?i)url\s*=\s*["']?([^"'\s>]+)""", 1)
    return F.array_compact(F.array(resolved(canonical, url), resolved(refresh, url)))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: its host and path, the rule that fits it, the verdict
    and ``alias_of_blocked`` (blocked through a component, not by a rule)."""
    url = F.col("url")
    seen = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.xxhash64(address(url)).alias("node"),
                        address(url).isNotNull().alias("linked"), _target(F.col("html"), url).alias("targets"))
    host, path = host_and_path(url)
    rule, own = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = shared_table(seen.select("*", host.alias("host"), path.alias("path"))
                          .select("*", rule.alias("rule"), own.alias("own")).drop("url"))
    links = shared_table(judged.select("node", F.explode("targets").alias("url"))
                         .select("node", F.xxhash64(address(url)).alias("target"), host.alias("host"), path.alias("path"))
                         .select("node", "target", rule.alias("rule"), own.alias("own")))
    roots = component_roots(links.select(F.col("node").alias("a"), F.col("target").alias("b")))
    ruled = (judged.filter("linked and own is not null").select("node", "own")
             .union(links.filter("own is not null").select(F.col("target").alias("node"), "own")).distinct())
    member = shared_table(ruled.join(roots, "node", "left").select(F.coalesce("root", "node").alias("root"), "own"))
    decided = member.groupBy("root").agg(F.min("own").alias("shared"))  # allow sorts before block
    blocked = shared_table(decided.filter("shared = 'block'").select("root"))
    placed = attach(judged, shared_table(roots), ["node"])
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    marked = attach(placed, shared_table(blocked.withColumn("through_alias", F.lit(True))), ["root"])
    through_alias = F.col("own").isNull() & F.col("linked") & F.coalesce("through_alias", F.lit(False))
    return marked.select("page_id", "host", "path", "rule",
                         F.coalesce("own", F.when(through_alias, "block"), F.lit("allow")).alias("verdict"),
                         through_alias.alias("alias_of_blocked"))
