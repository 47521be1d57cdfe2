"""Allow and block rules for web addresses that follow a page's aliases.

A page can be reached under several addresses: it redirects, or names another
address as its canonical one. Addresses that such links connect are one page,
so a rule that decides one of them also decides those no rule covers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.text import let

_TAG = r"(?is)<(?:link|meta|base)\b[^>]*>"
_BASE = r"(?is)^<base\b.*\bhref\s*="
_HREF = r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def without_dots(path: Column) -> Column:
    """``path``, which begins with ``/``, without its ``.`` and ``..`` segments."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return F.when(F.contains(path, F.lit("/.")), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolve(target: Column, base: Column) -> Column:
    """The absolute address that ``target`` means on a page at ``base``.

    Null if ``target`` is relative and ``base`` does not begin with a scheme and
    ``://``, or if the outcome does not, as with ``mailto:``."""
    root = F.regexp_extract(base, _SCHEME + "//[^/?#]*", 0)
    folder = F.regexp_extract(path_of(base), "(?s)^.*/", 0)
    full = (F.when(target.rlike(_SCHEME), target)
            .when(root == "", None)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, _SCHEME, 0), target))
            .when(F.startswith(target, F.lit("/")), F.concat(root, target))
            .when(target.rlike(r"^([?#]|$)"), F.concat(root, path_of(base), target))
            .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), target)))

    def finish(whole: Column) -> Column:
        host = F.regexp_extract(whole, _SCHEME + "//[^/?#]*", 0)
        return F.when(host != "", F.concat(host, let(path_of(whole), without_dots),
                                           F.regexp_extract(whole, r"(?s)[?#].*$", 0)))

    return let(full, finish)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target`` for each address that a page's refresh or canonical tag
    names. Relative ones start from the page's address, or from its base tag."""
    found = pages.select(F.col(url_col).alias("url"),
                         F.regexp_extract_all(F.col(html_col), F.lit(_TAG), F.lit(0)).alias("tags"))
    tags = found.select("url", F.get(F.filter("tags", lambda t: t.rlike(_BASE)), F.lit(0)).alias("base"), F.explode(
        F.filter("tags", lambda t: t.rlike(_CANONICAL) | t.rlike(_REFRESH))).alias("tag"))
    target = (F.when(F.col("tag").rlike(_CANONICAL),
                     F.regexp_extract("tag", _HREF, 1))
              .when(F.col("tag").rlike(_REFRESH),
                    F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)))

    def plain(address: Column) -> Column:
        return F.replace(address, F.lit("&amp;"), F.lit("&"))

    base = F.coalesce(let(plain(F.regexp_extract("base", _HREF, 1)), lambda b: resolve(b, F.col("url"))), "url")
    named = F.struct(plain(target).alias("target"), base.alias("base"))
    whole = let(named, lambda n: F.when(n["target"] != "", resolve(n["target"], n["base"])))
    # An array leaves out what is no address without computing it again in a filter.
    return tags.select("url", F.explode(F.array_compact(F.array(whole))).alias("target"))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, allow`` for the places that a rule covers.

    A rule covers its host and all subdomains where the path starts with its
    own. The longest rule wins, and of equally long ones an allowing one."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = rules.select(F.col("host").alias("end"), F.col("path").alias("start"), (F.col("verdict") == "allow").alias("allow"))
    best = F.max(F.struct(F.length("rule").alias("n"), "allow", "rule")).alias("best")
    return (places.select("host", "path").distinct().withColumn("end", F.explode(F.array_distinct(ends)))
            .join(own, "end").where(F.startswith("path", F.col("start")))
            .withColumn("rule", F.concat("end", "start"))
            .groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.allow"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``), ``links`` has
    ``url, target``. A page that a rule covers follows it. Any other page is
    allowed if a rule allows one of its aliases, else blocked if one blocks an
    alias, else allowed. Addresses are the same if host and path are. A null
    address, or one without ``://``, has empty parts, no rule and no alias.
    """
    def node(url: str) -> Column:
        return F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))

    rows = pages.select(F.col(id_col).alias("id"), node(url_col).alias("node")).select("id", "node.*", "node")
    edges = links.select(node("url").alias("a"), node("target").alias("b")).where("a.host != '' and b.host != ''")
    groups = connected_components(edges, "a", "b").checkpoint()
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())

    group_rules = match_rules(members.select("node.*"), rules)
    decided = (members.select("component", "node.*").join(group_rules, ["host", "path"])
               .groupBy("component").agg(F.max("allow").alias("alias_allow")))
    inherited = members.join(decided, "component").select("node.*", "alias_allow")
    allow = F.coalesce("allow", "alias_allow", F.lit(True))
    return (rows.join(match_rules(rows, rules), ["host", "path"], "left").join(inherited, ["host", "path"], "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.when(allow, "allow").otherwise("block").alias("verdict")))
