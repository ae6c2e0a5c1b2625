"""Blocking URLs by rules, with decisions carried over to their aliases.

Addresses that redirect to each other, or name each other as canonical, show the same page.  They
form connected components.  An address that fits a rule gets the rule's verdict.  Any other one is
blocked if an alias is blocked by a rule and none is allowed by one, whether or not the alias is a page
of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host in small letters; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def redirect_target(url: Column) -> Column:
    """The address that servers commonly redirect ``url`` to.

    It has https, no ``www.`` or ``m.``, no tracking parameters or fragment, and no closing slash, ``.html`` or
    ``index`` page.
    """
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[^&]*|ref=[^&]*|fbclid=[^&]*)", ""), "^&", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?|/)?$", "")
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def declared_targets(html: Column, url: Column) -> Column:
    """The addresses that a page names as canonical or sends its readers to, in an array.

    They can stand anywhere in their tag, in quotes or without, and relative ones start from ``url``.  Addresses of other
    kinds, such as ``mailto:``, are left out.
    """
    def value(tag: Column, name: str) -> Column:
        """What follows ``name=`` in a tag, up to the closing quote."""
        found = F.regexp_extract(tag, rf"(?i)[\s\"'/;]{name}\s*=\s*(?:\"([^\">]*)|'([^'>]*)|([^\s\"'>]+))", 0)
        return F.trim(F.regexp_replace(found, r"(?s)^[^=]*=\s*[\"']?", ""))

    def target(tag: Column) -> Column:
        canonical = tag.rlike(r"(?i)^<link\b") & F.concat(F.lit(" "), value(tag, "rel"), F.lit(" ")).rlike(r"(?i)\scanonical\s")
        refresh = tag.rlike(r"(?i)^<meta\b") & value(tag, "http-equiv").rlike(r"(?i)^refresh$")
        later = F.regexp_extract(value(tag, "content"), r"(?i)url\s*=\s*['\"]?(.*)$", 1)
        # The address after ``url=`` may have quotes of its own, which end the value above.
        quoted = F.regexp_extract(tag, r"(?i)url\s*=\s*['\"]([^'\">]+)", 1)
        return F.when(canonical, value(tag, "href")).when(refresh, F.when(later != "", later).otherwise(quoted))

    def absolute(found: Column) -> Column:
        found = F.regexp_replace(F.trim(found), "(?i)&amp;", "&")
        scheme, root = F.regexp_extract(url, "^([^:/?#]+:)//", 1), F.regexp_extract(url, "^([^:/?#]+://[^/?#]*)", 1)
        folder = F.regexp_replace(url_path(url), "[^/]*$", "")
        return (F.when(found.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), found).when(found.startswith("//"), F.concat(scheme, found))
                .when((found == "") | found.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None)).when(root == "", F.lit(None))
                .when(found.startswith("/"), F.concat(root, found))
                .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), F.regexp_replace(found, r"^(\./)+", ""))))

    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*+>"), F.lit(0))
    return F.filter(F.transform(tags, lambda tag: absolute(target(tag))), lambda found: found.isNotNull())


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path prefix) that fits, as (verdict, rule); else null.

    A rule fits its host and all subdomains.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda rule: len(rule[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url",
               targets: Column | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, allow or block.

    ``targets`` is an array of addresses that the page redirects to or names as canonical.  A null address has no
    aliases and is allowed.  Repeated rows agree; an empty table gives an empty result.  An input column with the
    name of a result column is replaced.
    """
    own = F.col(f"`{url}`")
    nodes = pages.where(own.isNotNull())
    named = nodes.select(own.alias("address")).distinct()
    edges = [named.select(F.xxhash64("address").alias("a"), F.xxhash64(redirect_target(F.col("address"))).alias("b"))]
    if targets is not None:
        declared = nodes.select(own.alias("page"), F.explode(targets).alias("address")).distinct()
        edges += [declared.select(F.xxhash64(end).alias("a"), F.xxhash64("address").alias("b"))
                  for end in (F.col("page"), redirect_target(F.col("address")))]
        named = named.union(declared.select("address"))
    aliases = connected_components(reduce(DataFrame.union, edges))
    addresses = named.select(F.explode(F.array("address", redirect_target(F.col("address")))).alias("address"))
    ruled = fitting_rule(url_host(F.col("address")), url_path(F.col("address")), rules)
    # Many pages can name one address, which is joined once.
    decided = (addresses.select(F.xxhash64("address").alias("_node"), ruled["verdict"].alias("_ruled"))
               .where("_ruled IS NOT NULL").distinct()
               .join(aliases, F.col("_node") == F.col("node"))
               .groupBy(F.col("component").alias("_decided"))
               .agg(F.bool_or(F.col("_ruled") == "allow").alias("_allowed")))
    blocked = (aliases.join(decided.where("NOT _allowed"), F.col("component") == F.col("_decided"))
               .select(F.col("node").alias("_alias"), F.lit("block").alias("_inherited")))
    judged = (pages.withColumn("_url", own).drop(*({"host", "path", "rule", "verdict"} - {url}))
              .join(blocked, F.when(F.col("_url").isNotNull(), F.xxhash64("_url")) == F.col("_alias"), "left")
              .withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
              .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    return (judged.withColumns({"rule": F.col("_rule.rule"),
                                "verdict": F.coalesce("_rule.verdict", "_inherited", F.lit("allow"))})
            .drop("_url", "_alias", "_inherited", "_rule"))
