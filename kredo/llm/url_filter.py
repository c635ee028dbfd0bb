"""Allow and block web pages by URL rules, and by what their aliases are.

A rule names a host, which stands for its subdomains too, and the start of a path; the
longest rule that fits decides. A page without a rule may be the same page as another one:
redirects and canonical links join URLs into groups, and a block spreads to the whole group
unless one of its URLs is allowed by a rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kredo.llm.components import connected_components
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host_name: Column, url_path: Column, rules=RULES) -> Column:
    """``(length, rule, verdict)`` of the longest rule that fits, or null.

    ``rules`` is a short list that goes into the plan; of rules of equal length the first counts.
    """
    fits = [F.when(((host_name == name) | host_name.endswith(f".{name}")) & url_path.startswith(start), F.struct(
        F.lit(len(name + start)).alias("length"), F.lit(-n).alias("turn"),
        F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for n, (verdict, name, start) in enumerate(rules)]
    return F.array_max(F.array(*fits))


def _address(url: Column) -> Column:
    """A URL without scheme and fragment: equal for URLs that always lead to the same page.

    A text without ``://`` is its own address, which no URL with a host shares.
    """
    return F.when(url.contains("://"), F.concat(
        F.lit("://"), host(url), path(url), F.regexp_extract(url, r"(?s)\A[^#?]*(\?[^#]*)", 1))).otherwise(url)


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``(url, alias)`` for every page that redirects or names a canonical URL in its html.

    A relative link on a page whose own URL has no host leads nowhere and is left out.
    """
    link = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?\s*canonical\b)[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?\s*refresh\b)[^>]*>""", 0)
    targets = F.array(F.regexp_extract(link, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    found = pages.where("url is not null and html is not null").select("url", F.explode(targets).alias("alias"))
    alias, site = F.replace("alias", F.lit("&amp;"), F.lit("&")), F.regexp_extract("url", r"(?s)\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"(?s)\A.*?://[^/?#]*(?:/[^?#]*/|/)?", 0)
    return found.where("alias != ''").select("url", F.when(alias.contains("://"), alias)
                                             .when(alias.startswith("//"), F.concat(F.lit("http:"), alias))
                                             .when(alias.startswith("/"), F.concat(site, alias))
                                             .otherwise(F.concat(folder, alias)).alias("alias")).where(F.col("alias").contains("://"))


def alias_verdicts(links: DataFrame, rules=RULES) -> DataFrame:
    """``(address, inherited)`` for each URL of ``links(url, alias)`` whose group has a rule."""
    ends = links.select(F.explode(F.array("url", "alias")).alias("url")).distinct()
    judged = ends.select(_address(F.col("url")).alias("address"),
                         longest_rule(host(F.col("url")), path(F.col("url")), rules).verdict.alias("verdict"))
    groups = connected_components(
        links.select(_address(F.col("url")).alias("one"), _address(F.col("alias")).alias("other")), "one", "other")
    member = judged.join(groups, judged.address == groups.node, "left").select(
        "address", "verdict", F.coalesce("component", "address").alias("component"))
    decided = member.groupBy("component").agg(F.min("verdict").alias("inherited")).where("inherited is not null")
    return member.select("address", "component").distinct().join(decided, "component").select("address", "inherited")


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every page by its URL: ``page_id, host, path, rule, verdict``.

    Pages without a fitting rule, those with a null URL included, are allowed unless they
    are an alias of a blocked URL. Repeated rows are judged alike.
    """
    links = store(declared_aliases(pages), "page_aliases")
    inherited = store(alias_verdicts(links, rules), "alias_verdicts")
    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"),
                          _address(url).alias("at")).withColumn(
        "found", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.join(inherited, F.col("at") == F.col("address"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    return filter_urls(read_table(spark, sf_dir, "pages"))
