"""Allow and block decisions for urls, carried over to their aliases.

A rule names a host with all its subdomains and the start of a path; the longest rule that
fits decides. Urls that redirect to each other, or name one another as their canonical
address, are one page under several names. They form a connected component, and a url without
a rule of its own takes the decision of its component: an explicit allow for any alias wins,
else a block for any alias counts for all, else the url is allowed.

Where a crawl kept no redirects or canonical links, pages whose articles have the same text stand
in for them: each of them names the copy with the smallest id as its canonical address.

Defined results: a url that is null or has no ``://`` has an empty host and path, fits no rule
and is allowed unless an alias says otherwise. Links with a null end are ignored; so are pages
without a url, an article or text in it when copies are linked. Repeated urls are judged alike. An
empty table gives no rows. Other columns pass unchanged, unless they have the name of an added one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm.components import connected_components
from toolcrib.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict, host and start of the path.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the path, query or fragment, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` has two columns: a url, and the url that it redirects to or names as canonical.
    """
    rules = RULES if rules is None else rules
    source, target = (F.col(c) for c in links.columns)
    ends = links.where(source.isNotNull() & target.isNotNull()).select(source.alias("a"), target.alias("b"))
    classes = connected_components(ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    aliases = ends.select(F.explode(F.array("a", "b")).alias("alias")).distinct()
    ruled = fitting_rule(url_host(F.col("alias")), url_path(F.col("alias")), rules)["verdict"]
    decided = (aliases.select(F.xxhash64("alias").alias("node"), ruled.alias("ruled")).join(classes, "node")
               .groupBy("component").agg(F.max(F.col("ruled") == "allow").alias("allowed"),
                                         F.max(F.col("ruled") == "block").alias("blocked"))
               .where("blocked AND NOT allowed"))
    blocked = classes.join(decided, "component").select("node", F.lit("block").alias("inherited"))
    # The page is kept in one column of its own, out of the way of the working columns.
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), F.xxhash64(url).alias("node"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, "node", "left").select(
        *[F.col("page")[c].alias(c) for c in kept], "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))


def article_text(page: Column) -> Column:
    """All text of the page's article, without tags, comments and scripts; empty if it has none."""
    article = F.regexp_extract(page, r"(?is)<article(?:\s[^>]*)?>(.*?)(?:</article|\z)", 1)
    shown = F.regexp_replace(article, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.btrim(F.regexp_replace(shown, r"\s+", " "))


def copy_links(pages: DataFrame) -> DataFrame:
    """(url, canonical) of pages whose article stands under several urls, from ``page_id``, ``url`` and ``html``."""
    articles = (pages.where("url IS NOT NULL").select("page_id", "url", article_text(F.col("html")).alias("text"))
                .where("text != ''").select("page_id", "url", F.xxhash64("text").alias("article")))
    path = run_dir(pages.sparkSession, "page-articles")
    articles.write.parquet(path)  # the links are read several times, the pages only once
    articles = pages.sparkSession.read.schema(articles.schema).parquet(path)
    first = articles.groupBy("article").agg(F.min(F.struct("page_id", "url"))["url"].alias("canonical"), F.count("url").alias("n"))
    return articles.join(first.where("n > 1"), "article").where("url != canonical").select("url", "canonical")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url with its rule and verdict; copies of a page are its aliases."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), copy_links(pages)).select("page_id", "host", "path", "rule", "verdict")
