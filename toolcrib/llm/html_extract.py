"""Main text of web pages, found by deducing the template that pages of one host share.

Tokens of a page are its tags, each with the tags around it, and its runs of text. Every token
has an occurrence vector: how often it is on each page of the host. Tokens with equal vectors
form an equivalence class. Classes on nearly all pages are the host's template; they nest, as
each tag knows those around it. What lies between template tokens are the slots, which hold the
page's own text. Slots in menus, notices, adverts, comments and the like are left out by the
names of the tags around them. Where a page marks an article or main part, all of its slots count,
also those that say the same on every page, like "Ingredients". Elsewhere an element counts if the
template leaves it text of its own, which tells an article from a menu without a telling name.

A vector is kept as one number, combined from hashes of its pages and counts, so no host has to
fit in a task. A template is smaller than a page or two; templates meet their pages in a join
that Spark plans by their measured size.

Defined results: null and empty pages give an empty text. Pages without a host share one
template of their own. A host of few articles has no template, so only the names decide. Pages
whose main slots hold the same text, or nearly the same, count once for the template, whatever
stands around it; else the copies of one article would make a template of it. An article inside a
form, or after a menu that never ends, is still the main text. An empty table gives no rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm.near_copies import near_copies, sketch
from toolcrib.session import saved, ship_package

#: A template token is around this share of a host's articles, and around so many at least.
SHARE, LEAST_ARTICLES = 0.8, 5

#: Elements whose content is never shown as text. A head needs no entry: its other elements hold no
#: text, and it ends at the first thing that can't stand in it, whether it is closed or not.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|title"
#: Elements around content that isn't the page's main text. The former may hold an article all the same: a form
#: can wrap a whole page, and a menu that is never closed runs on.
LOOSE_ASIDE = {"nav", "header", "form", "menu", "dialog", "button"}
ASIDE = {"footer", "aside"}
#: Classes, ids and roles that say the same. Whole names count, as "no-sidebar" or "has-share" only describe a
#: layout; a name may join several of these words, or one with its place or shape.
_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|"
          r"subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|aside|widget|related|share|sharing|social|footer|header|"
          r"masthead|comments?|replies|respond|disqus|login|search|pagination|complementary|contentinfo)")
ASIDE_NAMES = re.compile(
    rf"(?<!\S)(?:(?:site|main|top|primary|secondary)[_-]+)?{_WORDS}(?:[_-]+(?:{_WORDS}|area|bar|block|box|buttons|container|"
    r"form|inner|links|list|posts|section|slot|wrapper|\d+))*(?!\S)", re.I)
#: An article is put aside only if its name says that it isn't the page's own.
ASIDE_ARTICLES = re.compile(r"(?<!\S)(?:ads?|advert\w*|promo\w*|related|comments?|reply|replies)(?!\S)", re.I)
#: Elements that no name puts aside.
NEVER_ASIDE = {"html", "body", "main"}
MAIN = {"article", "main"}
#: Elements that start and end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "aside"}
#: Elements that end where a block starts, those that end where one of their kind starts, and those without an end.
SHORT = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that surround others; the rest end where these do.
AROUND = (BLOCKS - SHORT - VOID) | LOOSE_ASIDE | ASIDE | MAIN | {"span"}

PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|<[/!?a-zA-Z][^>]*>?""",
    re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""


class Part(NamedTuple):
    """A tag or a run of text, and where it stands."""
    text: str         # "" for a tag
    starts: bool      # a block of text starts here
    path: int         # hash of the tags around
    element: int      # number of the innermost element around; 0 for the page itself
    main: bool        # in an article or main part
    aside: int        # in content that isn't main text: 0 no, 1 by a tag that may hold an article, 2 yes
    aside_inside: int  # the same, counted from the innermost article on


def read_page(page: str) -> Iterator[Part]:
    """The page's tokens in order."""
    tags, around = [""], [Part("", True, 0, 0, False, 0, 0)]
    last, block, elements = 0, True, 0

    def close(to: int) -> None:
        del tags[to:], around[to:]

    for part in PARTS.finditer(page):
        if part.start() > last:
            yield around[-1]._replace(text=page[last:part.start()], starts=block)
            block = False
        last = part.end()
        tag = (part["tag"] or "").lower()
        block = block or tag in BLOCKS
        if tag == "br":
            yield around[-1]._replace(text=" ", starts=block)
        elif part["end"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
        elif tag and tag not in VOID and not part["more"].endswith("/"):
            while tags[-1] in ENDED_BY.get(tag, ()) or tags[-1] in SHORT and tag in BLOCKS:
                close(-1)
            names = _names(part["more"])
            telling = ASIDE_ARTICLES if tag == "article" else ASIDE_NAMES
            named = bool(names) and tag not in NEVER_ASIDE and telling.search(names) is not None
            if not named and tag not in AROUND:
                continue
            outer = around[-1]
            own = 2 if named or tag in ASIDE else int(tag in LOOSE_ASIDE)
            aside, inside = max(outer.aside, own), max(outer.aside_inside, own)
            if tag in MAIN:
                aside, inside = own if tag == "main" or outer.aside == 1 else aside, own
            elements += tag not in ("html", "body")
            tags.append(tag)
            around.append(Part("", block, _token(outer.path, f"{tag}.{names}"), elements, outer.main or tag in MAIN, aside, inside))
            yield around[-1]
    if last < len(page):
        yield around[-1]._replace(text=page[last:], starts=block)


def _token(path: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{' '.join(text.split())}") - (1 << 63)


def _has_marked_text(parts: list[Part]) -> bool:
    return any(part.main and not part.aside and part.text.strip() for part in parts)


def main_text(parts: list[Part], template: set[int] | frozenset[int] = frozenset()) -> str:
    """The blocks of the main slots, joined by line ends; ``template`` holds tokens that the page shares with its host."""
    if _has_marked_text(parts):
        kept = [part.main and not part.aside for part in parts]
    elif any(part.text.strip() and not part.aside for part in parts):
        own = [bool(part.text.strip()) and _token(part.path, part.text) not in template for part in parts]
        # An element with text of its own keeps all its text; a sentence may well be the same everywhere.
        elements = {part.element for part, is_own in zip(parts, own) if is_own and part.element and not part.aside}
        kept = [not part.aside and (is_own or part.element in elements) for part, is_own in zip(parts, own)]
    else:
        kept = [part.main and not part.aside_inside for part in parts]
    blocks: list[list[str]] = [[]]
    for part, is_kept in zip(parts, kept):
        if part.starts:
            blocks.append([])
        if is_kept:
            blocks[-1].append(part.text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _shared_text(pages: DataFrame, host: str, page: str) -> DataFrame:
    """For each host, the tokens of text on nearly all of its pages that mark no article.

    Menus without telling names can make up most of a page. Without them, pages can be compared by
    what they say themselves.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [list({_token(part.path, part.text) for part in read_page(value.as_py()) if part.text.strip()})
                      for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int64()))], names=["host", "tokens"])

    unmarked = pages.where(~F.col(page).rlike(r"(?i)<(article|main)[\s/>]")).select(host, page)
    found = unmarked.mapInArrow(work, "host string, tokens array<long>")
    totals = unmarked.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("host_pages"))
    tokens = found.select("host", F.explode("tokens").alias("token")).groupBy("host", "token").agg(F.count(F.lit(1)).alias("pages"))
    return (tokens.where(F.col("pages") >= LEAST_ARTICLES).join(totals, "host").where(F.col("pages") >= SHARE * F.col("host_pages"))
            .groupBy("host").agg(F.collect_list("token").alias("shared")))


def read_articles(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """``host``, ``article`` (a hash of the host and the main text), the text's ``sketch``, and the ``tokens`` of
    a page that holds it with their counts; pages with equal main text are one."""
    ship_package(pages.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, sketches, tokens = [], [], []
            for site, value, shared in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                parts = list(read_page(value.as_py() or ""))
                text = main_text(parts, set(shared.as_py() or ()))
                articles.append(_token(0, f"{site.as_py()} {text}"))
                sketches.append(sketch(text))
                tokens.append(list(Counter(_token(part.path, part.text) for part in parts
                                           if not part.text or part.text.strip()).items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(articles, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(tokens, pa.map_(pa.int64(), pa.int64()))], names=["host", "page", "article", "sketch", "tokens"])

    shared = saved(_shared_text(pages, host, page), "shared-text").withColumnRenamed("host", "_of_host")
    found = pages.join(shared, F.col(host) == F.col("_of_host"), "left").select(
        F.col(host), F.xxhash64(page), F.col(page), "shared").mapInArrow(
        work, "host string, page long, article long, sketch binary, tokens map<long,long>")
    return (found.groupBy("host", "article").agg(F.min_by(F.struct("sketch", "tokens"), "page").alias("first"))
            .select("host", "article", "first.*"))


def deduce_templates(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """For each host its ``classes``: arrays of tokens that share one occurrence vector around nearly all articles."""
    articles = saved(read_articles(pages, host, page), "page-articles")
    articles = articles.join(near_copies(articles, "host", "article"), "article", "left_anti")
    totals = articles.groupBy("host").agg(F.count(F.lit(1)).alias("host_articles"))
    vectors = (articles.select("host", "article", F.explode("tokens").alias("token", "times")).groupBy("host", "token")
               .agg(F.count(F.lit(1)).alias("articles"), F.bit_xor(F.xxhash64("article", "times")).alias("vector")))
    frequent = (vectors.where(F.col("articles") >= LEAST_ARTICLES).join(totals, "host")
                .where(F.col("articles") >= SHARE * F.col("host_articles")))
    classes = frequent.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens"))
    return classes.groupBy("host").agg(F.collect_list("tokens").alias("classes"))


def slot_text(page: str, classes: list[list[int]]) -> str:
    """The text of a page's main slots, blocks joined by line ends.

    A class counts as part of this page's template only if the page has all of its tokens.
    """
    parts = list(read_page(page))
    if not classes or _has_marked_text(parts):
        return main_text(parts)
    here = {_token(part.path, part.text) for part in parts}
    return main_text(parts, {token for tokens in classes if here.issuperset(tokens) for token in tokens})


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the ``text`` of their main slots in place of the page itself."""
    pages = pages.drop("text", "_host", "_classes").withColumn(
        "_host", F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit("")))
    templates = saved(deduce_templates(pages, "_host", page), "page-templates").select(
        F.col("host").alias("_host"), F.col("classes").alias("_classes"))
    kept = [c for c in pages.columns if c not in (page, "_host")]
    together = pages.join(templates, "_host", "left").select(*[F.col(f"`{c}`") for c in kept], page, "_classes")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column(len(kept) + 1)
            texts = [slot_text(value.as_py() or "", classes[i].as_py() or [])
                     for i, value in enumerate(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = pages.select(*[F.col(f"`{c}`") for c in kept]).withColumn("text", F.lit(None).cast("string")).schema
    return together.mapInArrow(work, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
