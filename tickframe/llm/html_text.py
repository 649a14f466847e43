"""Main text of web pages by consensus on where a host keeps its articles.

Pages of a host share a template.  Every page scores its containers by the
text of their paragraphs and votes for the path of the best one.  Paths are
made of tags and classes with digits blanked, so that they compare across
pages.  The votes are counted per host, and then every page is read again at
the path that won.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

# Elements without text for readers, up to their end tag.
_SILENT = "script|style|noscript|template|svg|textarea|select|iframe|object|title|math"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})\b[^>]*(?:/>|>.*?(?:</(?P=silent)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z/!?][^<>]*(?:>|\Z)",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

CONTAINERS = {"body", "main", "article", "section", "div", "td"}
ARTICLES = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "button", "fieldset"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark what is not part of an article.
ASIDE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "navigator menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo header masthead topbar toolbar "
    "cookie cookies consent gdpr notice notification alert popup modal overlay dialog newsletter subscribe subscription "
    "signup login search searchbox form comment comments commentlist disqus respond replies reply share sharing social "
    "related recommended recommendations widget widgets pagination pager skip".split())


def _labels(tag: str, more: str) -> tuple[str, bool]:
    """Path step of an element, and whether it stands aside from the article."""
    names, aside = [], tag in ASIDE
    for kind, *values in _ATTRIBUTE.findall(more) if more else ():
        value = next(filter(None, values), "").lower()
        if kind.lower() == "class":
            names += re.sub(r"[^\w\s-]", "", value).split()
        for name in value.split():
            words = re.split(r"[^a-z]+", name)
            if words[0] not in ("has", "no", "with", "without") and tag not in ("body", "html", "article", "main"):
                aside |= not ASIDE_WORDS.isdisjoint(words)
        aside |= kind.lower() == "hidden"
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", n) for n in names)]), aside


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """Blocks of text outside menus and the like, in page order: the path of
    the container, the text and how much of it is links."""
    blocks, parts, linked, at = [], [], 0, 0
    # Open elements: tag, path, whether text is skipped, whether it is a link.
    stack = [("", "", False, False)]

    def close_block():
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append((stack[-1][1], text, linked))
        parts.clear()
        linked = 0

    def add(text):
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(text := unescape(text))
            linked += len(text) if stack[-1][3] else 0

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if token["end"]:
            # An end tag closes what is open inside its element; a stray one, nothing.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
        elif tag not in EMPTY:
            if tag not in INLINE:
                # Formatting left open, and an open paragraph, end with a new block.
                while stack[-1][0] in INLINE or stack[-1][0] == "p":
                    stack.pop()
            _, path, skip, link = stack[-1]
            step, aside = _labels(tag, token["more"])
            stack.append((tag, f"{path}>{step}" if tag in CONTAINERS else path, skip or aside, link or tag == "a"))
    add(html[at:])
    close_block()
    return blocks


def best_path(blocks: list[tuple[str, str, int]]) -> str | None:
    """Path of the container with most text of its own, widened to the article
    that it is in.  A container also counts half the text of those inside it."""
    scores = defaultdict(float)
    for path, text, linked in blocks:
        own = max(0, len(text) - 2 * linked)
        scores[path] += own
        scores[path.rpartition(">")[0]] += own / 2
    if not scores:
        return None
    steps = max(sorted(scores), key=scores.__getitem__).split(">")
    inside = next((i for i, step in enumerate(steps) if step.split(".")[0] in ARTICLES), len(steps) - 1)
    return ">".join(steps[:inside + 1])


def text_at(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """Text of all containers at a path."""
    return " ".join(text for at, text, _ in blocks if path is not None and (at == path or at.startswith(path + ">")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``; other columns are ignored.  One row
    comes back for each input row.  A page without the winning path of its
    host, or without a host, is read at its own best path.  Null and empty
    pages have an empty text.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda page: best_path(read_blocks(page or "")))

    votes = pages.where("host is not null").select("host", vote("html").alias("path")).where("path is not null")
    winners = votes.groupBy("host", "path").count().groupBy(F.col("host").alias("of")).agg(
        F.max(F.struct("count", "path")).getField("path").alias("winner"))

    @F.pandas_udf("string")
    def text(html: pd.Series, winner: pd.Series) -> pd.Series:
        def one(page, path):
            blocks = read_blocks(page or "")
            return text_at(blocks, path) or text_at(blocks, best_path(blocks))
        return pd.Series([one(*x) for x in zip(html, winner)], dtype=object)

    found = pages.join(winners, pages.host == winners.of, "left").select("page_id", "url", text("html", "winner").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return extract_text(read_table(spark, folder, "pages"))
