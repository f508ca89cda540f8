"""Main text of web pages by deducing each host's template.

Pages of a host come from one template. Every page is cut into tokens: tags, and
the words between them, each told apart by its path of enclosing elements.
Tokens that occur equally often on every page of a host share an occurrence
vector and form an equivalence class. A class that covers most pages is part of
the template; classes nest by their paths, and the places that hold other words
are the template's slots. Slots below navigation, headers, adverts and the like
are left out, as are words that belong to the template itself; the text of the
remaining slots is the page's main text.

Vectors are never gathered. A vector's fingerprint is a pair of sums over pages,
so tasks add up what they have seen and a host may have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Elements whose content is not markup and never main text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a block; all others start and end one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: An opening tag of these ends an open paragraph or an open element of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements, roles and words of class or id that mark page furniture.
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "menu", "dialog", "svg",
                  "object", "audio", "video", "canvas", "datalist", "fieldset"}
FURNITURE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
                   "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
                   "cookies", "disclaimer", "footer", "gdpr", "header", "masthead", "menu", "menubar", "modal", "nav",
                   "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
                   "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
                   "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget"}
MAIN_TAGS = {"article", "main"}
#: Words of class, id or role say nothing about these, such as "has-sidebar" of a body.
NEVER_FURNITURE = {"html", "body"} | MAIN_TAGS
#: An element holds the main part if the text outside it is at most this share of its own.
OUTSIDE = 0.1
#: A template class covers at least this share of a host's pages, and at least this many distinct pages.
COVERAGE = 0.5
LEAST_PAGES = 5
LEAST_TOKENS = 3
#: Stand for an element's place: in no named element, or below page furniture.
OUT, FURNITURE = -1, -2
#: Stands for the page itself among its tokens.
PAGE = 0
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class Block(NamedTuple):
    """Text of one block, its path of elements, and where it lies."""

    path: str
    text: str
    furniture: bool
    main: bool


class Named:
    """An element whose class, id or role has a word of page furniture, and what lies in it."""

    def __init__(self, outer: int, follows: bool) -> None:
        self.outer, self.follows = outer, follows
        self.main = self.marked = False
        self.own = self.size = 0


def wrappers(named: list[Named], plain: int) -> list[bool]:
    """Which of the named elements hold the page's main part, so that they aren't furniture.

    ``plain`` is the length of the text outside all of them. Such an element
    holds a main element, or else an article or most of the text, while next to
    nothing lies outside it. What follows an article, as comments do, is no wrapper.
    """
    for element in named:
        element.size = element.own
    for element in reversed(named):
        if element.outer >= 0:
            outer = named[element.outer]
            outer.size += element.size
            outer.main |= element.main
            outer.marked |= element.marked
    total = plain + sum(element.size for element in named if element.outer < 0)
    kept: list[bool] = []
    for element in named:
        whole = (not element.follows and (element.marked or 2 * element.size >= total)
                 and plain <= OUTSIDE * element.size)
        kept.append((element.outer < 0 or kept[element.outer]) and (element.main or whole))
        plain += element.own * kept[-1]
    return kept


@lru_cache(maxsize=1 << 14)
def _marked(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Name of an element in a path, whether it is page furniture, and whether its class, id or role says so."""
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    words = re.findall(r"[a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
    hidden = values.get("aria-hidden") == "true" or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes) is not None
    name = ".".join((tag, *values.get("class", "").split()))
    return name, tag in FURNITURE_TAGS or hidden, tag not in NEVER_FURNITURE and not FURNITURE_WORDS.isdisjoint(words)


def page_blocks(page: str) -> tuple[list[Block], Counter]:
    """The page's blocks in order, and how often each tag path occurs.

    Unclosed elements end with the page or their parent. White space inside a
    block is one space; character references are decoded.
    """
    found, tags, parts = [], Counter(), []
    named: list[Named] = []
    # Tag, path, the innermost named element (OUT: none, FURNITURE: below furniture), number of the innermost mark.
    stack: list[tuple[str, str, int, int]] = [("", "", OUT, 0)]
    marks = last_marked = plain = 0

    def flush() -> None:
        nonlocal last_marked, plain
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            place = next(x for x in reversed(stack) if x[0] not in INLINE)
            _, _, within, mark = stack[-1]
            found.append((place[1], text, within, mark > 0))
            if within >= 0:
                named[within].own += len(text)
            elif within == OUT:
                plain += len(text)
                last_marked = max(last_marked, mark)

    last, until = 0, None
    for match in TOKEN.finditer(page):
        tag = (match[2] or "").lower()
        if until and not (match[1] and tag == until):
            continue
        if not until:
            parts.append(page[last : match.start()])
        last = match.end()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if match[1]:
            until = None
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if stack[depth][2] != stack[depth - 1][2]:
                    flush()
                del stack[depth:]
            continue
        if tag not in INLINE and stack[-1][0] != "":
            ended = CLOSES.get(tag, set()) | {"p"}
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in ended
                          or stack[i][0] not in INLINE), 0)
            if depth and stack[depth][0] in ended:
                del stack[depth:]
        name, furniture, worded = _marked(tag, match[3] or "")
        _, path, outer, mark = stack[-1]
        path = path if tag in INLINE else f"{path}/{name}"
        tags[path] += tag not in INLINE
        if tag in RAW:
            until = tag
        if tag not in VOID:
            within = FURNITURE if furniture or tag in RAW else outer
            if (furniture or worded) and outer != FURNITURE:
                flush()
                if within != FURNITURE:
                    within = len(named)
                    named.append(Named(outer, last_marked > mark))
            if tag in MAIN_TAGS:
                marks += 1
                mark = marks
                if within >= 0:
                    named[within].marked = True
                    named[within].main |= tag == "main"
            stack.append((tag, path, within, mark))
    if not until:
        parts.append(page[last:])
    flush()
    kept = wrappers(named, plain) if named else []
    return [Block(path, text, within == FURNITURE or within >= 0 and not kept[within], main)
            for path, text, within, main in found], tags


def token(path: str, text: str = "") -> int:
    """A signed 64-bit number for a tag path, or for a block's text at its path."""
    return int.from_bytes(blake2b(f"{path}\0{text}".encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page: its host, a hash of its words outside page furniture, its tokens, and how often each occurs."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.host, batch.html):
            blocks, tags = page_blocks(page)
            words = [token(block.path, block.text) for block in blocks if not block.furniture]
            uses = Counter({token(path): n for path, n in tags.items() if n})
            uses.update(words)
            uses[PAGE] = 1
            rows.append((host, token("", repr(words)), list(uses), list(uses.values())))
        yield pd.DataFrame(rows, columns=["host", "page", "tokens", "uses"])


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host that has a template: host, template (its tokens).

    Only tokens on most of a host's pages are listed, so a template is no
    longer than a few pages, however many pages the host has. Pages with the
    same words count once, or the copies of an article would make it a template.
    """
    distinct = (pages.mapInPandas(occurrences, "host string, page long, tokens array<long>, uses array<long>")
                .groupBy("host", "page").agg(F.min(F.struct("tokens", "uses")).alias("found")))
    mark = F.xxhash64("page", "use.uses")
    tokens = (distinct.select("host", "page", F.explode(F.arrays_zip("found.tokens", "found.uses")).alias("use"))
              .groupBy("host", F.col("use.tokens").alias("token"))
              .agg(F.count("*").alias("pages"), F.sum(F.shiftright(mark, 32)).alias("high"),
                   F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")))
    frequent = tokens.filter(F.col("pages") >= LEAST_PAGES)
    totals = frequent.filter(F.col("token") == PAGE).select("host", F.col("pages").alias("host_pages"))
    common = (frequent.join(totals, "host").filter((F.col("pages") >= COVERAGE * F.col("host_pages"))
                                                   & (F.col("token") != PAGE)))
    # Tokens of one class have one occurrence vector, so they agree in all three numbers.
    classes = (common.groupBy("host", "pages", "high", "low").agg(F.collect_list("token").alias("tokens"))
               .filter(F.size("tokens") >= LEAST_TOKENS))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def slot_text(page: str, template: set[int]) -> str:
    """Text of the page's slots that hold its main part.

    Slots are the places outside page furniture whose words aren't the
    template's. If most of their text lies in articles or a main element, only
    those count; otherwise, as with teasers beside a text, all slots do.
    """
    slots = [block for block in page_blocks(page)[0]
             if not block.furniture and token(block.path, block.text) not in template]
    marked = [block for block in slots if block.main]
    most = 2 * sum(len(block.text) for block in marked) >= sum(len(block.text) for block in slots)
    return "\n".join(block.text for block in (marked if most else slots))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to pages with url and html.

    A null page is empty. Pages without a url share the host "". A host with
    fewer than five pages has no template; its pages lose page furniture only.
    """
    named = pages.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)))
    source = named.select("host", F.coalesce("html", F.lit("")).alias("html"))

    def texts(html_pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([slot_text(page or "", set(() if template is None else template))
                          for page, template in zip(html_pages, templates)], dtype=object)

    extract = F.pandas_udf(texts, "string")
    return (named.join(host_templates(source), "host", "left")
            .withColumn("text", extract("html", "template")).drop("host", "template"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
