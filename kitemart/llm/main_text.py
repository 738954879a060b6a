"""Main text of web pages, found with a style tree for each site."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.llm.tables import stored

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
                  r"""|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_DIGITS = re.compile(r"\d+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set("address article blockquote body dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre "
              "section table tbody td tfoot th thead tr ul caption details summary".split())
# Parts of a page that are rarely its article, by element and by words in class, id or role.
_ASIDE = set("nav header footer aside button dialog menu head".split())
_ASIDE_WORDS = set("ad ads advert advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
                   "breadcrumbs header footer sidebar aside widget related cookie cookies consent notice alert popup modal newsletter "
                   "subscribe share social comment comments reply replies disqus contentinfo complementary search form".split())
_CLOSED_BY = {"li": {"li"}, "p": _BLOCKS | _ASIDE | {"form"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}}


class Mark(NamedTuple):
    """An element whose class, id or role has a word for asides."""

    at: int
    exact: bool
    in_article: bool


class Element(NamedTuple):
    """An open element and what holds for the text in it. Only blocks have a label."""

    name: str
    label: str
    aside: bool
    article: bool
    marks: tuple[Mark, ...]


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def branches(page: str) -> list[tuple[str, bool, str]]:
    """The text blocks of a page in order: (branch, in the article, text).

    A branch names the elements above the block with their classes, without digits. Blocks of asides are left
    out. Unclosed elements end with their parent.
    """
    out: list[tuple[str, bool, str]] = []
    around: list[tuple[Mark, ...]] = []
    stack: list[Element] = []
    held: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text and not (stack and stack[-1].aside):
            out.append(("/".join(s.label for s in stack if s.label), bool(stack and stack[-1].article), text))
            around.append(stack[-1].marks if stack else ())

    def close(depth: int) -> None:
        if any(s.label for s in stack[depth:]):
            flush()
        del stack[depth:]

    at = 0
    for tag in _TAG.finditer(page):
        held.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].name == name:
                    close(depth)
                    break
            continue
        if name == "br":
            held.append(" ")
        if name in _VOID:
            continue
        for depth in range(len(stack) - 1, -1, -1):
            above = stack[depth].name
            if name in _CLOSED_BY.get(above, ()):
                close(depth)
                break
            if above in _BLOCKS or above in _ASIDE:
                break
        names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(tag[4])).lower()
        exact = name == "form" or not _ASIDE_WORDS.isdisjoint(names.split())
        marked = exact or not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))
        block = name in _BLOCKS or name in _ASIDE or marked
        if block:
            flush()
        below = stack[-1] if stack else Element("", "", False, False, ())
        marks = (*below.marks, Mark(tag.start(), exact, below.article)) if marked else below.marks
        stack.append(Element(name, f"{name}.{'.'.join(_DIGITS.sub('', names).split())}" if block else "", below.aside or name in _ASIDE,
                             below.article or name in ("article", "main"), marks))
    held.append(page[at:])
    flush()
    asides = _asides(out, around)
    return [found for found, marks in zip(out, around, strict=True) if asides.isdisjoint(marks)]


def _asides(found: list[tuple[str, bool, str]], around: list[tuple[Mark, ...]]) -> set[Mark]:
    """The marked elements that are asides.

    An element around the article, or around most of the page's text, is none. One that is named
    just like an aside, such as "ad" or "comments", needs more: no article text may lie outside of it.
    """
    inside: Counter[Mark] = Counter()
    article_inside: Counter[Mark] = Counter()
    for (_, article, text), marks in zip(found, around, strict=True):
        for mark in marks:
            inside[mark] += len(text)
            article_inside[mark] += len(text) * article
    whole, articles = sum(len(text) for *_, text in found), sum(len(text) for _, article, text in found if article)
    return {mark for mark in inside
            if not (not mark.in_article and 2 * article_inside[mark] > articles)
            and not (2 * inside[mark] > whole and (not mark.exact or article_inside[mark] == articles))}


def site_noise(pages: DataFrame, least_importance: float = 0.3, least_outside: float = 0.5) -> DataFrame:
    """Blocks (site, noise, noise_outside) that carry little content of their own on a site, by hash of branch and text.

    ``noise_outside`` has a higher limit, for blocks outside of a page's article.

    The pages of a site are merged into one tree. A block's importance is mostly that of its
    content, from 0 where all pages with its branch say the same to 1 where only one does. The rest is that
    of its presentation: the entropy of the orders in which blocks follow each other below the
    same element. The fewer pages a branch has, the less a shared text counts against it.
    Pages of a site with equal blocks are copies of one page and count once.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, page in zip(batch["site"], batch["html"], strict=True):
                found = branches(page)
                copy = _hash(*(part for branch, _, text in found for part in (branch, text)))
                below: dict[str, list[str]] = {}
                for branch, _, _ in found:
                    below.setdefault(branch.rpartition("/")[0], []).append(branch)
                orders = {element: _hash(*order) for element, order in below.items()}
                names = {branch: _hash(branch) for branch, _, _ in found}
                rows += [(site, copy, name, orders[branch.rpartition("/")[0]], True) for branch, name in names.items()]
                rows += [(site, copy, names[branch], _hash(branch, text), False) for branch, text in {(f[0], f[2]) for f in found}]
            yield pd.DataFrame(rows, columns=["site", "page", "branch", "item", "is_order"]).astype(
                {"page": "int64", "branch": "int64", "item": "int64", "is_order": "bool"})

    seen = stored(pages.mapInPandas(read, "site string, page long, branch long, item long, is_order boolean")
                  .groupBy("site", "branch", "item", "is_order").agg(F.countDistinct("page").cast("double").alias("n"))
                  .where("is_order or n > 1"), "site-blocks")
    spread = seen.where("is_order").groupBy("site", "branch").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same")).where("pages > 1")
    # On large sites the entropy alone would condemn a passage that a tenth of the pages quote.
    content = F.greatest(1 - F.log("n") / F.log("pages") * (1 - 1 / (F.col("pages") * F.col("pages"))), 1 - F.col("n") / F.col("pages"))
    presentation = 1 - F.col("same") / (F.col("pages") * F.log("pages"))
    return (seen.where("not is_order").join(spread, ["site", "branch"])
            .withColumn("importance", 0.8 * content + 0.2 * presentation).where(F.col("importance") < least_outside)
            .groupBy("site").agg(F.collect_list(F.when(F.col("importance") < least_importance, F.col("item"))).alias("noise"),
                                 F.collect_list("item").alias("noise_outside")))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page (page_id, url, html): (page_id, url, text).

    White space inside a block becomes one space; blocks are joined by line breaks. Everything
    counts that is neither an aside nor noise of its site. Where an article or main part holds most of a page's text,
    blocks outside of it need more content of their own. A page that would lose over 95 % of its text to noise is nearly
    a copy of others and keeps it. A null page has an empty text. Sites are hosts; pages without a url share one.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    sites = pages.select("page_id", "url", site.alias("site"), F.coalesce("html", F.lit("")).alias("html"))
    noise = stored(site_noise(sites.select("site", "html")), "site-noise")

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, noise, outside in zip(batch["html"], batch["noise"], batch["noise_outside"], strict=True):
                found = branches(page)
                if outside is not None:
                    whole = sum(len(text) for *_, text in found)
                    mostly_article = 2 * sum(len(text) for _, article, text in found if article) > whole
                    drop, drop_outside = set(noise), set(outside if mostly_article else noise)
                    own = [f for f in found if _hash(f[0], f[2]) not in (drop if f[1] else drop_outside)]
                    if 20 * sum(len(text) for *_, text in own) >= whole:
                        found = own
                texts.append("\n".join(text for _, _, text in found))
            yield batch[["page_id", "url"]].assign(text=texts)

    return (sites.join(noise, "site", "left").select("page_id", "url", "html", "noise", "noise_outside")
            .mapInPandas(extract, "page_id long, url string, text string"))
