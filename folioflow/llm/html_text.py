"""The main text of web pages, as the best-scoring run of words and tags.

Words add to a run's score and tags take from it. How much a tag takes is learned from pages
that mark their main text with an article or main element: a tag that stands outside it
costs more than the boilerplate between two tags can earn. One linear scan then finds the best run.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z0-9]+")

#: Elements whose content is never text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
#: Elements that hold no article text, and words in class, id or role that make it unlikely.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "svg", "object"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "footer",
               "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored"}
#: Elements that only mark words inside a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}


#: What a word in an element with such a label earns, unless the element holds the article.
UNLIKELY = 0.1

_CELLS, _ROWS = {"td", "th", "caption"}, {"tr", "td", "th", "caption"}
_PARTS = _ROWS | {"thead", "tbody", "tfoot", "colgroup"}
#: Elements that end where a tag of this name starts, and those that keep it from reaching further out.
_ENDS = ({"li": ({"li"}, None), "dd": ({"dd", "dt"}, None), "dt": ({"dd", "dt"}, None), "option": ({"option"}, None), "a": ({"a"}, None)}
         | dict.fromkeys(("td", "th"), (_CELLS, {"table"})) | {"tr": (_ROWS, {"table"})}
         | dict.fromkeys(("thead", "tbody", "tfoot", "caption"), (_PARTS, {"table"}))
         | {"button": ({"button"}, {"table", "object"})} | dict.fromkeys(("select", "input", "textarea"), ({"select"}, {"table", "object"})))
_SCOPE = {"table", "td", "th", "caption", "object", "select"}
#: Blocks: a paragraph ends where one starts, and a closing inline tag doesn't reach past one.
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure",
           "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search",
           "section", "summary", "table", "ul"}
#: Tags that can't stand in a drawing and so end it.
_NO_DRAWING = (_BLOCKS | {"b", "body", "br", "code", "em", "embed", "head", "i", "img", "meta", "ruby", "s", "small", "span", "strong", "sub", "sup", "u", "var"})

#: A tag (its kind, "", whether in the marked main text) or a text ("", text, likewise).
Piece = tuple[str, str, bool]


class Part:
    """The pieces of the page itself or of an element with an unlikely label, without such elements inside it."""

    def __init__(self, worth: float):
        self.worth = worth
        self.pieces: list[Piece] = []


def _end(names: list[str], which: set[str], until: set[str] | None) -> int:
    """The place of the innermost open element in ``which``, or the number of all if one in ``until`` comes first."""
    for at in range(len(names) - 1, 0, -1):
        if names[at] in which:
            return at
        if names[at] in until if until is not None else names[at] in _BLOCKS | _SCOPE and names[at] not in ("div", "p", "address"):
            break
    return len(names)


def _after_start(names: list[str], name: str) -> int:
    """How many elements are still open where a tag of this name starts."""
    size = len(names)
    if name in _ENDS:
        which, until = _ENDS[name]
        while (at := _end(names[:size], which, until)) < size:
            size = at
            if until != {"table"}:
                break
    return _end(names[:size], {"p"}, _SCOPE | {"button"}) if name in _BLOCKS else size


def _after_end(names: list[str], name: str) -> int:
    """How many elements are still open after a closing tag of this name."""
    if names[-1] == name and len(names) > 1:
        return len(names) - 1
    if name in _PARTS or name == "table":
        return _end(names, {name}, {"table"})
    if name in _BLOCKS or name in ASIDE:
        return _end(names, {name}, _SCOPE | {"button"} if name == "p" else _SCOPE)
    return _end(names, {name}, _BLOCKS | _SCOPE | ASIDE)


def parts(page: str) -> list[Part]:
    """The tags and texts of a page in order, without elements that never hold article text.

    Elements end where HTML ends them: at their closing tag, with their parent, or where the next tag implies it.
    """
    found = [Part(1.0)]
    # Of each open element: its name, where its pieces go (None: nowhere), and whether it is in the marked main text.
    names, goes, main = [""], [found[0]], [False]
    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and goes[-1]:
            goes[-1].pieces.append(("", text, main[-1]))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        closing, drawing = bool(tag[1]), "svg" in names and "foreignobject" not in names
        if drawing and name in (("p", "br") if closing else _NO_DRAWING):
            size = names.index("svg")
            del names[size:], goes[size:], main[size:]
            drawing = False
        if name in RAW and not closing and not drawing:
            size = _after_start(names, name)
            del names[size:], goes[size:], main[size:]
            end = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            size, into = _after_end(names, name), goes[-1]
            del names[size:], goes[size:], main[size:]
            if goes[-1] and goes[-1] is into:
                into.pieces.append((name, "", main[-1]))
            continue
        if not drawing:
            size = _after_start(names, name)
            del names[size:], goes[size:], main[size:]
        into, inside = goes[-1], main[-1] or name in MAIN
        opens = name not in VOID and name not in ("html", "body") and not (name == "form" and "form" in names)
        if into:
            words = set(_PART.findall(" ".join(x for m in _LABEL.findall(tag[3]) for x in m).lower())) if tag[3] else set()
            unlikely = bool(words & ASIDE_WORDS)
            if name in MAIN:
                into.worth = into.worth if unlikely else 1.0
            elif opens and (name in ASIDE or unlikely or name == "header" and not inside):
                into.pieces.append((name, "", False))
                into = None
                if name not in ASIDE and name != "header":
                    into = Part(UNLIKELY)
                    found.append(into)
            if into is goes[-1]:
                into.pieces.append((name, "", inside))
        if opens and not ((drawing or name == "svg") and tag[3].endswith("/")):
            names.append(name)
            goes.append(into)
            main.append(inside)
    return found


def learn_costs(pages: list[str]) -> dict[str, float]:
    """What each tag takes from the score, from pages that mark their main text.

    The key "" has the cost of tags that no such page has.
    """
    within, outside, longest = Counter(), Counter(), 1
    for page in pages:
        found = [piece for part in parts(page) if part.worth == 1 for piece in part.pieces]
        if any(main for _, _, main in found):
            for tag, text, main in found:
                if tag:
                    (within if main else outside)[tag] += 1
                elif not main:
                    longest = max(longest, len(text.split()))
    costs = {t: 2.0 * longest * outside[t] / (outside[t] + within[t]) if outside[t] > within[t] else 0.1 for t in {*within, *outside}}
    return costs | dict.fromkeys(MAIN, 2.0 * longest) | {"": 1.0}


def main_text(page: str, costs: dict[str, float]) -> str:
    """The blocks of the best-scoring run, joined by an empty line.

    Where a page marks its main text, no run crosses that mark, and words outside it are unlikely.
    """
    best, chosen, found = 0.0, ([], 0, 0), parts(page)
    marked = any(inside and not tag and text.strip() for part in found for tag, text, inside in part.pieces)
    for part in found:
        score, start, before = 0.0, 0, False
        for at, (tag, text, inside) in enumerate(part.pieces):
            if inside != before:
                score, start, before = 0.0, at, inside
            worth = part.worth if inside or not marked else UNLIKELY
            score += -costs.get(tag, costs[""]) if tag else worth * len(text.split())
            if score <= 0:
                score, start = 0.0, at + 1
            elif score > best:
                best, chosen = score, (part.pieces, start, at + 1)
    pieces, start, end = chosen
    blocks = [[]]
    for tag, text, _ in pieces[start:end]:
        if not tag:
            blocks[-1].append(text)
        elif tag == "br":
            blocks[-1].append(" ")
        elif tag not in INLINE:
            blocks.append([])
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html_column: str = "html", sample_pages: int = 500) -> DataFrame:
    """Add the main text of every page as ``text``; an empty string where there is none or no html.

    Costs are learned from ``sample_pages`` different pages with an article or main element, those
    with the least hash: hashes are ranked first, so that only the chosen pages travel. The html column is left out, an older ``text`` column replaced.
    """
    marked = pages.select(F.col(html_column).alias("page"), F.xxhash64(html_column).alias("order")).where(F.col("page").rlike("(?i)<(article|main)[ >]"))
    least = [r.order for r in marked.select("order").distinct().orderBy("order").limit(sample_pages).collect()]
    sample = marked.where(F.col("order") <= max(least, default=0)).groupBy("order").agg(F.min("page").alias("page")) if least else marked.limit(0)
    costs = learn_costs([r.page for r in sample.orderBy("order").toLocalIterator()])
    rest = [c for c in pages.columns if c not in (html_column, "text")]

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, costs) if page else "")

    return pages.select(*(F.col(f"`{c}`") for c in rest), text_of(F.col(html_column)).alias("text"))


def page_texts(spark, folder: str) -> DataFrame:
    """What does each web page say, without everything around its article?"""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
