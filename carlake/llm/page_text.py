"""Main text of web pages from the distribution of text over lines.

Markup is stripped so that every block element leaves a line of text.  Elements
that never hold the article (menus, footers, forms, adverts, comments and the
like) leave nothing.

Text lengths are summed over a sliding window of lines.  The article starts where
that sum surges from nothing and ends where it dives back to nothing.  All text in
between is kept.  Words that are links don't count for the lengths, so a list of
links beside the article doesn't stretch it; of several stretches the longest wins.
Article and main elements are a hint: where a page has some, only what is in them
counts, links too, and every stretch is kept.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package

WINDOW = 3
#: Elements whose content is code or isn't shown as text.
RAW = "script style noscript template textarea title svg math iframe object"
#: Elements that surround the article.
BESIDE = "nav header footer aside button select dialog menu head"
#: First or last words of names in class, id or role that mark such elements as well, as forms are.
MARKED = """ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination
popup promo promotion related replies share sharing sidebar signup social sponsor sponsored subscribe widget"""
#: Marked elements that may hold articles of their own, one for each comment.
COMMENTS = "comment comments disqus replies"
#: Words that also begin or end names for parts of an article, as in share-price.
AMBIGUOUS = "banner disclaimer login menu navigation notice notices promotion related replies share sharing social"
#: Elements that stand in a head; any other one begins the body.
IN_HEAD = "base head html link meta"
#: A name that begins or ends with these tells of the page around, as in has-sidebar and comments-open.
STATES = "has no with without is open closed enabled disabled"
BLOCK = """address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li
main ol p pre section summary table tbody td tfoot th thead tr ul"""
VOID = "area base br col embed hr img input link meta param source track wbr"
RAW, BESIDE, MARKED, COMMENTS, AMBIGUOUS, IN_HEAD, STATES, BLOCK, VOID = (
    frozenset(x.split()) for x in (RAW, BESIDE, MARKED, COMMENTS, AMBIGUOUS, IN_HEAD, STATES, BLOCK, VOID))

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(sorted(RAW)) + r")\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _marks(name: str, rest: str) -> tuple[set[str], bool]:
    """The words of ``MARKED`` that a tag's class, id or role begins or ends with, and whether they leave no doubt."""
    if name == "form":
        return {name}, True
    if name in ("html", "body", "article", "main") or "=" not in rest:
        return set(), False
    found, sure = set(), False
    for value in _MARK.findall(rest):
        for whole in value.strip("\"'").lower().split():
            parts = re.findall(r"[^-_]+", whole)
            if parts and parts[0] not in STATES and parts[-1] not in STATES:
                words = {parts[0], parts[-1]} & MARKED
                sure |= bool(words - AMBIGUOUS) or bool(words) and MARKED.issuperset(parts)
                found |= words
    return found, sure


class Line(NamedTuple):
    """A line of text, the length of its part outside links, and where it stands."""

    text: str
    own: int
    inside: bool  # in an article or main element
    marks: tuple[int, ...]  # marked elements around it, from the outermost


class _Open(NamedTuple):
    """An open element; all but the name hold for what is in it."""

    name: str
    hidden: bool = False
    inside: bool = False
    marks: tuple[int, ...] = ()


class _Marked:
    """A marked element: whether it is for comments, in doubt, and whether an article or main element is in it."""

    def __init__(self, comments: bool, doubtful: bool):
        self.comments = comments
        self.doubtful = doubtful
        self.holds = False


def _parse(page: str) -> tuple[list[Line], list[_Marked]]:
    """The lines left without markup and the elements that never hold the article, and the marked elements."""
    lines: list[Line] = []
    marked: list[_Marked] = []
    parts: list[str] = []
    own = 0
    stack = [_Open("")]
    links = 0

    def close() -> None:
        nonlocal own
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, own, stack[-1].inside, stack[-1].marks))
        parts.clear()
        own = 0

    def add(text: str) -> None:
        nonlocal own
        if stack[-1].name == "head" and text.strip():
            stack.pop()
        if text and not stack[-1].hidden:
            text = html.unescape(text)
            parts.append(text)
            own += 0 if links else len(text.strip())

    at = 0
    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if stack[-1].name == "head" and not tag["end"] and name not in IN_HEAD:
            stack.pop()  # its end may be left out
        around = stack[-1]
        if name == "br" and not around.hidden:
            parts.append(" ")
        if name in BLOCK and not around.hidden:
            close()
        if tag["end"]:
            if any(name == x.name for x in stack):
                while True:
                    if stack[-1].marks != stack[-2].marks:
                        close()
                    last = stack.pop().name
                    links -= last == "a"
                    if last == name:
                        break
        elif name not in VOID and (not tag["rest"].endswith("/") or tag["rest"].endswith("=/")):
            hidden, marks = around.hidden or name in BESIDE, around.marks
            words, sure = (set(), False) if hidden else _marks(name, tag["rest"])
            if words or hidden and not around.hidden:
                close()
            if words:
                marks = (*marks, len(marked))
                marked.append(_Marked(bool(words & COMMENTS), around.inside and not sure))
            article = name in ("article", "main") and not hidden
            if article:
                for k in marks:
                    marked[k].holds = True
            stack.append(_Open(name, hidden, around.inside or article, marks))
            links += name == "a"
    add(page[at:])
    close()
    return lines, marked


def text_lines(page: str) -> list[Line]:
    """The lines left without markup and without what lies beside the article.

    A marked element is taken for a wrapper, and stays, if it holds most of the
    page's text or its only article.  Comments never are if the article is elsewhere.
    In an article, elements whose names leave a doubt stay unless they are mostly links.
    """
    lines, marked = _parse(page)
    size, own = [0] * len(marked), [0] * len(marked)
    for line in lines:
        for k in line.marks:
            size[k] += len(line.text)
            own[k] += line.own
    whole = sum(len(line.text) for line in lines)
    wrappers = {k for k, element in enumerate(marked) if element.doubtful and 2 * own[k] > size[k]}
    for k, element in enumerate(marked):
        most = 2 * size[k] > whole
        if not most and not element.holds:
            continue
        free = [line for line in lines if wrappers.issuperset(line.marks)]
        elsewhere = any(line.inside for line in free)
        if (most and not (element.comments and elsewhere)
                or element.holds and not elsewhere and size[k] >= sum(len(line.text) for line in free)):
            wrappers.add(k)
    return [line for line in lines if wrappers.issuperset(line.marks)]


def main_text(page: str | None) -> str:
    """The article's blocks, two line breaks between them; empty if there is none."""
    lines = text_lines(page or "")
    hinted = any(line.inside for line in lines)
    weights = [len(line.text) if line.inside else 0 if hinted else line.own for line in lines]
    found = _stretches(weights)
    if not hinted and found:
        found = [max(found, key=lambda x: sum(weights[x[0]:x[1]]))]
    return "\n\n".join(line.text for start, end in found for line in lines[start:end])


def _stretches(weights: list[int]) -> list[tuple[int, int]]:
    """Where the sum over a window surges from nothing and dives back, without lines of no weight at the start."""
    found, surge = [], None
    for i in range(len(weights) + 1):
        total = sum(weights[i:i + WINDOW])
        if total and surge is None:
            surge = next(k for k in range(i, i + WINDOW) if weights[k])
        elif not total and surge is not None:
            found.append((surge, i))
            surge = None
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """Each row as struct ``page`` with ``main``, the main text of its ``html`` (null: empty)."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(source: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in source.to_pylist()], pa.string())

    page = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page")
    return pages.select(page, extract("html").alias("main"))
