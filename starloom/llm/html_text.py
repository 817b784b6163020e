"""The main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. Menus, headers, footers, sidebars, forms,
notices, adverts and comment sections are left out by their tags, roles and class names. The first
pass decides the other blocks by link density, length and, where a page's language has a list of them,
the share of stop words; what stays ambiguous, short blocks above all, then takes the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was
we were which will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses
son sur un une vous
als auch auf aus bei das dem den der die ein eine einen einer er es für hat ich im ist mit nach nicht noch sich sie sind so
über um und von vor war wie wird zu zum zur
al como con del el ella era esta este fue ha las lo los más muy no o para pero por sin sobre su sus también una y ya
che da di gli i non nel più questo si sono
com do dos e em foi mais na não nos os pela pelo seu sua são uma
aan dat de een het ik met niet ook op te van voor zijn
""".split())

MAX_LINK_SHARE = 0.33
# In UTF-8 bytes, since Chinese and Russian say more in a character, or about as much in fewer of them.
SHORT_BYTES = 70
STOP_SHARE = 0.2

# Elements whose text is plain characters up to their closing tag.
_RAW = frozenset("script style textarea title".split())
_HIDDEN = frozenset("noscript template svg iframe object canvas select button annotation annotation-xml".split())
_NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_REST = re.compile(r"""(?:[^'">]+|"[^"]*"|'[^']*')*+>""")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_FORMULA = frozenset("""math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt
mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
_CONTAINERS = frozenset("article aside div dl fieldset footer form header main menu nav ol section table ul".split())
_NOT_ARTICLE = frozenset("aside footer menu nav".split())
_FORMS = frozenset("fieldset form".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# What the parts of a name say. Sections of others hold other texts than the page's own.
_OTHERS = frozenset("comment comments commentlist disqus replies related recommended sidebar navigation complementary contentinfo".split())
_MARKED = _OTHERS | frozenset("""ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsors sponsored promo promos promoted promotion
promotions banner cookie cookies consent notice alert popup modal newsletter subscribe nav navbar menu breadcrumb breadcrumbs footer masthead share sharing
social login search""".split())
# Parts that a marked name may have beside it and still be what the marked part says; headers are so for a site or a page.
_PLAIN = frozenset("""area articles bar block body bottom box button buttons btn column container content entries form global group header icons inner item
items left links list main media mobile module outer page panel post posts primary right row secondary section signup site slot small stories sticky top
unit widget widgets wrap wrapper""".split())
_WORD = re.compile(r"[^\W\d_]+")
_PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
# How far a container is left out: not at all, up to an <article> or <main> within it, or with all that it holds.
_KEPT, _WRAPPER, _ASIDE = range(3)


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    in_article: bool


def _marked(mark: str) -> int:
    """How far a class, id or role leaves a container out: only if the whole name says so, not as in ``related-work``."""
    parts = {p.lower() for p in _PARTS.findall(mark)}
    if parts & _MARKED and parts <= _MARKED | _PLAIN or parts in ({"site", "header"}, {"page", "header"}):
        return _ASIDE if parts & _OTHERS else _WRAPPER
    return _KEPT


def _left_out(name: str, attributes: str, article: bool, forms: bool) -> int:
    """How far a container is left out by its tag, role and names; forms are only if ``forms`` is false."""
    if name in _NOT_ARTICLE or name == "header" and not article:
        return _ASIDE
    out = max((_marked(mark) for m in _ATTRIBUTE.finditer(attributes) for mark in "".join(m.groups("")).split()), default=_KEPT)
    if out:
        return out
    return _WRAPPER if name in _FORMS and not forms else _KEPT


@dataclass(slots=True)
class Tag:
    """A tag, or with an empty name a comment, a declaration or a whole element of plain characters."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    attributes: str = ""


def tags(html: str) -> Iterator[Tag]:
    """The page's tags from left to right, each character being looked at a few times at most."""
    last = html.rfind(">")
    closings: dict[str, int] = {}

    def closing_of(name: str, after: int) -> int:
        """Where the next closing tag of an element begins, or the page's end; looked for once up to there."""
        if closings.get(name, -1) < after:
            found = re.compile(rf"</{name}\b", re.I).search(html, after)
            closings[name] = found.start() if found else len(html)
        return closings[name]

    at = html.find("<")
    while at >= 0:
        named = _NAME.match(html, at)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            yield Tag(at, end + 3 if end >= 0 else len(html))
            at = end + 3 if end >= 0 else len(html)
        elif named or html[at + 1:at + 2] in ("!", "?"):
            if at > last:  # a tag that the page's end cuts off
                yield Tag(at, len(html))
                return
            rest = _REST.match(html, named.end()) if named else None
            # A quote that is never closed doesn't hide the end of its tag.
            end = rest.end() if rest else html.find(">", at) + 1
            name = named[2].lower() if named else ""
            if name in _RAW and not named[1]:
                close = closing_of(name, end)
                if name == "title" and (close == len(html) or re.search(r"<title\b", html[end:close], re.I)):
                    close = html.find("<", end)  # left open, it ends at the next tag
                    close = len(html) if close < 0 else close
                elif close < len(html):
                    close = html.find(">", close) + 1 or len(html)
                yield Tag(at, close)
                end = close
            else:
                yield Tag(at, end, name, bool(named and named[1]), html[named.end():end - 1] if named else "")
            at = end
        else:
            at += 1
        at = html.find("<", at)


def _hidden_parts(found: list[Tag]) -> dict[int, int]:
    """Start and end of every closed element without article text; one that is never closed, or closes itself, hides nothing."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in _HIDDEN}
    for tag in found:
        if tag.name in _HIDDEN:
            if not tag.closing:
                if not tag.attributes.endswith("/"):
                    opened[tag.name].append(tag.start)
            elif opened[tag.name]:
                ends[opened[tag.name].pop()] = tag.end
    return ends


def blocks(html: str, forms: bool = False) -> Iterator[Block]:
    """The page's text blocks in order, without those of parts that are never the article.

    An <article> or <main> counts within a form or a container that is left out by its name only.
    Other text in forms is returned if ``forms`` is true.
    """
    open_tags: list[tuple[str, int, bool]] = []  # name, left out, within an article
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    at = link_chars = links = 0
    out, article = _KEPT, False

    def flush() -> Iterator[Block]:
        nonlocal parts, link_chars
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, link_chars, article)
        parts, link_chars = [], 0

    found = list(tags(html))
    hidden = _hidden_parts(found)
    for tag in found:
        if tag.start < at:
            continue
        if not out and tag.start > at:
            piece = unescape(html[at:tag.start])
            parts.append(piece)
            if links:
                link_chars += len(piece.strip())
        at, name = hidden.get(tag.start, tag.end), tag.name
        if name == "a":
            links = 0 if tag.closing else 1
        elif not name or name in ("br", "img") or name in _HIDDEN:
            parts.append(" ")
        elif name not in _INLINE and name not in _FORMULA:
            yield from flush()
            links = 0
            if name in _CONTAINERS:
                if not tag.closing:
                    if not tag.attributes.rstrip().endswith("/"):
                        open_tags.append((name, out, article))
                        open_names[name] += 1
                        if name in ("article", "main"):
                            out, article = _KEPT if out == _WRAPPER else out, True
                        else:
                            out = max(out, _left_out(name, tag.attributes, article, forms))
                elif open_names[name]:
                    closed = ""
                    while closed != name:
                        closed, out, article = open_tags.pop()
                        open_names[closed] -= 1
    if not out:
        parts.append(unescape(html[at:]))
    yield from flush()


def _first_pass(page: list[Block]) -> list[bool | None]:
    """Whether each block is main text; None where that is ambiguous.

    Stop words tell long blocks apart, unless all of them together have too few: then the page is in
    a language without a list here.
    """
    labels, shares, stops, total = [], {}, 0, 0
    for i, block in enumerate(page):
        linked = block.link_chars > MAX_LINK_SHARE * len(block.text)
        labels.append(False if linked and not block.in_article else None)
        if not linked and len(block.text.encode("utf-8", "surrogatepass")) >= SHORT_BYTES:
            words = _WORD.findall(block.text.lower())
            found = sum(map(STOP_WORDS.__contains__, words))
            stops, total = stops + found, total + len(words)
            shares[i] = found / max(len(words), 1)
    known = stops >= STOP_SHARE * total
    for i, share in shares.items():
        labels[i] = True if share >= STOP_SHARE or not known else None if page[i].in_article else False
    return labels


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if there are none.

    Where a page has no text outside its forms, one of them may hold the whole page and is read too.
    """
    return _joined(blocks(html or "")) or _joined(blocks(html or "", forms=True))


def _joined(page: Iterator[Block]) -> str:
    kept, page = [], list(page)
    labelled = zip(page, _first_pass(page))
    # Neighbours count within an article, and within what lies between articles.
    for in_article, run in groupby(labelled, key=lambda x: x[0].in_article):
        found, decided = zip(*run)
        before = _carried(decided)
        after = _carried(decided[::-1])[::-1]
        for block, label, near in zip(found, decided, zip(before, after)):
            if label is None:
                labels = set(near) - {None}
                label = labels.pop() if len(labels) == 1 else in_article
            if label:
                kept.append(block.text)
    return "\n".join(kept)


def _carried(labels: list[bool | None]) -> list[bool | None]:
    """Each label, or where there is none the last one before it."""
    return list(accumulate(labels, lambda last, label: last if label is None else label))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    The whole html is read. Null and empty pages and pages without main text have an empty text.
    Repeated rows give repeated results.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extracted, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
