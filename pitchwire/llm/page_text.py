"""Main text of web pages by a graphical model over the page's own tree.

Every block element of a page is a hidden variable, content or not. What the
element looks like (tag, names, links, text) gives its own evidence; a second
set of potentials says how much a child takes after its parent. Messages passed
once up and once down the tree give each element's exact probability. Both sets
of weights are learnt from the labelled pages in ``labelled_pages.html``, by
following the gradient of their likelihood.

Edge cases: null or empty html gives an empty text; broken markup is read as far
as it goes; repeated rows are read one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices

HIDDEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "math",
}
#: Hidden elements that may stand inside a paragraph, which goes on after them.
SKIPPED = HIDDEN - {"head", "title", "option"}
#: Elements that end when one of the given elements starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
WHITE_SPACE = re.compile(r"\s+")
#: What the names in class, id and role attributes tell about an element.
NAMES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs topbar toolbar skip",
    "page_end": "footer foot bottom copyright legal colophon",
    "page_start": "header head masthead banner top logo",
    "side": "sidebar side aside rail related widget recommended popular trending more",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promoted promotion adsense",
    "notice": "cookie cookies consent notice gdpr popup modal overlay alert newsletter subscribe signup paywall message",
    "reply": "comment comments reply replies respond disqus discussion reader",
    "tools": "share social sharing follow form search login tags meta byline rating",
    "main": "article content main post entry story body text page prose document",
}
_KINDS = {word: kind for kind, words in NAMES.items() for word in words.split()}
_TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "ul", "li", "table", "h1", "h2", "blockquote", "pre", "dialog")


class Element:
    __slots__ = ("tag", "parent", "names", "label", "chars", "linked", "hidden", "inner")

    def __init__(self, tag: str, parent: int, attributes: dict[str, str | None], hidden: bool, inner: bool):
        self.tag, self.parent, self.hidden, self.inner = tag, parent, hidden, inner
        words = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower()
        self.names = {_KINDS[w] for w in re.split(r"[^a-z]+", words) if w in _KINDS} if words.strip() else set()
        self.label = attributes.get("data-main")
        self.chars = self.linked = 0


class Page(HTMLParser):
    """Block elements of a page, parents first, and its text blocks
    ``(element, text)`` in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, {}, False, False)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("html", 0)]  # inline elements share their block's number
        self._text: list[str] = []
        self._links = 0
        self._skipped_from: int | None = None  # where in the open elements a skipped one stands
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            text = WHITE_SPACE.sub(" ", "".join(self._text)).strip()
            self._text = []
            if text:
                at = self._open[-1][1]
                self.blocks.append((at, text))
                self.elements[at].chars += len(text)

    def _close_to(self, depth: int) -> None:
        read = self._open[depth : self._skipped_from]
        for tag, _ in read:
            self._links -= tag == "a"
        if any(tag not in INLINE for tag, _ in read):
            self._end_block()
        del self._open[depth:]
        if self._skipped_from is not None and depth <= self._skipped_from:
            self._skipped_from = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_from is not None or tag in SKIPPED:
            if tag not in VOID:
                if self._skipped_from is None:
                    self._skipped_from = len(self._open)
                self._open.append((tag, self._open[-1][1]))
            return
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag not in VOID:
                self._links += tag == "a"
                self._open.append((tag, self._open[-1][1]))
            return
        self._end_block()
        if tag in VOID or tag == "html":
            return
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth][0]
            if open_tag == "p" or tag in ENDED_BY.get(open_tag, ()) or open_tag == "head" and tag == "body":
                self._close_to(depth)
                break
            if open_tag not in INLINE:
                break
        parent = self._open[-1][1]
        above = self.elements[parent]
        inner = above.inner or above.tag in ("article", "main") or "main" in above.names
        self.elements.append(Element(tag, parent, dict(attrs), above.hidden or tag in HIDDEN, inner))
        self._open.append((tag, len(self.elements) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self._open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        at = self.elements[self._open[-1][1]]
        if self._skipped_from is None and not at.hidden:
            self._text.append(data)
            if self._links > 0:
                at.linked += len(data)


def _evidence(e: Element) -> list[str]:
    """Names of the features that an element has."""
    place = "inner_" if e.inner else ""
    found = ["any", *(f"{place}{name}" for name in e.names)]
    if e.tag in _TAGS:
        found.append(place + e.tag if e.tag in ("header", "footer", "aside", "nav", "form") else e.tag)
    if e.chars:
        found.append("long" if e.chars > 200 else "text")
        if e.linked > 0.6 * e.chars:
            found.append("linked")
    return found


class Model:
    """Weights of an element's evidence and of a child's likeness to its parent."""

    def __init__(self) -> None:
        self.own: dict[str, float] = {}
        self.pair = [[0.5, -0.5], [-0.5, 0.5]]

    def beliefs(self, page: Page) -> tuple[list[float], list[list[list[float]]]]:
        """Probability that each element is content, and the joint ones of each
        element with its parent."""
        n, elements = len(page.elements), page.elements
        own = [math.exp(max(-30.0, min(30.0, sum(self.own.get(f, 0.0) for f in _evidence(e))))) for e in elements]
        tie = [[math.exp(x) for x in row] for row in self.pair]
        inside = [[1.0, x] for x in own]
        up = [[1.0, 1.0] for _ in elements]
        for i in range(n - 1, 0, -1):  # children come after their parents
            message = [inside[i][0] * tie[a][0] + inside[i][1] * tie[a][1] for a in (0, 1)]
            total = message[0] + message[1]
            up[i] = [message[0] / total, message[1] / total]
            above = inside[elements[i].parent]
            above[0] *= up[i][0]
            above[1] *= up[i][1]
            if (total := above[0] + above[1]) < 1e-100 or total > 1e100:
                above[0], above[1] = above[0] / total, above[1] / total
        total = inside[0][0] + inside[0][1]
        content, joint = [[x / total for x in inside[0]]], [[[0.0, 0.0], [0.0, 0.0]]]
        for i in range(1, n):
            above = content[elements[i].parent]
            both = [[above[a] * inside[i][b] * tie[a][b] / max(inside[i][0] * tie[a][0] + inside[i][1] * tie[a][1], 1e-300) for b in (0, 1)] for a in (0, 1)]
            joint.append(both)
            content.append([both[0][0] + both[1][0], both[0][1] + both[1][1]])
        return [c[1] for c in content], joint

    def learn(self, pages: list[tuple[Page, list[int]]], rounds: int = 400, rate: float = 0.3, decay: float = 0.01) -> Model:
        """Gradient ascent on the likelihood of the labels: what the labelled
        trees show less what the model expects, in steps that shrink with the
        slopes seen so far."""
        seen: dict[str | tuple[int, int], float] = {}
        for _ in range(rounds):
            slope: dict[str | tuple[int, int], float] = {}
            for page, labels in pages:
                content, joint = self.beliefs(page)
                for i, e in enumerate(page.elements):
                    for f in _evidence(e):
                        slope[f] = slope.get(f, 0.0) + labels[i] - content[i]
                    for pair in ((0, 0), (0, 1), (1, 0), (1, 1)) if i else ():
                        shown = (labels[e.parent], labels[i]) == pair
                        slope[pair] = slope.get(pair, 0.0) + shown - joint[i][pair[0]][pair[1]]
            for f, s in slope.items():
                weight = self.pair[f[0]][f[1]] if isinstance(f, tuple) else self.own.get(f, 0.0)
                s -= decay * weight
                seen[f] = seen.get(f, 1e-6) + s * s
                weight += rate * s / math.sqrt(seen[f])
                if isinstance(f, tuple):
                    self.pair[f[0]][f[1]] = weight
                else:
                    self.own[f] = weight
        return self


def labels_of(page: Page) -> list[int]:
    """Labels that ``data-main="yes"`` and ``"no"`` give an element and all below it."""
    found: list[int] = []
    for e in page.elements:
        found.append({"yes": 1, "no": 0}.get(e.label or "", found[e.parent] if e.parent >= 0 else 0))
    return found


@lru_cache(maxsize=1)
def trained_model() -> Model:
    source = resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    pages = [Page(html) for html in source.split("<!-- page -->") if "data-main" in html]
    return Model().learn([(page, labels_of(page)) for page in pages])


def main_text(html: str, model: Model) -> str:
    page = Page(html)
    content, _ = model.beliefs(page)
    return "\n".join(text for at, text in page.blocks if content[at] >= 0.5)


def _extractor(model: Model):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("html").to_pylist()
            for start, stop in slices([len(p) for p in pages], 1 << 23):
                texts = pa.array([main_text(p, model) for p in pages[start:stop]], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("record").slice(start, stop - start), texts], ["record", "text"])

    return extract


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length of each page with ``html``."""
    rows = pages.select(F.struct("page_id", "url").alias("record"), F.coalesce("html", F.lit("")).alias("html"))
    texts = rows.mapInArrow(_extractor(trained_model()), f"record {rows.schema['record'].dataType.simpleString()}, text string")
    return texts.select("record.page_id", "record.url", "text", F.length("text").cast("long").alias("n_chars"))
