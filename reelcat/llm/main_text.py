"""Extract the main text of web pages by a minimum cut.

A page is read as blocks of text.  A linear classifier says how much each block
looks like content or like boilerplate; that evidence becomes the capacity of
its edge to one of two terminals.  Blocks that follow each other, or stand in
the same element, are joined by edges that cost something to cut.  The minimum
cut between the terminals is the cheapest labelling of all blocks together, so
a short line inside an article stays and a long one inside a menu goes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from reelcat.llm.common import read_table

#: Comments, declarations, tags with their attributes, and a cut-off tag at the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "template", "noscript", "head", "title", "textarea", "select", "svg", "iframe", "object"}
#: Those of them whose content holds no tags: only their own end tag ends them.
RAW = {"script", "style", "title", "textarea", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "br", "wbr", "img"}
#: An opening tag of these ends an open paragraph or an open element of its own kind.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}

#: Evidence for content (positive) or boilerplate (negative).
CONTENT_TAGS = {"article": 4.0, "main": 2.0}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
CONTENT_NAMES = {"article", "content", "post", "entry", "story", "main", "body", "text"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
BOILERPLATE = -9.0
#: Names of what readers wrote, which may be longer than the article.
READERS = re.compile(r"(?<![a-z])(?:comments?|disqus|replies)(?![a-z])", re.IGNORECASE)
#: What it costs to part two neighbouring blocks, and two blocks of one element.
NEXT_TO, SAME_ELEMENT = 0.8, 0.6
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    linked: int
    evidence: float
    element: int


@dataclass
class _Element:
    tag: str
    attributes: str
    around: int
    silent: bool
    prose: int = 0


@dataclass
class _Open:
    tag: str
    place: int
    number: int
    silent: bool


def _element_evidence(tag: str, attributes: str, inside: float, wraps: bool) -> float:
    """Evidence that an element adds for all text in it; ``inside`` is that of the elements around it.

    An element that ``wraps`` the page's content may be a form, or have a name
    that tells of the boilerplate beside the content, such as has-sidebar.
    """
    if tag in CONTENT_TAGS:
        return CONTENT_TAGS[tag]
    # An article's own header holds its title.
    if tag in BOILERPLATE_TAGS and not (tag == "header" and inside > 0 or tag == "form" and wraps):
        return BOILERPLATE
    if not attributes or tag in ("html", "body"):
        return 0.0
    found = 0.0
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            words = {w.lower() for w in _NAME.findall(value)}
            if words & BOILERPLATE_NAMES and not (wraps or inside > 0 and words & {"header"}):
                return BOILERPLATE
            if words & CONTENT_NAMES:
                found = 1.5
        elif (name == "role" and value.lower() in BOILERPLATE_ROLES and not (wraps and value.lower() == "form") or name == "hidden"
              or name == "aria-hidden" and value.lower() == "true"
              or name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE)):
            return BOILERPLATE
    return found


def _wrappers(elements: list[_Element]) -> set[int]:
    """The elements that hold the page's longest article or most of its prose.

    What readers wrote counts only if it holds the first article too.
    """
    readers = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        readers[i] = readers[e.around] or e.tag not in ("html", "body") and bool(READERS.search(e.attributes))
    total = elements[0].prose - sum(e.prose for i, e in enumerate(elements) if readers[i] and not readers[e.around])
    articles = [i for i, e in enumerate(elements) if e.tag in CONTENT_TAGS and e.prose and not e.silent]
    longest = max((i for i in articles if not readers[i] or i == articles[0]), key=lambda i: elements[i].prose, default=0)
    found = {i for i, e in enumerate(elements) if 2 * e.prose > total and not readers[i]}
    if 4 * elements[longest].prose >= total:  # else it is a teaser beside a text without such an element
        while longest:
            found.add(longest)
            longest = elements[longest].around
    return found


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with white space runs as one space."""
    blocks: list[Block] = []
    stack = [_Open("", 0, 0, False)]
    elements = [_Element("", "", 0, False)]
    places: list[int] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(text, linked, 0.0, stack[-1].number))
                places.append(stack[-1].place)
                elements[stack[-1].place].prose += max(0, len(text) - linked)
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        end_block()
        links = 0
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].silent:
            text = unescape(text)
            parts.append(text)
            if links:
                linked += len(text.strip())

    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            else:
                end_block()
            continue
        if stack[-1].tag == "p":
            close(len(stack) - 1)
        if tag in ITEMS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ITEMS[tag]:
                    break
                if stack[i].tag == tag:
                    close(i)
                    break
        if tag == "body":  # also ends a head that was left open
            close(next((i for i, e in enumerate(stack) if e.tag == "head"), len(stack)))
        end_block()
        if tag in VOID or found[3].endswith("/") and tag in SILENT:
            continue
        around, place = stack[-1], len(elements)
        silent = around.silent or tag in SILENT
        elements.append(_Element(tag, found[3], around.place, silent))
        stack.append(_Open(tag, place, around.number if tag == "p" else place, silent))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            close(len(stack) - 1)
    rest = html[at:]
    cut_off = re.search(r"<[/a-zA-Z!][^<]*\Z", rest)  # a page that ends within a tag
    add(rest[:cut_off.start()] if cut_off else rest)
    end_block()
    for e in reversed(elements[1:]):
        elements[e.around].prose += e.prose
    wrappers, evidence = _wrappers(elements), [0.0]
    for i, e in enumerate(elements[1:], 1):
        inside = evidence[e.around]
        evidence.append(inside + _element_evidence(e.tag, e.attributes, inside, i in wrappers))
    for block, place in zip(blocks, places):
        block.evidence = evidence[place]
    return blocks


def content_evidence(block: Block) -> float:
    """The classifier: positive for content, negative for boilerplate."""
    words = block.text.count(" ") + 1
    score = -0.5 + block.evidence + min(words, 40) / 20
    if block.text[-1] in ".!?\"'”»…" and words > 4:
        score += 0.7
    return score - 3.0 * min(1.0, block.linked / len(block.text))


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of a minimum cut; even cuts keep a node.

    Positive evidence joins a node to the content terminal, negative to the
    other.  Flow is pushed along shortest paths, level by level (Dinic).
    """
    scale, n = 1000, len(evidence)
    out_of = [max(0, round(e * scale)) for e in evidence]
    into = [max(0, round(-e * scale)) for e in evidence]
    room: list[int] = []
    ends: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(n)]
    for a, b, cost in edges:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends += [b, a]
        room += [round(cost * scale)] * 2
    while True:
        # Distance to the boilerplate terminal.
        level = [0 if free else -1 for free in into]
        queue = deque(i for i in range(n) if into[i])
        while queue:
            node = queue.popleft()
            for edge in leaving[node]:
                other = ends[edge]
                if level[other] < 0 and room[edge ^ 1]:
                    level[other] = level[node] + 1
                    queue.append(other)
        sources = [i for i in range(n) if out_of[i] and level[i] >= 0]
        if not sources:
            return [distance < 0 for distance in level]
        turn = [0] * n
        for source in sources:
            path: list[int] = []
            node = source
            while out_of[source]:
                if into[node] and level[node] == 0:
                    flow = min([out_of[source], into[node], *(room[e] for e in path)])
                    out_of[source] -= flow
                    into[node] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, node = [], source
                    continue
                while turn[node] < len(leaving[node]):
                    edge = leaving[node][turn[node]]
                    if room[edge] and level[ends[edge]] == level[node] - 1:
                        break
                    turn[node] += 1
                else:
                    if not path:
                        break
                    node = ends[path.pop() ^ 1]
                    turn[node] += 1
                    continue
                path.append(edge)
                node = ends[edge]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one to a line; empty if there are none."""
    blocks = read_blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.element in last:
            edges.append((last[block.element], i, SAME_ELEMENT))
        last[block.element] = i
    kept = minimum_cut([content_evidence(b) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column(2)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                               pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars (code points).

    Boilerplate, markup, scripts and hidden parts are left out; character
    references are decoded.  A null or empty page has an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page; see :func:`extract_main_text`."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
