"""Field extraction from fetched HTML, run inside Spark tasks.

Spark has no tolerant HTML parser (``xpath`` needs well-formed XML), so the
three page shapes are read here with the standard library's ``html.parser``.
Each function handles one page and returns plain Python values; the Spark side
(:mod:`reelcat.sources.pages`) applies them to Arrow batches with
``mapInArrow`` so that only small extracted rows ever leave the task.

Selectors are chains of descendant steps.  A step names an optional tag, an
optional id and an optional class; a class matches one whole token of the
``class`` attribute, so ``thl`` does not match ``thl_a``.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Plain tags and text, which can be read in one way only.  They are most of a page, and
# taking them with one expression is much faster than html.parser, which reads the rest.
PLAIN = re.compile(r'''<([a-z][a-z0-9]*)((?:\s+[a-z][-a-z0-9_]*="[^"&]*")*)>|</([a-z][a-z0-9]*)>|([^<]+)''')
ATTRIBUTE = re.compile(r'''([a-z][-a-z0-9_]*)="([^"]*)"''')
# Elements whose content html.parser may read as text.
RAW_TEXT = frozenset("script style title textarea iframe noembed noframes noscript plaintext xmp".split())
# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose open instance is closed implicitly by a sibling start tag.
IMPLIED_END = {
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "li": frozenset({"li"}),
    "option": frozenset({"option"}),
    "p": frozenset(
        "p div dl ul ol table h1 h2 h3 h4 h5 h6 pre form blockquote section "
        "article header footer nav aside".split()
    ),
}


class Step:
    """One simple selector: ``tag#id.class`` with every part optional."""

    __slots__ = ("tag", "id", "cls")

    def __init__(self, text: str):
        tag, ident, cls = text, None, None
        if "." in tag:
            tag, cls = tag.split(".", 1)
        if "#" in tag:
            tag, ident = tag.split("#", 1)
        self.tag = tag or None
        self.id = ident
        self.cls = cls

    def matches(self, node: "Node") -> bool:
        return (
            (self.tag is None or node.tag == self.tag)
            and (self.id is None or node.id == self.id)
            and (self.cls is None or self.cls in node.classes)
        )


def chain(selector: str) -> tuple[Step, ...]:
    return tuple(Step(part) for part in selector.split())


class Node:
    __slots__ = ("tag", "id", "classes", "attrs")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.attrs = {}
        for name, value in attrs:
            # The first occurrence of a repeated attribute wins, as in browsers.
            self.attrs.setdefault(name, value)
        self.id = self.attrs.get("id")
        self.classes = frozenset((self.attrs.get("class") or "").split())


def _ancestors_match(stack: list[Node], lo: int, hi: int, steps: tuple[Step, ...]) -> bool:
    """True when ``steps`` match, in order, nodes of ``stack[lo:hi]`` (outermost first)."""
    want = len(steps) - 1
    i = hi - 1
    while want >= 0 and i >= lo:
        if steps[want].matches(stack[i]):
            want -= 1
        i -= 1
    return want < 0


class _StopParsing(Exception):
    pass


class _TreeWalker(HTMLParser):
    """Keeps a stack of open elements with forgiving end-tag handling."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[Node] = []
        self.pending = ""  # the text node being read: the parser may hand it over in parts

    # Hooks for subclasses.
    def opened(self, node: Node) -> None:  # element pushed, stack[-1] is node
        pass

    def closing(self, node: Node, depth: int) -> None:  # before stack[depth] is popped
        pass

    def text(self, data: str) -> None:
        pass

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.closing(self.stack[-1], len(self.stack) - 1)
            self.stack.pop()

    def _end_text(self) -> None:
        if self.pending:
            data, self.pending = self.pending, ""
            self.text(data)

    def handle_comment(self, data):
        self._end_text()

    def handle_starttag(self, tag, attrs):
        self._end_text()
        closes = IMPLIED_END.get(tag)
        if tag in ("dt", "dd", "li", "option"):
            # Close an open sibling of the same family up to the nearest list parent.
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i].tag
                if t in IMPLIED_END.get(tag, ()):
                    self._pop_to(i)
                    break
                if t in ("dl", "ul", "ol", "select", "div", "table"):
                    break
        elif closes is None and tag in IMPLIED_END["p"]:
            if self.stack and self.stack[-1].tag == "p":
                self._pop_to(len(self.stack) - 1)
        node = Node(tag, attrs)
        if tag in VOID_TAGS:
            self.stack.append(node)
            self.opened(node)
            self._pop_to(len(self.stack) - 1)
            return
        self.stack.append(node)
        self.opened(node)

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        node = Node(tag, attrs)
        self.stack.append(node)
        self.opened(node)
        self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self._end_text()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return
        # A stray end tag with no open element is ignored.

    def handle_data(self, data):
        self.pending += data

    def _read(self, html: str) -> None:
        """As ``feed(html)``, but plain markup does not go through html.parser."""
        at = 0
        while at < len(html):
            piece = PLAIN.match(html, at)
            if piece and piece[1] not in RAW_TEXT:
                tag, attrs, end, text = piece.groups()
                if tag:
                    self.handle_starttag(tag, ATTRIBUTE.findall(attrs))
                elif end:
                    self.handle_endtag(end)
                else:
                    self.handle_data(unescape(text))
                at = piece.end()
                continue
            stop = html.find(">", at) + 1 or len(html)
            self.feed(html[at:stop])
            if self.rawdata or self.cdata_elem:  # it needs more than one tag to go on
                self.feed(html[stop:])
                return
            at = stop

    def run(self, html: str) -> None:
        try:
            self._read(html)
            self.close()
            self._end_text()
            self._pop_to(0)
        except _StopParsing:
            pass


class _FirstText:
    """Collects the first direct text node of the first element matching a chain."""

    __slots__ = ("steps", "depth", "value", "done")

    def __init__(self, steps):
        self.steps = steps
        self.depth = -1  # stack index of the captured element while open
        self.value = None
        self.done = False


CARD = chain("#clip_list div.thl div.thl_a")
CARD_LENGTH = chain("a.cds_thm span.tm_b")
CARD_LINK = chain("div.inner dl dt a")
CARD_CHANNEL = chain("div.inner dl dd span.ch_txt a")
PAGER_CURRENT = chain("#clipPaging div.paging_wrap strong.page span.num")
PAGER_LAST = chain("#clipPaging div.paging_wrap a.next_end")
CLIP_DATE = chain("#clipInfoArea div.watch_title div.title_info span.date")


class _Card:
    __slots__ = ("depth", "length", "title", "href", "channel", "link_seen", "channel_seen")

    def __init__(self, depth: int):
        self.depth = depth
        self.length = _FirstText(CARD_LENGTH)
        self.title = None
        self.href = None
        self.channel = None
        self.link_seen = False
        self.channel_seen = False


class _SearchPageWalker(_TreeWalker):
    def __init__(self):
        super().__init__()
        self.open_cards: list[_Card] = []
        self.cards: list[_Card] = []
        self.current = _FirstText(PAGER_CURRENT)
        self.last_page = None
        self.last_seen = False

    def opened(self, node):
        stack = self.stack
        top = len(stack) - 1
        if CARD[-1].matches(node) and _ancestors_match(stack, 0, top, CARD[:-1]):
            card = _Card(top)
            self.open_cards.append(card)
            self.cards.append(card)
        for card in self.open_cards:
            lo = card.depth + 1
            if top < lo:
                continue
            length = card.length
            if not length.done and length.depth < 0 and CARD_LENGTH[-1].matches(node) \
                    and _ancestors_match(stack, lo, top, CARD_LENGTH[:-1]):
                length.depth = top
            if not card.link_seen and CARD_LINK[-1].matches(node) \
                    and _ancestors_match(stack, lo, top, CARD_LINK[:-1]):
                card.link_seen = True
                card.title = node.attrs.get("title")
                card.href = node.attrs.get("href")
            if not card.channel_seen and CARD_CHANNEL[-1].matches(node) \
                    and _ancestors_match(stack, lo, top, CARD_CHANNEL[:-1]):
                card.channel_seen = True
                card.channel = node.attrs.get("href")
        cur = self.current
        if not cur.done and cur.depth < 0 and PAGER_CURRENT[-1].matches(node) \
                and _ancestors_match(stack, 0, top, PAGER_CURRENT[:-1]):
            cur.depth = top
        if not self.last_seen and PAGER_LAST[-1].matches(node) \
                and _ancestors_match(stack, 0, top, PAGER_LAST[:-1]):
            self.last_seen = True
            self.last_page = node.attrs.get("data-page")

    def text(self, data):
        top = len(self.stack) - 1
        for card in self.open_cards:
            length = card.length
            if length.depth >= 0 and length.depth == top and length.value is None:
                length.value = data
        cur = self.current
        if cur.depth >= 0 and cur.depth == top and cur.value is None:
            cur.value = data

    def closing(self, node, depth):
        for card in self.open_cards:
            if card.length.depth == depth:
                card.length.depth = -1
                card.length.done = True
        if self.current.depth == depth:
            self.current.depth = -1
            self.current.done = True
        if self.open_cards and self.open_cards[-1].depth == depth:
            self.open_cards.pop()
        elif any(c.depth == depth for c in self.open_cards):
            self.open_cards = [c for c in self.open_cards if c.depth != depth]


def parse_search_page(html: str):
    """Cards and pager of one search result page.

    Returns ``(cards, current_page_text, last_page_text)`` where ``cards`` is a
    list of ``(title, href, length_text, channel_href)`` in document order.
    """
    walker = _SearchPageWalker()
    walker.run(html)
    cards = [(c.title, c.href, c.length.value, c.channel) for c in walker.cards]
    return cards, walker.current.value, walker.last_page


class _DetailPageWalker(_TreeWalker):
    def __init__(self):
        super().__init__()
        self.date = _FirstText(CLIP_DATE)

    def opened(self, node):
        date = self.date
        top = len(self.stack) - 1
        if date.depth < 0 and CLIP_DATE[-1].matches(node) \
                and _ancestors_match(self.stack, 0, top, CLIP_DATE[:-1]):
            date.depth = top

    def text(self, data):
        date = self.date
        if date.depth >= 0 and date.depth == len(self.stack) - 1 and date.value is None:
            date.value = data
            raise _StopParsing

    def closing(self, node, depth):
        if self.date.depth == depth:
            # The first matching element had no direct text: it still decides.
            raise _StopParsing


def parse_detail_date(html: str):
    """The first direct text of the clip page's date element, or None."""
    walker = _DetailPageWalker()
    walker.run(html)
    return walker.date.value
