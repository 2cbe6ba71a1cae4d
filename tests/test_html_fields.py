"""Plain markup is read without html.parser, with the same result."""

import random

from reelcat.sources import html_fields

CARD = ('<div id="clip_list"><div class="thl"><div class="thl_a"><a class="cds_thm" href="#"><span class="tm_b">1:02</span></a>'
        '<div class="inner"><dl><dt><a title="T" href="/v/1">T</a></dt></dl></div></div></div></div>')
# Made-up pieces of pages, whole and broken.
PIECES = [CARD, "<div>", "</div>", "<p>", "<br/>", "a < b", "&amp;", "&am", "p;", "&", "<!-- x > y -->", "<!-->", "<script>", "</script>",
          "<title>", "</title>", "<", "</", ">", '<A HREF="Y">', "<dt>", "<li>", "<?php x ?>", '"', " ", '<a\nhref="1" href="2">',
          "<a b=c>", '<a b="c"d="e">', '<a b="', '<a href="x&amp;y">', "\x00", "</a", '<span class="tm_b">', '<a class="cds_thm">']


def _events(html):
    seen = []

    class Walker(html_fields._TreeWalker):
        def opened(self, node):
            seen.append(("open", node.tag, node.attrs, len(self.stack)))

        def closing(self, node, depth):
            seen.append(("close", node.tag, depth))

        def text(self, data):
            seen.append(("text", data))

    Walker().run(html)
    return seen


def test_plain_markup_is_read_as_by_html_parser(monkeypatch):
    rng = random.Random(2)
    pages = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 12))) for _ in range(5000)]
    got = [(_events(page), html_fields.parse_search_page(page)) for page in pages]
    monkeypatch.setattr(html_fields._TreeWalker, "_read", html_fields._TreeWalker.feed)
    assert got == [(_events(page), html_fields.parse_search_page(page)) for page in pages]


def test_html_parser_gets_only_what_is_not_plain(monkeypatch):
    fed, feed = [], html_fields.HTMLParser.feed
    monkeypatch.setattr(html_fields.HTMLParser, "feed", lambda self, data: fed.append(data) or feed(self, data))
    cards, *_ = html_fields.parse_search_page("<!DOCTYPE html><html><body>" + CARD + "<!-- end --></body></html>")
    assert cards == [("T", "/v/1", "1:02", None)]
    assert fed == ["<!DOCTYPE html>", "<!-- end -->"]
