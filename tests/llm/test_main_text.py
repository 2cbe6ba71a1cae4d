import random
from itertools import product

from reelcat.llm.main_text import extract_main_text, main_text, minimum_cut


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 8)
        evidence = [round(rng.uniform(-3, 3), 2) for _ in range(n)]
        edges = [(a, b, round(rng.uniform(0, 2), 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: (sum(max(e, 0) if not k else max(-e, 0) for e, k in zip(evidence, keep))
                             + sum(c for a, b, c in edges if keep[a] != keep[b]))
        assert abs(cost(minimum_cut(evidence, edges)) - min(map(cost, product([False, True], repeat=n)))) < 1e-6


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="post">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A long menu entry that reads like a sentence.</a></ul></nav>
<article><header><h1>Title &amp; more</h1></header><p>First  paragraph\nwith <b>bold</b> words and <a href="/x">a link</a>.
<p>Ok.<div class="share-buttons">Share this with all of your friends today.</div><p>Caf&eacute; &lt;b&gt; ends here.</p>
<section id="comments"><p>I liked this article very much, thank you for it.</p></section></article>
<aside>Some more reading for you, picked by our editors.</aside><div class="cookie-notice">We use cookies on this site.</div>
<form>Your name <input></form><!-- <p>hidden</p> --><footer>All rights reserved.</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == ("Title & more\nFirst paragraph with bold words and a link.\nOk.\nCafé <b> ends here.")


def test_pages_without_an_article_element():
    body = "".join(f"<p>This is paragraph number {i} of a story that has some length to it.</p>" for i in range(4))
    page = f"<div class='nav'><a href=/>Home</a> <a href=/b>News</a></div><div>{body}<p>End.</p></div><div id=footer>Imprint</div>"
    assert main_text(page).count("\n") == 4 and "Home" not in main_text(page) and "Imprint" not in main_text(page)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<article>" + "<p>Some words here. " * 20_000), (None, "u", PAGE), (2, "u", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.n_chars for r in got] == [0, 0, 0, 17 * 20_000 - 1, len(main_text(PAGE)), 0]
    assert all(len(r.text) == r.n_chars for r in got)


def test_wrappers_of_the_content_do_not_hide_it():
    whole = main_text(PAGE)
    head, rest = PAGE.split("<article>")
    article, tail = rest.split("</article>")
    for start, end in (('<div class="content has-sidebar">', "</div>"), ("<form method=post>", "</form>"), ('<div id="with-comments">', "</div>")):
        assert main_text(f"{head}{start}<article>{article}</article>{end}{tail}") == whole, start
    body = "".join(f"<p>This is paragraph number {i} of a story that has some length to it.</p>" for i in range(4))
    comments = "<div id=comments>" + "<p>I liked this story very much, thank you for it.</p>" * 20 + "</div>"
    page = f"<form><div class='nav'><a href=/>Home</a></div><div class='no-ads'>{body}</div>{comments}<div id=footer>Imprint</div></form>"
    assert main_text(page).count("\n") == 3 and "liked" not in main_text(page)
    teasers = "<div class=related><article><p>Another story that you may want to read.</p></article></div>"
    assert main_text(f"<div>{body}</div>{teasers}").count("\n") == 3
