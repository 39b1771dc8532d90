"""Main text of pages made up for this test, whose articles are known."""

from __future__ import annotations

import json
import random
from html import escape

from tripflow.llm import page_text as pt


def test_alignment_makes_groups():
    a, b, c = ("#", "a"), ("#", "b"), ("#", "c")
    assert pt.fold([a, b, b, b, c]) == [a, ("+", (b,)), c]
    assert pt.fold([a, b, a, b, a, b]) == [("+", (a, b))]
    assert pt.align([a, c], [a, b, c]) == [a, ("?", (b,)), c]
    assert pt.align([a, b, c], [a, ("+", (b,)), c]) == [a, ("+", (b,)), c]
    assert pt.align([a, ("?", (b,)), c], [a, b, c]) == [a, ("?", (b,)), c]
    assert pt.slots(pt.align([a], [b, b, c])) == {"a", "b", "c"}


def pages():
    rnd = random.Random(9)
    word = lambda: rnd.choice(["tree", "été", "a<b", "R&D", "\"q\"", "stone", "5"])
    text = lambda: " ".join(word() for _ in range(rnd.randint(1, 30)))
    rows, want = [], {}
    for i in range(120):
        host, blocks = f"h{i % 3}.example.org", [text() for _ in range(rnd.randint(1, 9))]
        body = "".join(rnd.choice(["<p>%s</p>", "<p>%s", "<p><b>%s</b><br></p>", "<h2 class=x>\n %s \t</h2>"]) % escape(b) for b in blocks)
        box, end = (("<article>", "</article>"), ("<main id='m'>", "</main>"), ("<div class=body>", "</div>"))[i % 3]
        extra = rnd.choice(["", "<aside>Side</aside>", "<form>Name <input></form>", "<section class='reader comments'><p>First!</p></section>"])
        rows.append((i, f"https://{host}/{i}?x", f"<!DOCTYPE html><html><head><title>T</title></head><body><nav><ul><li>Menu</li></ul></nav>"
                     f"<!-- <p>no</p> --><script>var t='</p>';</script>{box}{body}{extra}{end}<div class=\"ad top\">Buy<p>now</p></div>"
                     f"<footer>&copy; me</footer>" + ("</body></html>" if i % 5 else "")))
        want[i] = "\n\n".join(" ".join(b.split()) for b in blocks)
    rows += [(200, None, "<p>x &amp; y</p>"), (201, "https://h0.example.org/", None), (202, "no host", ""), (203, "http://new/", "plain  text"),
             (204, "http://long/", "<article>" + "<p>w</p>" * 50_000 + "</article>"), (205, "http://cut/", "<article><p>one</p><p>two &am")]
    return rows, want | {200: "x & y", 201: "", 202: "", 203: "plain text", 204: "\n\n".join(["w"] * 50_000), 205: "one\n\ntwo &am"}


def test_articles(spark):
    rows, want = pages()
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as text")
    got = pt.main_text(df).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.text, r.n_chars) == (want[r.page_id], len(want[r.page_id])), r.page_id
    assert pt.main_text(df.limit(0)).count() == 0
    assert all(json.loads(r.wrapper) is not None for r in pt.host_wrappers(df).collect())


def texts_of(spark, rows):
    """Text of each (page_id, url, html)."""
    return {r.page_id: r.text for r in pt.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_text_of_all_pages_is_template(spark):
    page = "<body><div class=body><p>Read more in our shop</p><p>Story %d</p><p>More on %d</p><div>Share this</div></div></body>"
    rows = [(i, f"https://a.example.org/{i}", page % (i, i)) for i in range(6)]
    # Copies of one page, which have no template to tell.
    rows += [(10 + i, f"https://b.example.org/{i}", "<main><p>One</p><p>Two</p></main>") for i in range(3)]
    got = texts_of(spark, rows)
    assert got == {i: f"Story {i}\n\nMore on {i}" for i in range(6)} | {10 + i: "One\n\nTwo" for i in range(3)}


def test_host_with_two_layouts(spark):
    rows = [(i, url, (f"<article><p>Post {i}</p></article><div>Tail {i}</div>" if i % 2 else f"<nav>Menu</nav><div><p>Manual {i}</p></div>"))
            for i, url in enumerate(["https://a.example.org/x"] * 4 + [None, "/relative"])]
    assert texts_of(spark, rows) == {i: f"Post {i}" if i % 2 else f"Manual {i}" for i in range(6)}


def test_layout_names_are_no_side_blocks():
    text = lambda page: pt.article_texts(page, set())
    assert text('<html class="nav-open"><body class="single-post has-sidebar"><article class="post share">A</article></body>') == ["A"]
    assert text('<body><div class="page no-sidebar"><div>A</div><div class="sidebar">B</div></div></body>') == ["A"]
    assert text('<div class="layout sidebar"><main><h1>T</h1><div class="social wide"><article>A long text</article></div>'
                '<div class="comments"><article>A comment that is longer</article></div></main></div>') == ["T", "A long text"]


def test_head_without_end():
    for head in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title><style>p{}</style>", "<head><title>T</title></head>"):
        assert pt.article_texts(f"<!DOCTYPE html><html>{head}<p>A</p><p>B</p>", set()) == ["A", "B"]


def test_shared_headings_stay(spark):
    recipe = "<h1>Soup %d</h1><h2>Ingredients</h2><p>%d onions</p><h2>Method</h2><p>Boil %d minutes</p>"
    boxes = {"a": "<article>%s</article>", "b": "<div>Our kitchen</div><div class=text>%s</div><div>Cook with us</div>"}
    rows = [(10 * n + i, f"https://{host}.example.org/{i}", box % (recipe % (i, i, i)))
            for n, (host, box) in enumerate(boxes.items()) for i in range(5)]
    assert texts_of(spark, rows) == {10 * n + i: f"Soup {i}\n\nIngredients\n\n{i} onions\n\nMethod\n\nBoil {i} minutes"
                                     for n in range(2) for i in range(5)}


def test_side_words_count_in_whole_names_only():
    text = lambda names: pt.article_texts(f'<div class="{names}"><p>A</p></div><div><p>B</p></div>', set())
    for names in ("post-7 post category-social tag-share", "post login-guide", "menu-of-the-day", "socialism"):
        assert text(names) == ["A", "B"], names
    for names in ("cookie-banner", "wide site_footer", "Comments", "related-posts", "newsletter-signup-form", "ad"):
        assert text(names) == ["B"], names


def test_host_with_many_layouts(spark, monkeypatch):
    monkeypatch.setattr(pt, "STREAMS_PER_STEP", 3)
    rnd = random.Random(1)
    parts = lambda i: "".join(f"<{t}><p>{t} {i}</p></{t}>" for t in rnd.sample(["section", "center", "fieldset", "td", "dir", "map"], 5))
    rows = [(i, "https://hot.example.org/", f"<div>Top line</div><div>{parts(i)}</div><div>Last line</div>") for i in range(150)]
    got = texts_of(spark, rows)
    assert all(t.count(f" {i}") == 5 and "line" not in t for i, t in got.items())
