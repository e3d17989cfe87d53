"""Main text of pages that are made up here: what stays, odd markup and odd tables."""

from __future__ import annotations

import random
import time

import pytest

from claustro.llm import page_text

WORDS = " ".join(f"word{k}" for k in range(40))
COSTS = page_text.learn_costs([f"<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>T</h1><p>{WORDS}</p></article><div>more news</div>"] * 20)


@pytest.mark.parametrize("end,text", [
    ("<ul><li>first point<li>second point</ul>", "first point\nsecond point"),
    ("<table><caption>Sizes</caption><tr><td>a</td><td>1</td></tr></table>", "Sizes\na 1"),
    ("<figure><img src=x><figcaption>A view</figcaption></figure>", "A view"),
    ("<pre><code>x = 1</code></pre>", "x = 1"),
    ("<section><h2>Note</h2><p>Short.</p></section>", "Note\nShort."),
    ("<p><a href='/more'>Source</a></p>", "Source")])
@pytest.mark.parametrize("main", ["article", "main"])
def test_articles_keep_their_last_parts(end, text, main):
    page = f"<html><body><div class='top'>Site name</div><{main}><p>{WORDS}</p>{end}</{main}><div>Other stories</div></body></html>"
    assert page_text.main_text(page, COSTS) == f"{WORDS}\n{text}"


def test_a_marked_teaser_is_not_taken_for_the_page():
    page = f"<html><body><article>Read this too</article><div><div><p>{WORDS}</p></div></div></body></html>"
    assert WORDS in page_text.main_text(page, {})


def test_broken_markup_takes_linear_time():
    for part in ("<a ", '<a ">" ', '<a ">', "<!-- ", "<script>", "<", "<a '"):
        begin = time.process_time()
        page_text.main_text(part * (1_000_000 // len(part)), COSTS)
        assert time.process_time() - begin < 10  # hours where each part is read to the end of the page


def test_quoted_brackets_and_unclosed_quotes():
    tags = lambda html: [t for t, _ in page_text.pieces(html) if t]
    assert tags("""<p title="a > b">x</p>""") == ["p", "/p"] and tags("""<p title="a>x</p>""") == ["p", "/p"]
    assert page_text.main_text("""<article title="a > b">one <!-- > two --> three < four</article>""", COSTS) == "one three < four"


def test_best_stretch_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [float(rng.randint(-5, 5)) for _ in range(rng.randint(0, 12))]
        begin, end = page_text.best_stretch(scores)
        every = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        assert sum(scores[begin:end]) == max(every, default=0)


def test_odd_tables(spark):
    """Repeated rows each have their text; clashing columns and nulls do no harm."""
    rows = [(1, "u", f"<article>{WORDS}</article>", "x"), (1, "u", f"<article>{WORDS}</article>", "x"), (2, None, None, "x"), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract_text(pages, page_text.learned_costs(pages)).collect()
    assert sorted((str(r.page_id), r.text) for r in got) == [("1", WORDS), ("1", WORDS), ("2", ""), ("None", "")]
    assert page_text.extract_text(pages.limit(0), page_text.learned_costs(pages.limit(0))).count() == 0
