"""Main text of made-up pages, with and without markup that names the article."""

from __future__ import annotations

import random

import pytest

from trafficflow.llm import page_text as pt


def prose(rng: random.Random, words: int = 12) -> str:
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def texts(spark, pages, repeat=()):
    rows = [(i, url, html, "x", "y") for i, (url, html) in enumerate([*pages, *repeat])]
    found = pt.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, key string"))
    return [r["text"] for r in sorted(found.collect())]


def test_a_template_without_markup_is_found_by_comparing_pages(spark):
    rng = random.Random(2)
    menu, notice, foot = prose(rng, 4), prose(rng, 9), prose(rng, 6)
    bodies = [[prose(rng) for _ in range(rng.randint(1, 6))] for _ in range(1203)]
    bodies[7] = bodies[8] = bodies[9]  # copies of an article keep their text
    page = "<div>{}</div><div>{}<p>{}</div><div>{}"
    pages = [(f"https://{'big' if i < 1200 else 'small'}.example.org/a/{i:05d}?x={i % 3}", page.format(
        menu, notice, "<p>".join(b), foot)) for i, b in enumerate(bodies)]
    found = texts(spark, pages, repeat=pages[:3])
    assert found == [" ".join(b) for b in bodies + bodies[:3]]


def test_repeated_lines_of_marked_articles_stay(spark):
    rng = random.Random(3)
    licence, share = prose(rng), "Share this page"
    articles = [[prose(rng), *[licence] * (i % 2), prose(rng)] for i in range(40)]
    pages = [(f"http://a.example.org/{i}", f"<article><p>{'<p>'.join(a)}<p>{share}</article>") for i, a in enumerate(articles)]
    assert texts(spark, pages) == [" ".join(a) for a in articles]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  words\n&amp; more", "plain words & more"), ("<p>a<b>b</b>c<br>d", "abc d"),
    ("<script>var t='</p>';</script><style>p{}</style><p>x<!-- <p>y --></p>", "x"),
    ("<nav><a>Home</a></nav><header><h1>Site</h1></header><article><header><h1>Title</h1></header>Text</article>", "Title Text"),
    ("<div class='cookie-notice'>We use<div>cookies</div></div><main><p>Text</main><div id=comments><p>First!</div>", "Text"),
    ("<body class='has-sidebar'><form><h1>T</h1><p>Text</p></form><form><label>Mail</label></form>", "T Text"),
    ("<div class='ad'>Buy<article><p>Text</p></article>", "Text"),
    ("<article>One</article><section class='comments'><article>Mine</article></section><article>Two</article>", "One Two"),
    ('<p title="a > b">x < y</p><aside>z</aside>', "x < y"), ("&lt;b&gt; &eacute;&#8364;&nbsp;&am", "<b> é€ &am"),
    ("<div>" * 30_000 + "deep" + "</p></div>" * 30_000, "deep"), ("<a \"" * 5000, "<a \"" * 5000),
])
def test_markup(html, text):
    lines, _ = pt.page_lines(html or "", {})
    assert " ".join(lines) == text


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = rng.sample(range(30), rng.randint(0, 20)), rng.sample(range(30), rng.randint(0, 20))
        found = pt.shared_lines(a, b)
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        same = [a[i] for i in found]
        assert found == sorted(found) and len(found) == table[-1][-1]
        assert same == [x for x in b if x in set(same)]
    assert pt.shared_lines([1, 2, 2, 3], [2, 1, 2, 2]) == [1, 2]


def test_no_pages(spark):
    assert pt.extract_text(spark.createDataFrame([], "page_id int, url string, html string")).collect() == []
    assert texts(spark, [(None, "<p>x"), (None, "<p>x"), ("not a url", "<p>y")]) == ["x", "x", "y"]
