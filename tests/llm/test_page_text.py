"""Test main text extraction on synthetic sites, with and without semantic markup, and on the sample pages."""

import re
from functools import cache
from html import unescape
from random import Random

import numpy as np
import pytest

from ontime.llm.alignment import find_lcs_positions
from ontime.llm.html_lines import extract_page_lines
from ontime.llm.page_text import extract_main_text, select_main_lines
from ontime.llm.queries import page_main_texts
from tests.llm.support import (
    sort_rows,
    random_text,
    stored,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_page_without_markup_hints(section, *article):
    """Build a page without semantic markup, so the article can only be found by diffing against another page."""
    lines = [
        "Home",
        f"More in {section}",
        article[0],
        "Share this",
        *article[1:],
        f"Desk: {section}",
        "Home",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_a_longest_common_subsequence():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        length_if_skipped = max(
            lcs_length(left[1:], right), lcs_length(left, right[1:])
        )
        return (
            1 + lcs_length(left[1:], right[1:])
            if left[0] == right[0]
            else length_if_skipped
        )

    for seed in range(400):
        rng = Random(seed)
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(16))) for _ in range(2)
        )
        positions, right_iter = find_lcs_positions(
            np.array(left), np.array(right)
        ), iter(right)
        assert positions == sorted(set(positions)) and all(
            left[i] in right_iter for i in positions
        )
        assert len(positions) == lcs_length(left, right)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c --><p hidden>h</p>x",
            ["x"],
        ),
        (
            "<p> a&nbsp;&amp;lt;\n <b>b</b>c &#x1F600; 1 < 2<p>d<br>e",
            ["a &lt; bc 😀 1 < 2", "d", "e"],
        ),
        (
            "<header>h</header><nav>n</nav><main>m</main><aside>s</aside><form>f</form><footer>f</footer>",
            ["m"],
        ),
        (
            "<article><header><h1>h</h1></header><p>a<span class='ad'>x</span> b</article>",
            ["h", "a b"],
        ),
        (
            "<div id=comments><article>c</article></div><div class='has-sidebar shadow adapt'>a</div>",
            ["a"],
        ),
        (
            "<ul><li class=promo>x<li>a</ul></div><p class=cookie-notice>x<p>b<![odd]>",
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<p>cut off" + "<a " * 100_000, ["cut off"]),
    ],
    ids=[
        "unseen",
        "text",
        "landmarks",
        "article",
        "names",
        "unclosed",
        "deep",
        "long numbers",
        "cut off",
    ],
)
def test_selects_main_lines_from_markup_alone(html, expected):
    assert select_main_lines(extract_page_lines(html), b"")[0] == expected


def test_removes_boilerplate_shared_with_nearest_neighbour(cluster_like):
    pages, expected = [], []
    for page_id in range(90):
        section = f"s{page_id % 9}"
        article = [
            random_text(page_id, 5),
            random_text(page_id + 100, 20),
            random_text(page_id + 100, 20),
        ]
        host = "HOT.example" if page_id % 9 < 6 else f"site{page_id % 9}.example"
        pages.append(
            (
                page_id,
                f"http{'s' * (page_id % 2)}://{host}/{section}/{page_id}/?from={-page_id}",
                make_page_without_markup_hints(section, *article),
            )
        )
        expected.append((page_id, "\n".join(article), 5))
    result = extract_main_text(
        with_conflicting_columns(table(cluster_like, "pages", pages))
    )
    assert collect_sorted_tuples(
        result, "page_id", "text", "n_shared_lines"
    ) == sort_rows(expected)


def test_edge_case_pages(spark):
    long_article = [f"line {i}" for i in range(20_000)]
    cases = [
        (1, "https://a.example/x/1", make_page_without_markup_hints("x", "one"), "one"),
        (1, "https://a.example/x/1", make_page_without_markup_hints("x", "one"), "one"),
        (
            None,
            "https://a.example/x/1#top",
            make_page_without_markup_hints("x", "one"),
            "one",
        ),
        (2, "https://a.example/x/10", None, ""),
        (3, "https://a.example/x/11", "", ""),
        (
            4,
            "https://a.example/x/2",
            make_page_without_markup_hints("x", *long_article),
            "\n".join(long_article),
        ),
        (5, None, "<p>no address", "no address"),
        (6, None, "<p>no address<p>either", "no address\neither"),
        (7, "https://alone.example", "<nav>menu</nav>alone", "alone"),
        (8, "https://b.example/copy", "<p>twice", "twice"),
        (9, "https://b.example/original", "<p>twice", "twice"),
        (
            10,
            "https://c.example/1",
            "<p>site<article><p>quote<p>a</article>",
            "quote\na",
        ),
        (
            11,
            "https://c.example/2",
            "<p>site<article><p>quote<p>b</article>",
            "quote\nb",
        ),
    ]
    result = extract_main_text(table(spark, "pages", cases))
    assert collect_sorted_tuples(result, "page_id", "url", "text") == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, url, html in stored(corpus_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(
        page_main_texts(spark, corpus_dir), "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)
