"""Tests for main-text extraction on synthetic websites."""

import random
import re
from functools import cache
from html import unescape
from posixpath import commonpath

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tardiline.llm import queries
from tardiline.llm.html_lines import page_lines
from tardiline.llm.page_text import (
    longest_common_subsequence,
    extract_main_text,
    main_lines,
)
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import connect_duckdb, make_df, sample_data_dir, values


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_non_semantic_page(site, paragraphs):
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    header = f"<div class=a>Welcome to {site}</div><div>Today on {site}</div>"
    return f"{header}<div class=b>{article}</div><div>{site} Ltd</div>"


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[i] in right_iter for i in indices)
    assert len(indices) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>A &amp;lt; b&nbsp;&#233;\n\t<B>bo</B>ld < 3<br>next",
            ["A &lt; b é bold < 3", "next"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">kept<style>p{}',
            ["kept"],
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header>body<footer>tags",
            ["Title", "body"],
        ),
        (
            "<article><p>text<div class='ad-slot'>buy</div><p>more</article><p id=reply>hi",
            ["text", "more"],
        ),
        (
            "<form><main><p>text</p><form>Name <button>Send</button></form></main></form>",
            ["text"],
        ),
        (
            "<div class='page has-sidebar'><p>text<aside>side</aside><p hidden>x<ul><li><a href=/>Home</a>",
            ["text"],
        ),
        (
            "<p class=notice>Cookies!<p>text <svg><text>icon</text></svg><svg/>on</div></b>",
            ["text on"],
        ),
        (
            "<h1>Title</h1><div>stray</div><article><table><tr><td>a<td>b</table></article>",
            ["Title", "a", "b"],
        ),
        (
            "<p>Buy<div><div><h1>Title</h1>us</div><p>A longer text</div>Nice!",
            ["Title", "us", "A longer text"],
        ),
        ("<article>text</article><div id=comments><article>hi", ["text"]),
        *(
            (
                f"<div>Site</div>{opening_tags}<h1>Title</h1><p>A longer text<div class=ad>Buy",
                ["Title", "A longer text"],
            )
            for opening_tags in (
                "<article class='post category-social'>",
                "<article class='post comments-open'>",
                "<article class='post share-enabled'>",
                "<div class=content-sidebar-wrap><article>",
                "<form><article>",
                "<form>",
            )
        ),
        ("<form><article>no headline</article></form>", ["no headline"]),
        (
            "<article><p>results<section id=discussion>ours</article><div id=discussion>theirs",
            ["results", "ours"],
        ),
        (
            "<h1>Title</h1><p>short<div id=comments><article>a much longer comment</article>",
            ["Title", "short"],
        ),
        (
            "<div class=masthead><h1>Site</h1>a long motto of the site</div><article>brief</article>",
            ["brief"],
        ),
        ("<div>" * 20_000 + "deep<p", ["deep"]),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_extracts_main_lines_using_only_markup(html, expected):
    assert main_lines(page_lines(html), set()) == expected


@pytest.mark.usefixtures("tiny_blocks")
def test_page_diff_removes_section_templates_without_semantic_markup(spark):
    rows, expected = [], []
    for site in ("big.example/news", "big.example/sport", "Small.example:8080"):
        for page_number in range(2 if "Small" in site else 12):
            article = [
                generate_text(9, len(rows)),
                "A sentence that every article quotes.",
                generate_text(9, -len(rows) - 0.5),
            ]
            for copy in range(3 if page_number == 5 else 1):
                expected.append((len(rows), "\n".join(article)))
                rows.append(
                    (
                        len(rows),
                        f"https://{site}/{page_number}?copy={copy}#top",
                        make_non_semantic_page(site, article),
                    )
                )
    assert values(extract_main_text(pages(spark, rows)), "page_id", "text") == expected


@pytest.mark.usefixtures("tiny_blocks")
def test_extraction_matches_naive_diff_of_adjacent_pages(spark):
    rng, pages_by_host = random.Random(1), {}
    for page_id in range(90):
        host, folder = rng.choice("aaabc"), rng.choice(["x", "x/deep", "y", "z"])
        # Lines are unique and consistently ordered, so the lines two pages share are their longest common subsequence.
        header, footer = (
            [
                f"{side} {scope} {i}"
                for scope in (host, folder)
                for i in range(3)
                if rng.random() < 0.8
            ]
            for side in ("top", "bottom")
        )
        pages_by_host.setdefault(host, []).append(
            (
                f"/{folder}/{page_id}",
                page_id,
                [*header, generate_text(12, page_id), *footer],
            )
        )

    rows, expected = [], []
    for host, host_pages in pages_by_host.items():
        host_pages.sort()
        for pos, (path, page_id, lines) in enumerate(host_pages):
            html = "".join(
                f"<div class=line{i}>{line}</div>" for i, line in enumerate(lines)
            )
            neighbours = (
                host_pages[max(0, pos - 1) : pos] + host_pages[pos + 1 : pos + 2]
            )
            depths = [
                len(commonpath([path, other_path]).rstrip("/").split("/"))
                for other_path, *_ in neighbours
            ]
            nearest = [
                other_lines
                for (*_, other_lines), depth in zip(neighbours, depths)
                if depth == max(depths)
            ]
            rows.append((page_id, f"https://{host}.example{path}", html))
            expected.append(
                (
                    page_id,
                    "\n".join(
                        line
                        for line in lines
                        if any(line not in other_lines for other_lines in nearest)
                    ),
                )
            )
    assert values(extract_main_text(pages(spark, rows)), "page_id", "text") == sorted(
        expected
    )


def test_page_diff_overrides_boilerplate_class_when_no_other_content_remains():
    lines = page_lines(
        "<div>Site</div><div class=widget>The story</div><div class=widget>Links</div>"
    )
    assert main_lines(lines, {0, 2}) == ["The story"]


def test_handles_edge_case_pages(spark):
    long_article = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>no url 🚌"),
        (2, "x", None),
        (3, "", ""),
        *[(4, "http://a/1", "<p>twice")] * 2,
    ]
    rows += [
        (4, "http://b/1", "<p>same id"),
        (None, "::", "plain"),
        (5, "http://c/1", make_non_semantic_page("c", long_article)),
    ]
    rows += [(6, "http://c/2", make_non_semantic_page("c", ["short"]))]
    expected_texts = [
        "no url 🚌",
        "",
        "",
        "same id",
        "twice",
        "twice",
        "\n".join(long_article),
        "short",
        "plain",
    ]
    actual = values(extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars")
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected_texts]
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    rows = (
        connect_duckdb(sample_data_dir("sf0.01"))
        .sql("SELECT page_id, html FROM pages ORDER BY 1")
        .fetchall()
    )
    actual = values(
        queries.page_main_text(spark, sample_data_dir("sf0.01")), "page_id", "text"
    )
    assert actual == [(page_id, extract_article_text(html)) for page_id, html in rows]
