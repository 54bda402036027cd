import html
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_df
from tests.support import collect_dicts, collect_tuples
from tillbook.llm.page_outline import Outline
from tillbook.llm.queries import page_texts
from tillbook.llm.style_tree import extract_main_text

SCHEMA = "page_id long, url string, html string"


def random_sentences(seed, n):
    rng = random.Random(seed)
    return [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(12))
        for _ in range(n)
    ]


def make_non_semantic_page(page_id, lines):
    """Build a page with more boilerplate than content and no semantic markup to distinguish the two."""
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    return (
        f"<div><h2>The Daily Example</h2>Visitor no. {page_id}</div><div><div>{'All about us. ' * 90}</div>"
        f"<div><h1>{lines[0]}</h1>{body}<div>Did you like this?</div></div></div>"
        f"<div><p>{'Terms and conditions apply. ' * 20}</p><div>{random_sentences(-page_id - 1, 1)[0]}</div></div>"
    )


def extract_texts(spark, pages):
    rows = [(page_id, url, page) for page_id, (url, page) in enumerate(pages)]
    return [
        text
        for _, text in sorted(
            collect_tuples(
                extract_main_text(create_df(spark, rows, SCHEMA)).select(
                    "page_id", "text"
                )
            )
        )
    ]


def test_removes_site_boilerplate_without_semantic_markup_and_counts_duplicates_once(
    spark, as_if_huge
):
    articles = [random_sentences(seed, 3 + seed % 4) for seed in range(100, 108)] + [
        random_sentences(99, 4)
    ] * 30
    hosts = ["http://example.org", "https://WWW.example.org:443"]
    pages = [
        (f"{hosts[i % 2]}/{i}", make_non_semantic_page(i, lines))
        for i, lines in enumerate(articles)
    ]
    other_site_page = ("https://example.net/about", "<div>Did you like this?</div>")
    assert extract_texts(spark, [*pages, other_site_page]) == [
        *map("\n".join, articles),
        "Did you like this?",
    ]


def test_single_page_site_falls_back_to_markup(spark):
    page = """<html><head><title>Tab</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">We use cookies</div><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul>
        <article><header><h1>Title</h1></header><p>First <a href="/y">link</a>.<div class="ad-slot">Buy</div>
        <ul><li>One<li>Two</ul><form><p>Mail us</form><p hidden>Unseen</p><p>Last<footer>Tags</footer>
        <section class="comments"><article><p>Nice post, but far longer than the post itself</article></section>
        </article><div>Stray teaser</div><aside>Also read</aside><footer>Imprint</footer>"""
    wrapped_page = '<form><div class="layout sidebar-left"><main><p>Wrapped whole</p></main><nav>Menu</nav></div></form>'
    assert extract_texts(
        spark, [("https://example.org/", page), (None, wrapped_page)]
    ) == [
        "Title\nFirst link.\nOne\nTwo\nLast",
        "Wrapped whole",
    ]


def test_distinguishes_article_from_wrappers_teasers_and_unmarked_comments(spark):
    article = "<h1>Title</h1><p>The text of the article</p><p>And some more of it</p>"
    layouts = [
        f'<div class="content-sidebar-wrap"><div>{article}</div><div class="sidebar"><p>Side</div></div>',
        f"<article>{article}<article><p>A reply</article></article><article><h3>Teaser</h3><p>{'Long ' * 99}</article>",
        f"<div><h2>Site</h2></div><div>{article}</div><div><p>First!</p><p>Well said</p></div>",
        f"<div>Site</div>{article.replace('<p>', '<article><p>', 1)}</article>",
    ]
    pages = [(f"https://site{i}.example.org/", page) for i, page in enumerate(layouts)]
    assert (
        extract_texts(spark, pages)
        == ["Title\nThe text of the article\nAnd some more of it"] * 4
    )


def test_preserves_text_of_near_duplicate_pages(spark):
    lines = random_sentences(1, 6)
    articles = [[*lines, extra] for extra in random_sentences(2, 4)]
    pages = [
        ("https://example.org/", f"<h1>{title}</h1><p>" + "<p>".join(paragraphs))
        for title, *paragraphs in articles
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, articles))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a &amp;amp; &lt;b&gt;&#233;&nbsp;\n c</P>", ["a &amp; <b>é c"]),
        ("<p>in<b>line</b> <i>x<br>y<p>z", ["inline x", "y", "z"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div>d", ["a", "b", "c", "d"]),
        ("<svg/>a<svg><text>b</text></svg><p>c<script>cut off", ["a", "c"]),
        pytest.param("<div>" * 5000 + "deep" + "<a " * 50_000, ["deep"], id="deep"),
    ],
)
def test_outline_parses_html_leniently_into_blocks(page, blocks):
    assert [block.text for block in Outline("site", page).blocks] == blocks


def test_handles_edge_case_pages_duplicate_rows_and_column_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "://[", "plain"),
        (4, None, "<nav>Menu</nav>"),
        (5, "x", f"<p>{long_text}"),
    ]
    pages_df = create_df(spark, [*rows, *[(None, None, "é😀")] * 2], SCHEMA).selectExpr(
        "*", "0 AS text", "0 AS noise"
    )
    actual = sorted(
        (row["page_id"] or 0, row["text"], row["n_chars"])
        for row in collect_dicts(extract_main_text(pages_df))
    )
    assert actual == [
        *[(0, "é😀", 2)] * 2,
        (1, "", 0),
        (2, "", 0),
        (3, "plain", 5),
        (4, "", 0),
        (5, long_text[:-1], 999_999),
    ]
    assert collect_tuples(extract_main_text(create_df(spark, [], SCHEMA))) == []


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = {}
    for page in pq.read_table(data_dir / "sf0.01" / "pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        expected[page["page_id"]] = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
    assert (
        dict(
            collect_tuples(
                page_texts(spark, str(data_dir / "sf0.01")).select("page_id", "text")
            )
        )
        == expected
    )
