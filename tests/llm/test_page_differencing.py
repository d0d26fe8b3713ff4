"""Tests for main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duesight.llm import queries
from duesight.llm.html_lines import extract_text_lines
from duesight.llm.page_differencing import longest_common_subsequence, extract_main_text
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    generate_article,
    documents,
    generate_text,
    load_dataset_rows,
)

MARKUP_FRAGMENTS = [
    *"<p> </p> <div > </ <!-- <![ ]> <? & &# x <script> <nav>".split(),
    " ",
]


def make_plain_page(template: str, *paragraphs: str) -> str:
    """Build a page that uses the same markup for boilerplate and article content."""
    lines = [
        f"{template} home",
        f"{template} offers",
        *paragraphs,
        f"{template} small print",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def collect_main_text(spark, pages: list[tuple]) -> list[tuple]:
    urls_df = documents(spark, [(n, url) for n, (url, *_) in enumerate(pages)]).toDF(
        "n", "url"
    )
    html_df = documents(
        spark, [(n, body) for n, (_, body, *_) in enumerate(pages)]
    ).toDF("n", "html")
    pages_df = urls_df.join(html_df, "n").selectExpr(
        "cast(NULL AS bigint) AS page_id", "url", "html"
    )
    return extract_main_text(pages_df).select("url", "text").collect()


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a&amp;b &#233;\n  c<br>d <b>e</b>f<p>g", ["a&b é c d ef", "g"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<header>site</header><nav>n</nav>x<aside>a</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "<p>teaser</p><main>m<article><header><h1>h</h1></header><p>p</article></main>",
            ["h", "p"],
        ),
        (
            '<p class="top ad">buy<p>real<div id="comments"><article>rude</article></div>',
            ["real"],
        ),
        (
            '<div class="has-sidebar header-shadow">kept</div><div hidden>no</div>',
            ["kept"],
        ),
        (
            "<ul><li>one<li>two<ul><li>inner</ul></ul></span>end",
            ["one", "two", "inner", "end"],
        ),
        ("<article></article><div>elsewhere</div>", []),
        (
            '<div>site</div><article class="post category-social"><p>story</p></article>',
            ["story"],
        ),
        (
            '<div>site</div><div class="layout-sidebar"><main><p>story</p></main></div>',
            ["story"],
        ),
        (
            '<div class="sidebar"><nav>unclosed<main><p>story</p><nav>n</nav></main></div>',
            ["story"],
        ),
        (
            '<div>site</div><div class="sidebar"><article><p>story</p></article></div>',
            ["story"],
        ),
        ("<form><nav>n</nav><article><p>story</p></article></form>", ["story"]),
        (
            "skip<form><p>the whole story</p></form><form>search</form>",
            ["skip", "the whole story"],
        ),
        (
            "<form><p>Sign up for a great deal of mail.</p></form><article>story</article>",
            ["story"],
        ),
        (
            "<main><p>story</p></main><article><h2>a longer teaser</h2></article>",
            ["story"],
        ),
        (
            "<p>The unmarked story.</p><article>teaser</article>",
            ["The unmarked story.", "teaser"],
        ),
        (
            '<article><p>ours</p><section id="related-work"><p>theirs</section></article>',
            ["ours", "theirs"],
        ),
        (
            "<article><p>story</p><article><p>a much longer comment</p></article></article>",
            ["story"],
        ),
        ("<article><article><p>story</p></article></article>", ["story"]),
        ('<p>one <span class="ad-slot">buy</span>two</p>', ["one two"]),
    ],
)
def test_extract_text_lines(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_nonempty_lines(page):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in extract_text_lines(page)
    )


@given(
    st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14)
)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    subsequence = np.array(left)[
        longest_common_subsequence(np.array(left), np.array(right))
    ]
    remaining = iter(right)
    assert len(subsequence) == lcs_length(0, 0) and all(
        line in remaining for line in subsequence
    )


def test_removes_boilerplate_and_preserves_articles(spark):
    quotation_template = "<article><p>{}</p><p>a famous quotation</p><div>Send to a friend</div></article>"
    unfiltered_text = "solo home\n\nsolo offers\n\nonly\n\nsolo small print"
    long_article = [generate_text(n, 20) for n in range(3000)]
    pages = [
        (
            "http://a.test/news/1",
            make_plain_page("news", "first", "news home"),
            "first\n\nnews home",
        ),
        *[("http://A.test/news/2?x", make_plain_page("news", "second"), "second")] * 2,
        (
            "http://a.test/news/2#changed",
            make_plain_page("news", "second, revised"),
            "second, revised",
        ),
        ("http://a.test/shop/1", make_plain_page("shop", "hat"), "hat"),
        ("http://a.test/shop/20", make_plain_page("shop", "copied"), "copied"),
        ("http://a.test/shop/21", make_plain_page("shop", "copied"), "copied"),
        (
            "http://a.test/shop/3",
            make_plain_page("shop", *long_article),
            "\n\n".join(long_article),
        ),
        (
            "http://b.test/1",
            quotation_template.format("one"),
            "one\n\na famous quotation",
        ),
        (
            "http://b.test/2",
            quotation_template.format("two"),
            "two\n\na famous quotation",
        ),
        ("http://c.test/news/1", make_plain_page("solo", "only"), unfiltered_text),
        (None, make_plain_page("solo", "only"), unfiltered_text),
        ("http://c.test/null", None, ""),
        ("no address", "", ""),
    ]
    assert_same_rows(
        collect_main_text(spark, pages), [(url, text) for url, _, text in pages]
    )


@pytest.mark.parametrize("count", [2, 5])
def test_removes_long_menu_from_short_article(spark, count):
    menu = [f"menu entry {i}" for i in range(60)]
    articles = [f"brief{i}" for i in range(count)]
    pages = [
        (f"http://a.test/{article}", make_plain_page("news", *menu, article), article)
        for article in articles
    ]
    assert_same_rows(
        collect_main_text(spark, pages), [(url, text) for url, _, text in pages]
    )


def test_preserves_content_shared_by_article_versions(spark):
    article = [generate_text(seed, 20) for seed in range(10)]
    notice = generate_text(50, 30)
    versions = {"story": article, "story-updated": [*article, generate_text(10, 20)]}
    sites = {
        "alone": versions,
        "edited": {
            "story": article,
            "story-corrected": [*article[:5], generate_text(11, 20), *article[6:]],
        },
        "busy": {
            "a": [generate_text(12, 20)],
            "b": [generate_text(13, 20)],
            **versions,
            "y": ["short"],
            "z": ["brief"],
        },
    }
    pages = [
        (
            f"http://{host}/{path}",
            make_plain_page("news", *paragraphs, *[notice] * (host == "busy")),
            "\n\n".join(paragraphs),
        )
        for host, site in sites.items()
        for path, paragraphs in site.items()
    ]
    assert_same_rows(
        collect_main_text(spark, pages), [(url, text) for url, _, text in pages]
    )


def test_page_texts_query_removes_boilerplate_without_semantic_markup(spark, tmp_path):
    def make_page_lines(site: int, page: int) -> list[str]:
        article_lines = generate_article(100 * site + 10 * page, page + 1).split("\n")
        return [
            f"menu {site}",
            generate_text(site, 15),
            *article_lines,
            f"{site} small print",
        ]

    rows, expected = [], []
    for site in range(5):
        host = f"http://site{site}.test"
        pages = {f"/{page}": make_page_lines(site, page) for page in range(3 + site)}
        boilerplate_lines = set.intersection(*map(set, pages.values()))
        for path, lines in pages.items():
            text = "\n\n".join(line for line in lines if line not in boilerplate_lines)
            expected.append((len(rows), host + path, text, len(text)))
            rows.append(
                (
                    len(rows),
                    host + path,
                    "".join(f"<div>{line}</div>" for line in lines),
                )
            )
    spark.createDataFrame(rows, ["page_id", "url", "html"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(queries.page_texts(spark, str(tmp_path)).collect(), expected)


def test_finds_neighbours_across_range_partitions_of_large_host(
    spark, settings, monkeypatch
):
    monkeypatch.setattr("duesight.llm.frames.MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    pages = [
        (
            f"http://big.test/{folder}/{leaf}",
            make_plain_page(f"t{folder}", f"{folder}{leaf}"),
            f"{folder}{leaf}",
        )
        for folder in range(10, 50)
        for leaf in "ab"
    ]
    assert_same_rows(
        collect_main_text(spark, pages), [(url, text) for url, _, text in pages]
    )


def test_page_texts_query(spark):
    expected = []
    for page_id, url, page in load_dataset_rows("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, get_data_dir("sf0.01")).collect(), expected
    )
