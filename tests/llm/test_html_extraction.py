"""Tests for HTML main-text extraction. All pages and sites here are synthetic."""

import html
import math
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest

from shelfspark.llm.documents import read_corpus_table
from shelfspark.llm.html_extraction import (
    NEUTRAL_PRIORS,
    extract_main_text,
    page_main_texts,
    build_site_style_trees,
)
from tests.llm.support import CLASHING_COLUMNS, prose, with_clashing_columns
from tests.support.tables import make_df, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(pages, **options):
    rows = [
        (page_id, f"https://{host}/{page_id}", markup)
        for page_id, (host, markup) in enumerate(pages)
    ]
    return [
        text
        for _, text in collect_tuples(
            extract_main_text(make_df(PAGE_SCHEMA, rows), **options), "page_id", "text"
        )
    ]


def build_non_semantic_page(page_number: int, article: str) -> str:
    """Build a page whose markup does not distinguish the main content from boilerplate."""
    header = f"<div><ul><li>Home<li>About</ul></div><div>{prose(-1)}</div>"
    footer = f"<div>Page {page_number} of ours</div>"
    return f"<body>{header}<table><tr><td>Our other stories<td><p>Dear reader,</p><p>{article}</p></table>{footer}</body>"


def test_extracts_article_text_from_every_sample_page(spark, corpus_dir, corpus):
    actual = {
        page_id: rest
        for page_id, *rest in collect_tuples(page_main_texts(spark, corpus_dir))
    }
    assert len(actual) == len(corpus["pages"])
    for page in (page for page in corpus["pages"] if page["url"]):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == [page["url"], text, len(text)]


def test_style_tree_alone_extracts_articles_for_sample_hosts_with_at_least_four_pages(
    spark, corpus_dir, corpus
):
    pages_df = read_corpus_table(spark, corpus_dir, "pages").dropna(subset="url")
    pages_per_host = Counter(
        urlsplit(page["url"]).hostname for page in corpus["pages"] if page["url"]
    )
    diff_df = extract_main_text(pages_df, NEUTRAL_PRIORS).exceptAll(
        extract_main_text(pages_df)
    )
    assert {
        pages_per_host[urlsplit(url).hostname]
        for (url,) in collect_tuples(diff_df, "url")
    } <= {1, 2, 3}


def test_style_tree_alone_removes_per_host_templates(no_broadcast):
    pages = [("large.example", build_non_semantic_page(i, prose(i))) for i in range(30)]
    pages += [("small.example", build_non_semantic_page(i, prose(i))) for i in range(2)]
    pages += [
        ("recrawled.example", build_non_semantic_page(i, prose(i % 3)))
        for i in range(12)
    ]
    pages += [
        ("copied.example", build_non_semantic_page(i, prose(i * (i % 3 > 0))))
        for i in range(30)
    ]
    expected = [
        f"Dear reader, {page.rpartition('<p>')[2].partition('</p>')[0]}"
        for _, page in pages
    ]
    *actual, single_page_text = extract_texts(
        [*pages, ("alone.example", f"<div>{prose(-1)}</div>")], priors=NEUTRAL_PRIORS
    )
    assert (actual, single_page_text) == (expected, prose(-1))


def test_style_tree_alone_removes_rotating_ads_and_keeps_mirrored_articles():
    def build_page(article_id: int, ad_id: int) -> str:
        return f"<div>{prose(-1 - ad_id, 10)}</div><div>{prose(article_id)}</div>"

    # No host shows the same ad twice, and the first host's articles also appear on three mirrors.
    articles_by_host = [range(3)] * 4 + [
        range(start, start + 3) for start in range(3, 51, 3)
    ]
    pages = [
        (f"host{i}.example", build_page(article_id, article_id % 4))
        for i, ids in enumerate(articles_by_host)
        for article_id in ids
    ]
    assert extract_texts(pages, priors=NEUTRAL_PRIORS) == [
        prose(article_id) for ids in articles_by_host for article_id in ids
    ]


def test_drops_unlabelled_comments_beside_main_branch_and_keeps_all_article_parts():
    def build_parts(seed: int) -> list[str]:
        return [prose(1000 + seed, 5), prose(seed), prose(2000 + seed, 30)]

    def build_page(seed: int, layout: str) -> str:
        comments = "".join(
            f"<div>{prose(3000 + 4 * seed + i, 20)}</div>" for i in range(seed % 4)
        )
        return f"<div>{prose(-1, 400)}</div>{layout.format(*build_parts(seed))}<div>{comments}</div>"

    layouts = [
        "<div><h1>{}</h1><p>{}</p><p>{}</p></div>",
        "<div><div><h1>{}</h1></div><div>{}</div><div>{}</div></div>",
        '<div class="k"><h1>{}</h1>{}</div><div class="k">{}</div>',
    ]
    pages = [(f"host{i % 3}.example", build_page(i, layouts[i % 3])) for i in range(36)]
    assert extract_texts(pages) == [" ".join(build_parts(i)) for i in range(36)]


def test_importance_scores_equal_style_and_block_entropies():
    bodies = ["<p>same</p>", "<p>same</p>", "<p>same</p>", "<p>same</p><h2>rare</h2>"]
    rows = [
        (i, "HTTP://me@Site.example:80/", f"<!-- {i} --><div>{body}</div>")
        for i, body in enumerate(bodies)
    ]
    pages_df = make_df(PAGE_SCHEMA, rows + rows[-1:] * 6)
    style_entropy = -(0.75 * math.log(0.75) + 0.25 * math.log(0.25)) / math.log(4)
    assert collect_tuples(
        build_site_style_trees(pages_df), "content", "host", "pages", "presentation"
    ) == [
        (None, "site.example", 4, pytest.approx(0)),
        (
            pytest.approx((1 / 4 + 1) / 2),
            "site.example",
            4,
            pytest.approx(style_entropy),
        ),
    ]


def test_falls_back_to_markup_when_style_tree_has_no_evidence():
    page_template = (
        "<head><title>Tab</title><style>p{}</style></head><header><h1>Site</h1></header><nav>Menu</nav>"
        '<div class="cookieNotice">Accept</div><ul><li><a href="/">Only links</a></ul>%s<aside>More</aside>'
        '<div id="comments"><article>First!</article></div><form><label>Name</label></form><footer>End</footer>'
    )
    article = (
        "<h1>A&nbsp;title</h1><p>Fish &amp; ch<i>ip</i>s&#33;<br>See\n <a href=x>this</a><!-- <p>no --><p><b>Open"
        '<script>"</p>"</script><div class="ad-slot">Buy</div><span hidden>No</span><ul><li>one<li>two</ul>last'
    )
    layouts = [
        f"<article><header></header>{article}</article><p>Teaser</p>",
        f'<div class="has-sidebar">{article}</div>',
    ]
    actual = extract_texts(
        [
            (f"host{i}.example", page_template % layout)
            for i, layout in enumerate(layouts)
        ]
    )
    assert actual == ["A title Fish & chips! See this Open one two last"] * 2


def test_extracts_article_despite_misleading_markup():
    article = f"<h1>Title</h1><p>{prose(1)}</p>"
    layouts = [
        f'<form><div class="content-sidebar-wrap"><div>{article}</div><div class="sidebar">More</div></div></form>',
        f'<div>{article}</div><article><a href="/next">A teaser</a></article>',
        f"<div><h1>Title</h1></div><article>{prose(1)}</article><div>Elsewhere</div>",
        f'<article><h1>Title</h1><p class="ad"><b>Left open<ul><li class="promo">Too<li>{prose(1)}</ul></article>',
    ]
    assert (
        extract_texts(
            [(f"host{i}.example", layout) for i, layout in enumerate(layouts)]
        )
        == [f"Title {prose(1)}"] * 4
    )


def test_removes_site_wide_boilerplate_inside_articles():
    page_template = '<article><h1>News</h1><p>{}</p><p class="x">Printed on recycled electrons.</p></article>'
    actual = extract_texts(
        [("site.example", page_template.format(prose(i))) for i in range(12)]
    )
    assert actual == [f"News {prose(i)}" for i in range(12)]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_removes_boilerplate_from_small_section_of_large_host(
    spark_setting, broadcast_bytes
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    page_template = '<article><h1>News</h1><p>{}</p><p class="all">Ours.</p><p class="{}">Printed on electrons.</p></article>'
    sections = ["small"] * 12 + ["large"] * 3000
    rows = [
        (None, f"//site.example/{i}", page_template.format(prose(i, 30), name))
        for i, name in enumerate(sections)
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_df(PAGE_SCHEMA, [*rows, rows[0]]))
    )
    expected = [
        (f"//site.example/{i}", f"News {prose(i, 30)}")
        for i in [*range(len(sections)), 0]
    ]
    assert collect_tuples(result_df, "url", "text") == sorted(expected)


def test_importance_scores_resolve_class_keywords_tables_unlabelled_notices_and_one_off_articles():
    boilerplate_keyword_layout = (
        '<article><h1>Title</h1><section id="related-work"><p>{0}</p></section><h2 id="social-policy">{1}</h2>'
        '<pre>x;<span class="hljs-comment">{2}</span></pre><div class="social-history">{3}</div>'
        '<div class="share-bar">Share this</div><div class="comments">{4}</div></article>'
    )
    layouts = {
        boilerplate_keyword_layout: "Title {0} {1} x;{2} {3}",
        "<article><h1>Title</h1><p>{0}<table><tr><td>Revenue<td>{no}</table></article>": "Title {0} Revenue {no}",
        "<body><p>We use cookies.</p><h1>Title</h1><p>{0}</p><p>Copyright {no} by us.</p></body>": "Title {0}",
    }
    pages, expected = [], []
    for host, (layout, text) in enumerate(layouts.items()):
        for i in range(1000 * host + 1000, 1000 * host + 1030):
            parts = [prose(5 * i + part, 20) for part in range(5)]
            pages.append((f"host{host}.example", layout.format(*parts, no=i)))
            expected.append(text.format(*parts, no=i))
    for host, suffix_template in [(0, ""), (1, "<!-- served at {} -->")]:
        one_off_page = (
            f'<div class="special"><h1>Once</h1><p>{prose(-1 - host)}</p></div>'
        )
        pages += [
            (f"host{host}.example", one_off_page + suffix_template.format(i))
            for i in range(10)
        ]
        expected += [f"Once {prose(-1 - host)}"] * 10
    assert extract_texts(pages) == expected


def test_handles_nulls_duplicate_rows_and_long_or_deeply_nested_pages():
    long_text = prose(1, 100_000)
    rows = [(None, None, "<p>No address"), (1, "no host", None), (2, "//a.example", "")]
    rows += [(3, "//b.example", "<div>Twice</div>")] * 2
    rows += [(4, "//c.example", f"{'<div>' * 20_000}{long_text}<p class='cut")]
    result_df = extract_main_text(
        with_clashing_columns(make_df(PAGE_SCHEMA, rows).selectExpr("*", "0 AS text"))
    )
    assert result_df.columns == ["page_id", "url", *CLASHING_COLUMNS, "text"]
    assert [text for _, text in collect_tuples(result_df, "page_id", "text")] == [
        "No address",
        "",
        "",
        "Twice",
        "Twice",
        long_text,
    ]


def test_empty_input_returns_no_rows():
    assert extract_texts([]) == []
