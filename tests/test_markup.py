"""Test HTML element selection on synthetic pages, many of them deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.crawl.markup_watch import compute_daily_match_rates, selector_coverage
from shelfspark.functions.markup import (
    Selector,
    Tag,
    extract_script_content,
    select_elements,
)
from tests.support.samples import (
    offers_html,
    page,
    product_html,
    review_item,
    reviews_html,
)
from tests.support.soup import parse_html
from tests.support.tables import make_df, collect_tuples, write_tables

HTML_FRAGMENTS = [
    *[
        "<div class='x'>",
        '<DIV CLASS="y x" title=">">',
        "<div class=xy>",
        "</div>",
        "<b>",
        "</B >",
        "<p>",
        "</p>",
    ],
    *[
        "<br>",
        "<b/>",
        "<!-- <b> -->",
        "<script>'<b>'</script>",
        "text",
        " ",
        "1 < 2",
        "&amp;",
        "&#44032;",
    ],
]


def matches(selector: Selector, *pages: str | None) -> list[list]:
    df = make_df("html string", [(html,) for html in pages]).select(
        select_elements("html", {"found": selector})
    )
    return [row[0].found for row in df.collect()]


def texts(selector: Selector, *pages: str | None) -> list[list[str]]:
    return [
        [match.text for match in page_matches]
        for page_matches in matches(selector, *pages)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_selection_on_malformed_html_matches_standard_parser(rng):
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    expected = [
        [element.text for element in parse_html(html).all("div.x b")] for html in pages
    ]
    assert texts(Selector(Tag("div", token="x"), Tag("b")), *pages) == expected


def test_parses_truncated_html():
    truncated_pages = [
        "<b>a",
        "<b>a<i",
        '<b>a<i class="x>',
        "<b>a<!-- <b>",
        "<b>a<script><b>",
        "<b>a</",
    ]
    assert texts(Selector(Tag("b")), None, *truncated_pages) == [
        [],
        *[["a"]] * 5,
        ["a</"],
    ]


def test_parses_html_truncated_inside_multibyte_character():
    pages_df = make_df("raw binary", [("<b>상점".encode()[:-1],)])
    result_df = pages_df.select(
        select_elements(pages_df.raw.cast("string"), {"bold": Selector(Tag("b"))})[
            "bold"
        ]["text"]
    )
    assert collect_tuples(result_df) == [(["상\ufffd"],)]


def test_query_parameters_are_not_decoded_as_html_entities():
    html = """<a href="?a=1&amp;b=2&copy=3"></a><a HREF=plain href=second></a><a href=''></a><a></a>"""
    (links,) = matches(Selector(Tag("a"), attribute="href"), html)
    assert [link.value for link in links] == ["?a=1&b=2&copy=3", "plain", "", None]


def test_parses_large_deeply_nested_html():
    html = (
        "<p>" * 50_000
        + "</i>" * 50_000
        + f"<img alt='{'x=' * 200_000}'><script></script><script>end</script><b>end"
    )
    assert texts(Selector(Tag("p"), Tag("b")), html) == [["end"]]
    assert collect_tuples(
        make_df("html string", [(html,)]).select(extract_script_content("html", 2))
    ) == [("end",)]


def test_renamed_css_class_flags_only_affected_selector():
    before, after = (
        product_html("tea", more=f'<div class="{name}">4</div>')
        for name in ("grade", "score")
    )
    captures = [
        (before, 0),
        (before, 0),
        (after, 1),
        (after, 1),
        (None, 1),
        ('<div class="halt-note">', 1),
    ]
    pages = [
        page(i, "product", html, minute=day * 24 * 60)
        for i, (html, day) in enumerate(captures)
    ]
    flagged_df = compute_daily_match_rates(
        make_df("shop_pages", pages), min_pages=2
    ).filter("is_suspect")
    assert collect_tuples(flagged_df, "field", "pages", "matched", "share_before") == [
        ("grade", 2, 0, 1.0)
    ]


def test_renamed_css_classes_in_nested_elements_are_flagged(spark, tmp_path):
    html_by_kind = {
        "review": reviews_html("tea", review_item("good")),
        "offers": offers_html("store/1"),
    }
    pages = [page(1, kind, html) for kind, html in html_by_kind.items()]
    for kind, html in html_by_kind.items():
        pages.append(
            page(
                2,
                kind,
                html.replace("story", "tale").replace("seller-link_", "link_"),
                minute=24 * 60,
            )
        )
    flagged_df = selector_coverage(
        spark, write_tables(tmp_path, shop_pages=pages), min_pages=1
    ).filter("is_suspect")
    assert collect_tuples(flagged_df, "field") == [
        ("items.story",),
        ("sellers.cells.links",),
    ]
