"""Valid rows that cover edge cases: ties, blanks, duplicates, boundary values and malformed crawl payloads.

All data is synthetic, and the malformed HTML and JSON are intentional. The ids are high so that the rows can be
appended to other tables without key collisions.
"""

from datetime import date, datetime, timedelta
from itertools import count, product as combinations

from tests.support.samples import (
    DAY,
    NOON,
    chart,
    fact,
    listing,
    log_entry,
    offers_html,
    options_html,
    page,
    product,
    product_html,
    response,
    review,
    review_item,
    reviews_html,
    store_html,
    store_page,
    store_state,
    work_item,
)

A, B, C, D, E, F, DELETED = range(900_001, 900_008)
_ids = count(910_000)

# This wall-clock time does not exist in the tests' time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def _build_with_next_id(row_factory, *args, **values) -> dict:
    return row_factory(next(_ids), *args, **values)


def _products() -> list[dict]:
    categories = {"ctg_1": "odd", "ctg_2": "x", "ctg_3": "y", "ctg_4": "z"}
    return [
        product(
            B,
            "twin",
            url="shop/1",
            brand=" ACME\t",
            price=0,
            rate=float("nan"),
            review_cnt=2,
            **categories,
        ),
        product(
            A,
            "twin",
            url="shop/1",
            brand="acme",
            price=1000,
            rate=5.0,
            heart=-3,
            review_cnt=500,
            **categories,
        ),
        product(
            C,
            "Twin",
            url=f"shop/{D}",
            brand="\xa0",
            price=-5,
            rate=0.5,
            ctg_1="odd",
            ctg_2="",
        ),
        product(D, " ", brand=" \n", price=7, ctg_1=" ", ctg_4="unknown"),
        product(E, " ", url=" ", brand="É", rate=5.5, ctg_1="nobody's"),
        product(F, f"shop/{D}", url=" ", price=2**40, rate=1.0),
    ]


def _prices() -> list[tuple]:
    start = date(2024, 11, 3)
    history = [
        (-2, None),
        (0, 1000),
        (0, 1200),
        (0, 0),
        (1, -1),
        (28, 900),
        (28, 900),
        (57, 1),
        (58, 1),
        (70, None),
    ]
    rows = [(A, start + timedelta(days=day), price) for day, price in history]
    rows += [
        (B, start, 1000),
        (B, start + timedelta(days=7), 901),
        (C, start, 0),
        (DELETED, start, 5),
    ]
    return rows + [(F, start, 10**18 - 1), (F, start + timedelta(days=1), 9 * 10**17)]


def _counters() -> list[tuple]:
    start = date(2024, 10, 28)
    history = [
        (0, 1, 10),
        (6, 2, 12),
        (6, 9, 15),
        (7, 0, None),
        (27, -1, 30),
        (34, 4, 30),
        (49, 2, 3),
        (49, 2, 3),
    ]
    series = [
        (A, "https://s/One/1", ""),
        (A, "https://s/one/1", ""),
        (B, "short", "x"),
        (DELETED, "a/b/c//", ""),
    ]
    rows = [
        (prd_id, start + timedelta(days=day), url, name, *sales)
        for prd_id, url, name in series
        for day, *sales in history
    ]
    return rows + [(A, DAY, "store/stored", "", None, None)]


def _reviews() -> list[dict]:
    vocabulary = ["".join(letters) for letters in combinations("qxzjvkwyf", repeat=3)]
    texts = [
        *["Splendid SPLENDID, dreadful! parcel splendid?\nparcel box. parcel splendid"]
        * 5,
        *["𝒜 ｚ é e\u0301 x1y_z"] * 5,
        *[f"{vocabulary[0]} {vocabulary[1]} {vocabulary[-1]}"] * 4,
        " ".join(vocabulary),
        *[None, "", "123 ...", "👍"],
    ]
    shared_fields = {"prd_id": A, "user_id": None, "review_date": None}
    return [
        *[
            _build_with_next_id(review, text, prd_id=A, review_rate=1 + i % 9 / 2)
            for i, text in enumerate(texts)
        ],
        _build_with_next_id(review, None, **shared_fields, review_rate=2.0),
        _build_with_next_id(
            review,
            "",
            **shared_fields | {"user_id": "", "review_date": date(1900, 1, 1)},
            review_rate=3.0,
        ),
        _build_with_next_id(review, "late", **shared_fields, review_rate=float("nan")),
        _build_with_next_id(
            review,
            "late",
            **shared_fields,
            crawling_date=date(2024, 12, 15),
            review_rate=0.0,
        ),
        _build_with_next_id(
            review, "b:c", prd_id=B, user_id=" ", review_title="a", review_rate=6.0
        ),
        _build_with_next_id(review, "c", prd_id=B, user_id=" ", review_title="a:b"),
        _build_with_next_id(review, "stored", prd_id=A, user_id="kim"),
        _build_with_next_id(review, "dreadful", prd_id=DELETED, review_rate=1.0),
    ]


def _responses() -> list[dict]:
    bodies = [
        *[
            None,
            " \n",
            "null",
            "[]",
            "{'shoppingResult': 1}",
            listing("a") + " x",
            listing("a") + "]",
        ],
        *[
            listing("a")[:-1],
            listing(total=-1),
            listing(total="3"),
            listing(total=3.0),
            listing(total=2**63),
        ],
        '{"shoppingResult": {"total": 1e2, "products": []}}',
        '{"shoppingResult": {"total": 1, "products": {}}}',
        '{"shoppingResult": {"total": 1, "products": "[]"}}',
        " <TITLE> 504 Gateway Timeout </TITLE><div class='halt-note'>",
        "<title>x</title><title>504 Gateway Timeout</title><!-- <div class='halt-note'> -->",
        "text <div class='halt-title'>",
    ]
    entries = [
        *[
            {"id": "1", "title": "twin", "lowPrice": price}
            for price in (" 1,200 ", 900, 900.0, -1, "9" * 19, True)
        ],
        *[
            None,
            7,
            [1],
            {},
            {
                "ID": "2",
                "title": " ",
                "odd name.": [],
                "position": 1.5,
                "score": "high",
            },
        ],
    ]
    crawl, monday = {"ctg_id": A}, date(2024, 12, 30)
    duplicate = _build_with_next_id(
        response,
        f"\n{listing(*entries, total=161)} ",
        **crawl,
        crawl_date=monday,
        attempt=10,
    )
    return [
        *[
            _build_with_next_id(response, body, ctg_id=B, attempt=attempt)
            for attempt, body in enumerate(bodies, start=1)
        ],
        _build_with_next_id(response, listing("late", total=81), ctg_id=B, attempt=11),
        _build_with_next_id(
            response,
            listing("x"),
            ctg_id=B,
            status=500,
            finished_at=NOON - timedelta(microseconds=1),
        ),
        _build_with_next_id(
            response,
            "<div class='halt-note'>",
            ctg_id=B,
            page_no=2,
            status=None,
            finished_at=None,
        ),
        *[
            duplicate,
            duplicate,
            _build_with_next_id(
                response, listing("tie"), **crawl, crawl_date=monday, attempt=10
            ),
        ],
        _build_with_next_id(
            response, listing("after gap"), **crawl, crawl_date=monday, page_no=3
        ),
        _build_with_next_id(
            response,
            listing("no first page"),
            **crawl,
            crawl_date=date(2025, 1, 5),
            page_no=2,
        ),
        _build_with_next_id(
            response,
            listing("x", "1", total=80),
            **crawl,
            crawl_date=date(2024, 12, 29),
        ),
        _build_with_next_id(response, listing(), **crawl, crawl_date=date(2025, 1, 6)),
        _build_with_next_id(
            response,
            listing(),
            ctg_id=C,
            started_at=DST_GAP_TIMESTAMP,
            finished_at=DST_GAP_TIMESTAMP.replace(hour=3),
        ),
        *[
            _build_with_next_id(
                response, listing(str(i), total=2**62), ctg_id=D, page_no=i
            )
            for i in range(12)
        ],
        _build_with_next_id(
            response, listing("no item"), ctg_id=DELETED, product_set="007"
        ),
    ]


def _product_pages() -> list[dict]:
    facts = "".join(
        [
            *[
                fact("등록일", "2020.02."),
                fact("등록일", "2020.13."),
                fact("브랜드 제조사", " Co &amp; Co "),
            ],
            *[
                fact("브랜드", "Acme"),
                fact("브랜드", "카탈로그"),
                '<span class="fact">브랜드 x</span>',
            ],
            *[
                fact("찜하기", "1,2"),
                '<div class="grade">평점 4.</div><a data-tab="reviews">no count</a>',
            ],
        ]
    )
    options = options_html(
        ("red", "1,000원~"),
        ("red", "5원"),
        ("Red", " 7 원 원"),
        (" ", "1원"),
        ("blue", "100"),
    )
    charts = [
        *[
            chart("12.30", "1.4", "10", "x", None, "40"),
            chart("01.02", "1", "9", "8"),
            chart("1.3", "1.3", "7"),
        ],
        *[
            chart("2.29", "3.1", "1", "2", "3"),
            chart("12.1", "2.29", "1"),
            chart("13.1", "1", "1"),
            None,
        ],
        *[
            chart("1.1\n", "1.2", "1"),
            chart("1.1", None, "1"),
            chart("1.1", "1.2"),
            chart("11.1", "11.5", "5", "5"),
        ],
    ]
    decoys = '<!-- <em class="low-price">1</em> --><script>"<em class=low-price>2</em>"</script><em class="low-prices">'
    return [
        _build_with_next_id(
            page, "product", product_html("twin", more=facts + options), charts=charts
        ),
        _build_with_next_id(
            page,
            "product",
            product_html("twin", "2", options_html(("stored", "1원"))),
            charts=charts[1:2],
        ),
        _build_with_next_id(
            page,
            "product",
            product_html("twin", more=facts + fact("등록일", "0001.01.")),
            minute=1,
        ),
        _build_with_next_id(
            page,
            "product",
            f"{decoys}</em>" + product_html("n<b>e</b>w &lt;1&gt;", more=options),
            url="new",
        ),
        _build_with_next_id(
            page,
            "product",
            product_html("new <1>", path=">>>>x") + "<div class=halt-note>",
            minute=-5,
        ),
        _build_with_next_id(
            page,
            "product",
            "<DIV Class='x crumbs' t='>'>a>b>c>d</div><div class=summary><p><h2>cut</P>!",
        ),
        _build_with_next_id(
            page,
            "product",
            product_html("short", path="a &gt; b &gt; c"),
            charts=charts[:1],
        ),
        *[
            _build_with_next_id(page, "product", html)
            for html in (product_html(" "), product_html("x", "１"), None, "\t")
        ],
        _build_with_next_id(page, "Product", product_html("wrong kind")),
    ]


def _review_pages() -> list[dict]:
    def build_pager(current: str, *others: str) -> str:
        links = "".join(f'<a data-go="{link}">x</a>' for link in others)
        return f'<div class="pager"><a>back</a><a class="now" data-go="{current}">x</a>{links}</div>'

    items = [
        review_item("stored"),
        review_item(
            "' quoted \"", day="24.02.30.", stars="-", more='<div class="photo"></div>'
        ),
        review_item("", user="", day="none"),
        review_item("twice", stars="1"),
        review_item("twice", stars="2.5", more='<span class="info">large</span>'),
        '<li><p class="story">no title</li><li><em class="headline">t</em><p class="story">open<br>line</li>',
    ]
    return [
        _build_with_next_id(
            page,
            "review",
            reviews_html("twin", *items, more=build_pager("a,n:09", "a,n:10")),
        ),
        _build_with_next_id(
            page,
            "review",
            reviews_html("twin", items[4], more=build_pager("b,,,9", "a,n:10")),
            minute=-1,
        ),
        _build_with_next_id(
            page,
            "review",
            reviews_html("new &lt;1&gt;", items[3], more=build_pager("a,n:1234567890")),
        ),
        _build_with_next_id(
            page,
            "review",
            reviews_html(" ", items[3], more=build_pager("a,n:1")),
            minute=720,
        ),
        _build_with_next_id(
            page, "review", reviews_html("twin", more=build_pager("no comma 3"))
        ),
    ]


def _other_pages() -> list[dict]:
    cells = [
        '<td class="seller-cell_1"><a class="seller-link_1" href="mall"><b><img src="logo"></b></a></td>',
        '<td class="seller-cell_1"><a class="seller-link_1">closed</a><a class="seller-link_1" href="x"></a></td>',
        '<td class="x seller-cell_1"><a class="seller-link_1" href="not a cell"></a></td>',
        '<td class="seller-cell_1"><img/><a class="seller-link_1" href="store?a=1&amp;b=2"></a><img></td>',
    ]
    tables = (
        f'<div class="summary"></div><table class="sellers_1">{"".join(cells)}</table>'
        + offers_html("second")
    )
    option_offers = offers_html(
        "store/1", "store/1", options=("1", "2", " first \n 1,000", "", "third")
    )
    cards = (
        '<ul class="sets"><li>all</li><li><b>3</b> 가격비교</li><li>가격비교</li></ul><li class="card">'
        '<a class="card-title">x</a><a class="card-title" href="second"></a></li><li class="card new">'
        '<a class="card-title" href="shop/1"></a></li><li class="card"><a class="card-title" href="new"></a></li>'
    )
    pager = '<div class="pager"><a>30</a><span class="now"><i>현재 페이지</i> {}</span><a>{}</a></div>'
    return [
        _build_with_next_id(page, "offers", tables),
        *[
            _build_with_next_id(page, "offers", option_offers, option_no=i)
            for i in (None, -1, 0, 1, 2, 3, 4, 2**31 - 1)
        ],
        _build_with_next_id(
            page,
            "offers",
            offers_html(
                "store/stored", "store/broken", "store/never", "store/tomorrow"
            ),
        ),
        _build_with_next_id(
            page, "offers", offers_html("store/tomorrow"), minute=719, url="new"
        ),
        _build_with_next_id(
            page, "offers", offers_html("store/1").replace("summary", "gone")
        ),
        _build_with_next_id(page, "offers", '<div class="summary">'),
        *[
            _build_with_next_id(page, "category", cards + pager.format(*labels))
            for labels in ((21, 2), (22, "next"), ("?", 1))
        ],
        *[_build_with_next_id(page, "category", html) for html in (None, "<p>")],
    ]


def _store_pages() -> list[dict]:
    state = store_state(1, 2)
    malformed = [
        None,
        " ",
        f"<script>{state}</script>",
        store_html(1.0, 2),
        store_html(1, "2"),
        store_html(1, 2**63),
    ]
    malformed += [
        f"<script></script><script>{text}</script>"
        for text in (f" {state}", f"{state};", state[:-1], "")
    ]
    html_with_decoys = f'<!-- <script></script> --><a title="<script>"><SCRIPT a=">">"<script>"</SCRIPT ><scripts><script>{state}'
    return [
        *[_build_with_next_id(store_page, "store/broken", html) for html in malformed],
        _build_with_next_id(store_page, "store?a=1&b=2", html_with_decoys),
        _build_with_next_id(store_page, "store/1", None, minute=-2),
        *[
            _build_with_next_id(store_page, "store/1", store_html(i, -i), minute)
            for i, minute in enumerate((-1, -1, 0, 10, 10.001))
        ],
        _build_with_next_id(store_page, "store/stored", store_html(5, 6)),
        _build_with_next_id(store_page, "store/tomorrow", store_html(7, 8), minute=720),
    ]


def _network_log() -> list[dict]:
    def build_event(method: str, millis: int | None, request_id: str, **params) -> dict:
        return _build_with_next_id(
            log_entry, method, millis, A, requestId=request_id, **params
        )

    response_event = build_event(
        "responseReceived", 15, "a", response={"url": "https://other/", "status": 204}
    )
    return [
        *[
            build_event("loadingFailed", 9, "a"),
            build_event(
                "requestWillBeSent", 10, "a", request={"url": "x://Host:1/a://b"}
            ),
        ],
        *[
            build_event("requestWillBeSent", 10, "a"),
            response_event,
            response_event,
            build_event("loadingFailed", 15, "a"),
        ],
        *[
            build_event("requestWillBeSent", -1, "b", request={"url": "file:///x"}),
            build_event("loadingFailed", -1, "b"),
        ],
        *[
            build_event("requestWillBeSent", 1741487400000, "c"),
            build_event("responseReceived", None, "c"),
        ],
        *[
            {"entry_id": next(_ids), "page_id": A, "entry": text}
            for text in (None, "[]", response_event["entry"] + "}")
        ],
    ]


def _menu() -> list[tuple]:
    chain = [
        (A + 100 + depth, A + 99 + depth if depth else None, f"deep{depth}", None, 1)
        for depth in range(20)
    ]
    build_url = "https://shop.example/category/{}?catId={}".format
    return [
        *[
            (A, None, None, None, 1),
            (B, A, "2단 same 1,0", build_url(1, 2), 5),
            (C, A, "단 same ,", None, 5),
        ],
        *[
            (D, A, "123", build_url(1, f"7{A}"), 1),
            (E, None, "top", build_url(2, f"7{A}"), 1),
        ],
        *[
            (F, A, "newline", build_url(3, 4) + "\n", 1),
            (A + 10, A, "fresh", build_url("05", "06"), 1),
        ],
        *[
            (A + 11, A + 12, "loop", None, 1),
            (A + 12, A + 11, "loop", None, 1),
            (A + 13, A + 11, "under", None, 1),
        ],
        *[
            (A + 14, A + 14, "own parent", None, 1),
            (A + 15, DELETED, "orphan", None, 1),
            *chain,
        ],
    ]


EDGE_CASE_ROWS = {
    "menu_nodes": _menu(),
    "work_list": [
        work_item(A, "a/b=c %20"),
        work_item(B, None, is_done=False, ctg_param1=None),
        work_item(C, " "),
        work_item(D, "007"),
        work_item(E),
        work_item(F, is_done=True),
    ],
    "listing_responses": _responses(),
    "shop_pages": _product_pages() + _review_pages() + _other_pages(),
    "store_pages": _store_pages(),
    "browser_log": _network_log(),
    "products": _products(),
    "product_options": [
        *[(A, "stored", None), (A, "b", 5), (A, "b", 50), (A, "B", 5), (A, "a", 0)],
        *[(B, "red", 3), (B, "red", 3), (DELETED, "", 1)],
    ],
    "price_history": _prices(),
    "sales_counters": _counters(),
    "reviews": _reviews(),
    "lexicon": [
        *[
            ("splendid", 2**31 - 1, None),
            ("dreadful", -3, "quality"),
            ("Dreadful", 9, None),
        ],
        *[("parcel", None, "delivery"), ("box", 0, "delivery"), ("", 5, "nothing")],
    ],
}
