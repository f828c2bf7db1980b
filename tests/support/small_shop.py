"""Synthetic shop dataset with three products and one crawl, small enough to list every expected row."""

from datetime import date

from tests.support.samples import (
    DAY,
    chart,
    listing,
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
    work_item,
)

_OPTIONS = options_html(("red", "900원"), ("blue", "1,100원~"), ("green", "sold out"))
_CHARTS = [chart("12.31", "1.2", "800", "?", "700"), chart("13.1", "1", "1")]

SMALL_SHOP = {
    "products": [
        product(1, "tea", brand="Acme", price=5),
        product(2, "tea"),
        product(3, "cup", url="shop/1"),
    ],
    "product_options": [(1, "red", None), (99, "of a deleted product", 1)],
    "price_history": [(1, date(2024, 12, 31), None)],
    "reviews": [review(7, "stored", user_id="kim", review_rate=5.0)],
    "sales_counters": [(3, DAY, "store/1", "", None, None)],
    "lexicon": [("good", 2, None), ("bad", -1, None)],
    "shop_pages": [
        page(1, "product", product_html("tea", "1,000", _OPTIONS), charts=_CHARTS),
        page(2, "product", product_html("pot", "2,000", _OPTIONS), url="shop/pot"),
        page(3, "product", '<div class="halt-note">'),
        page(
            4,
            "review",
            reviews_html(
                "tea", review_item("stored"), review_item("good"), "<li></li>"
            ),
        ),
        page(5, "review", reviews_html("pot", review_item("bad"))),
        page(6, "review", reviews_html("lid", review_item("bad"))),
        page(7, "offers", offers_html("store/1", "store/closed", "store/never")),
        page(8, "offers", offers_html("store/1"), url="shop/pot"),
    ],
    "store_pages": [
        store_page(1, "store/1", store_html(3, 30)),
        store_page(2, "store/closed", "<p>closed"),
    ],
    "work_list": [
        *[
            work_item(1),
            work_item(2, is_done=False),
            work_item(3, "toys"),
            work_item(4, is_done=True),
            work_item(5),
        ],
        work_item(1, product_set="checkout"),
    ],
    "listing_responses": [
        response(1, "", attempt=1),
        response(2, listing("a", {"id": "b", "store": {"grade": 3}}), attempt=2),
        response(3, listing("c"), page_no=2),
        response(4, listing("d"), ctg_id=2),
        response(5, listing("e"), ctg_id=3),
        response(6, listing("f"), ctg_id=4),
        response(7, None, ctg_id=5, status=None),
        response(8, listing(), product_set="checkout"),
    ],
}
