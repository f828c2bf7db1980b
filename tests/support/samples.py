"""Factories for test input rows. All pages, names, users and text built with them are synthetic."""

import json
from datetime import date, datetime, timedelta

NOON = datetime(2025, 1, 2, 12)
DAY = NOON.date()


def product(prd_id: int, name: str | None = None, **values) -> dict:
    name = f"product {prd_id}" if name is None else name
    return {
        "prd_id": prd_id,
        "name": name,
        "url": f"shop/{prd_id}",
        "crawling_date": date(2024, 12, 1),
        **values,
    }


def review(review_id: int, text: str | None = "", **values) -> dict:
    defaults = {
        "prd_id": 1,
        "user_id": f"user{review_id}",
        "crawling_date": date(2024, 12, 18),
    }
    return {
        "review_id": review_id,
        "review_text": text,
        "review_date": date(2024, 12, 2),
        **defaults,
        **values,
    }


def work_item(ctg_id: int, category: str | None = "pets", **values) -> dict:
    parameters = {
        "ctg_fullname": f"full {ctg_id}",
        "ctg_param1": f"1{ctg_id}",
        "ctg_param2": f"7{ctg_id}",
    }
    return {
        "ctg_id": ctg_id,
        "product_set": "model",
        "ctg_name_eng": category,
        **parameters,
        **values,
    }


def listing(*entries, total=None) -> str:
    entries = [
        {"id": entry, "title": f"title {entry}"} if isinstance(entry, str) else entry
        for entry in entries
    ]
    return json.dumps(
        {
            "shoppingResult": {
                "total": len(entries) if total is None else total,
                "products": entries,
            }
        }
    )


def response(resp_id: int, body: str | None, **values) -> dict:
    defaults = {
        "ctg_id": 1,
        "product_set": "model",
        "crawl_date": DAY,
        "page_no": 1,
        "attempt": 1,
    }
    timestamps = {"started_at": NOON, "finished_at": NOON + timedelta(seconds=1)}
    return {
        "resp_id": resp_id,
        "status": 200,
        "body": body,
        **defaults,
        **timestamps,
        **values,
    }


def page(
    page_id: int, kind: str, html: str | None, minute: float = 0, **values
) -> dict:
    fetched_at = NOON + timedelta(minutes=minute)
    return {
        "page_id": page_id,
        "kind": kind,
        "url": "shop/1",
        "fetched_at": fetched_at,
        "html": html,
        **values,
    }


def product_html(
    name: str,
    price: str = "1,000",
    more: str = "",
    path: str = "a &gt; b &gt; c &gt; d",
) -> str:
    summary = f'<div class="summary wide"><h2>{name}</h2></div>'
    return f'<div class="crumbs">{path}</div>{summary}<em class="low-price">{price}</em>{more}'


def fact(label: str, value: str) -> str:
    return f'<span class="fact">{label} <em>{value}</em></span>'


def options_html(*options: tuple[str, str]) -> str:
    template = (
        '<li><span class="opt-name">{}</span><span class="opt-price">{}</span></li>'
    )
    return f'<div class="choices"><ul>{"".join(template.format(*option) for option in options)}</ul></div>'


def chart(label_1: str | None, label_2: str | None, *tooltips: str | None) -> dict:
    return {
        "span": "1m",
        "label_1": label_1,
        "label_2": label_2,
        "tooltips": list(tooltips),
    }


def review_item(
    text: str,
    user: str = "kim",
    day: str = "24.12.02.",
    stars: str = "5",
    more: str = "",
) -> str:
    info = "".join(
        f'<span class="info">{value}</span>' for value in ("mall", user, day)
    )
    body = f'<em class="headline"></em><p class="story">{text}</p>'
    return f'<li><span class="stars"><i>평점</i>{stars}</span>{info}{body}{more}</li>'


def reviews_html(name: str, *items: str, more: str = "") -> str:
    return f'<div class="product-bar"><strong>{name}</strong></div><ul class="review-list">{"".join(items)}</ul>{more}'


def offers_html(*urls: str, options: tuple[str, ...] = ()) -> str:
    cells = "".join(
        f'<td class="seller-cell_x"><a class="seller-link_x" href="{url}">store</a></td>'
        for url in urls
    )
    choices = "".join(f"<li>{option}</li>" for option in options)
    return f'<div class="summary"></div><div class="choices">{choices}</div><table class="sellers_x">{cells}</table>'


def store_state(recent_sales, cumulative_sales) -> str:
    counters = {
        "recentSaleCount": recent_sales,
        "cumulationSaleCount": cumulative_sales,
    }
    return "window.__STOREFRONT_DATA__=" + json.dumps(
        {"product": {"A": {"saleAmount": counters}}}
    )


def store_html(recent_sales, cumulative_sales) -> str:
    return f"<script></script><script>{store_state(recent_sales, cumulative_sales)}</script>"


def store_page(fetch_id: int, url: str, html: str | None, minute: float = 0) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": NOON + timedelta(minutes=minute),
        "html": html,
    }


def log_entry(
    entry_id: int, method: str, millis: int | None, page_id: int = 1, **params
) -> dict:
    message = json.dumps({"message": {"method": f"Network.{method}", "params": params}})
    entry = json.dumps({"level": "INFO", "timestamp": millis, "message": message})
    return {"entry_id": entry_id, "page_id": page_id, "entry": entry}
