"""Pure-Python reference implementations of the HTML-parsing queries, used to validate the Spark results."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

from tests.support.soup import parse_html

NULL_DATE_SENTINEL = date(1900, 1, 1)
REVIEW_KEY = ("prd_id", "user_id", "review_date", "review_title", "review_text")
READING_KEY = ("prd_id", "crawling_date", "url", "option_name")
COUNTER_COLUMNS = ("sales_3days", "sales_6months")


def pick(row, *columns):
    return {column: row[column] for column in columns}


def omit(row, *columns):
    return {column: value for column, value in row.items() if column not in columns}


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def trim(text):
    return (text or "").strip(" \t\r\n")


def parse_amount(text):
    digits = trim(text).replace(",", "")
    return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None


def stars(text):
    number = trim((text or "").replace("평점", ""))
    return float(number) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", number) else None


def date_or_none(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def words(text):
    return [
        "".join(chars).lower()
        for is_word, chars in groupby(text or "", str.isalpha)
        if is_word
    ]


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def get_json_value(text, *path):
    value = json.loads(text) if is_json(text) else None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_integer(value):
    return type(value) is int and -(2**63) <= value < 2**63


def is_blocked(root):
    return bool(root.one("div.halt-title") or root.one("div.halt-note"))


def pages(tables, kind=None):
    """Return (page row, parsed HTML root) pairs ordered by fetch time."""
    rows = sorted(
        tables["shop_pages"], key=lambda row: (row["fetched_at"], row["page_id"])
    )
    return [
        (row, parse_html(row["html"])) for row in rows if kind in (None, row["kind"])
    ]


def capture_times(tables):
    return {row["page_id"]: row["fetched_at"] for row in tables["shop_pages"]}


def get_min_product_ids(products, column="name"):
    return {
        key: min(row["prd_id"] for row in rows)
        for (key,), rows in group_rows(products, column).items()
    }


def page_elements(tables):
    for row, root in pages(tables):
        fields = {
            "heading": root.all("div.summary h2"),
            "review_tab": [
                link
                for link in root.all("a")
                if link.attributes.get("data-tab") == "reviews"
            ],
            "seller": root.all("a^seller-link_"),
            "price": [
                node
                for node in root.all("*")
                if "price" in node.attributes.get("class", "")
            ],
            "info": root.all("ul.review-list span.info"),
        }
        for field, nodes in fields.items():
            for match_no, node in enumerate(nodes, start=1):
                extracted = {
                    "element_text": node.text,
                    "href": node.attributes.get("href"),
                }
                yield {
                    "page_id": row["page_id"],
                    "field": field,
                    "match_no": match_no,
                    **extracted,
                }


def get_product_reject_reason(root):
    if (root.text_of("div.crumbs") or "").count(">") < 3:
        return "short_path"
    if not root.text_of("div.summary h2"):
        return "no_name"
    return "no_price" if parse_amount(root.text_of("em.low-price")) is None else None


def product_page_records(tables):
    for row, root in pages(tables, "product"):
        if get_product_reject_reason(root):
            continue
        facts = {}
        for fact in root.all("span.fact"):
            labels = [
                label
                for label in ("등록일", "제조사", "브랜드", "찜하기")
                if label in fact.text
            ]
            if labels and fact.one("em") and fact.text != "브랜드 카탈로그":
                facts[labels[0]] = fact.text_of("em")
        month_match = re.fullmatch(r"([0-9]{4})\.([0-9]{2})\.", facts.get("등록일", ""))
        tabs = [
            link
            for link in root.all("a")
            if link.attributes.get("data-tab") == "reviews"
        ]
        yield {
            **pick(row, "page_id", "url"),
            "name": root.text_of("div.summary h2"),
            "crawling_date": row["fetched_at"].date(),
            "registration_date": month_match and date_or_none(*month_match.groups(), 1),
            "company": facts.get("제조사", ""),
            "brand": facts.get("브랜드", ""),
            "heart": parse_amount(facts.get("찜하기")) or 0,
            "rate": stars(root.text_of("div.grade")) or 0.0,
            "review_cnt": tabs and parse_amount(tabs[0].text_of("em")) or 0,
            "price": parse_amount(root.text_of("em.low-price")),
            **{
                f"ctg_{level}": trim(category)
                for level, category in zip(
                    "1234", root.text_of("div.crumbs").split(">")
                )
            },
            "has_review_tab": bool(tabs),
        }


def product_change_history(tables):
    fetch_times = capture_times(tables)
    for (name,), records in group_rows(product_page_records(tables), "name").items():
        states = groupby(records, lambda row: pick(row, "price", "brand", "company"))
        versions = [(state, list(captures)) for state, captures in states]
        start_times = [
            fetch_times[captures[0]["page_id"]] for _, captures in versions
        ] + [None]
        for version_no, (state, captures) in enumerate(versions, start=1):
            period = {
                "valid_from": start_times[version_no - 1],
                "valid_to": start_times[version_no],
            }
            yield {
                "name": name,
                "version_no": version_no,
                **state,
                **period,
                "captures": len(captures),
            }


def review_page_rows(tables):
    for row, root in pages(tables, "review"):
        name = root.text_of("div.product-bar strong")
        for item_no, item in enumerate(root.all("ul.review-list li"), start=1):
            if name and item.one("em.headline") and item.one("p.story"):
                info = [span.text for span in item.all("span.info")] + [""] * 4
                date_match = re.fullmatch(
                    r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})\.", f"20{info[2]}"
                )
                yield {
                    "page_id": row["page_id"],
                    "item_no": item_no,
                    "name": name,
                    "user_id": info[1],
                    "review_date": date_match
                    and date_or_none(*date_match.groups())
                    or NULL_DATE_SENTINEL,
                    "review_option": info[3],
                    "review_title": re.sub("['\"]", "", item.text_of("em.headline")),
                    "review_text": re.sub("['\"]", "", item.text_of("p.story")),
                    "review_rate": stars(item.text_of("span.stars")),
                    "has_image": bool(item.one("div.photo")),
                }


def seller_links(tables):
    for row, root in pages(tables, "offers"):
        items = root.all("div.choices li")
        names = {
            no: trim(item.text.split("\n")[0])
            for no, item in enumerate(items[len(items) // 2 :], start=1)
        }
        option_name = {None: "", **names}.get(row["option_no"])
        table = root.one("table^sellers_")
        if option_name is None or not table or not root.one("div.summary"):
            continue
        for cell_no, cell in enumerate(table.all("td^seller-cell_"), start=1):
            link = cell.one("a^seller-link_")
            if link and "href" in link.attributes and not link.one("img"):
                urls = {"product_url": row["url"], "store_url": link.attributes["href"]}
                yield {
                    "page_id": row["page_id"],
                    "cell_no": cell_no,
                    "option_name": option_name,
                    **urls,
                }


def store_page_counters(tables):
    for row in sorted(
        tables["store_pages"], key=lambda row: (row["fetched_at"], row["fetch_id"])
    ):
        scripts = [
            script.attributes.get("content", "")
            for script in parse_html(row["html"]).all("script")
        ] + ["", ""]
        state = scripts[1].removeprefix("window.__STOREFRONT_DATA__=")
        counter_keys = ("recentSaleCount", "cumulationSaleCount")
        counters = [
            get_json_value(state, "product", "A", "saleAmount", key)
            for key in counter_keys
        ]
        errors = {
            "empty": not trim(row["html"]),
            "no_state": state == scripts[1],
            "bad_json": not is_json(state),
            "no_counters": not all(map(is_integer, counters)),
        }
        verdict = next(filter(errors.get, errors), "ok")
        values = dict(
            zip(COUNTER_COLUMNS, counters if verdict == "ok" else (None, None))
        )
        yield {
            **pick(row, "fetch_id", "url"),
            "crawling_date": row["fetched_at"].date(),
            "verdict": verdict,
            **values,
        }


def _category_pages(tables):
    for row, root in pages(tables, "category"):
        links = [
            card.attribute_of("a.card-title", "href") for card in root.all("li.card")
        ]
        current_page = parse_amount(
            (root.text_of("div.pager span.now") or "").replace("현재 페이지", "")
        )
        yield row, root, [link for link in links if link is not None], current_page


def category_page_summary(tables):
    for row, root, links, current_page in _category_pages(tables):
        tabs = [
            no
            for no, tab in enumerate(root.all("ul.sets li"), start=1)
            if "가격비교" in tab.text
        ]
        yield {
            "page_id": row["page_id"],
            "cards": len(root.all("li.card")),
            "linked_cards": len(links),
            "current_page": current_page,
            "max_page": root.one("div.pager a")
            and parse_amount(root.all("div.pager a")[-1].text),
            "compare_tab": min(tabs, default=None),
            "in_bound": current_page is not None and current_page < 22,
        }


def detail_fetch_frontier(tables):
    observations_by_url = defaultdict(list)
    fetch_times = capture_times(tables)
    for row, _, links, current_page in _category_pages(tables):
        for link in links if current_page is not None and current_page < 22 else ():
            observations_by_url[link].append((current_page, row["fetched_at"]))
    last_captured = {
        record["url"]: fetch_times[record["page_id"]]
        for record in product_page_records(tables)
    }
    stored_ids = get_min_product_ids(tables["products"], "url")
    for url, observations in observations_by_url.items():
        last_seen = max(fetched_at for _, fetched_at in observations)
        yield {
            "url": url,
            "sightings": len(observations),
            "best_page": min(observations)[0],
            "last_seen": last_seen,
            "stored_id": stored_ids.get(url),
            "last_captured": last_captured.get(url),
            "needs_fetch": url not in last_captured or last_captured[url] < last_seen,
        }


def review_fetch_frontier(tables):
    pages_by_crawl = defaultdict(dict)
    for row, root in pages(tables, "review"):
        link = root.attribute_of("div.pager a.now", "data-go") or ""
        offset = link.find(",") + 3
        if "," in link and re.fullmatch("[0-9]{1,9}", link[offset:]):
            pages_by_crawl[row["url"], row["fetched_at"].date()][int(link[offset:])] = (
                link[:offset],
                root,
            )
    for (url, day), seen in pages_by_crawl.items():
        prefix, root = seen[max(seen)]
        next_attr = f"{prefix}{max(seen) + 1}"
        has_next = any(
            link.attributes.get("data-go") == next_attr
            for link in root.all("div.pager a")
        )
        pagination = {
            "pages_seen": len(seen),
            "last_page": max(seen),
            "next_attr": next_attr,
            "has_next": has_next,
        }
        yield {"url": url, "crawling_date": day, **pagination}


def page_rejects(tables):
    ids_by_name = get_min_product_ids(tables["products"])
    ids_by_url = get_min_product_ids(tables["products"], "url")
    for row, root in pages(tables):
        name = root.text_of("div.product-bar strong")
        errors_by_kind = {
            "product": {
                get_product_reject_reason(root): get_product_reject_reason(root)
            },
            "review": {"no_name": not name, "unknown_product": name not in ids_by_name},
            "offers": {
                "no_summary": not root.one("div.summary"),
                "unknown_product": row["url"] not in ids_by_url,
                "no_sellers": not root.one("table^sellers_"),
            },
            "category": {"no_cards": not root.one("li.card")},
        }
        errors = {"empty": not trim(row["html"]), "blocked": is_blocked(root)}
        errors |= errors_by_kind.get(row["kind"], {"unknown_kind": True})
        yield {
            **pick(row, "page_id", "kind"),
            "reason": next(filter(errors.get, errors), "ok"),
        }


def _classify_responses(tables):
    gateway_error_titles = (
        "504 Gateway Timeout",
        "ERROR: The requested URL could not be retrieved",
    )
    for row in {row["resp_id"]: row for row in tables["listing_responses"]}.values():
        body = trim(row["body"])
        root = parse_html(body if body.startswith("<") else "")
        total, entries = (
            get_json_value(body, "shoppingResult", key) for key in ("total", "products")
        )
        cases = {
            "failed": row["status"] is None,
            "empty": not body,
            "ok": row["status"] == 200
            and is_integer(total)
            and total >= 0
            and isinstance(entries, list),
            "gateway": root.text_of("title") in gateway_error_titles,
            "blocked": is_blocked(root) and row["status"] is not None,
            "bad_status": row["status"] != 200,
            "not_json": not is_json(body),
        }
        yield row, cases, (total, len(entries)) if cases["ok"] else (None, None)


def classify_responses(tables):
    for row, cases, (total, entries) in _classify_responses(tables):
        verdict = next(filter(cases.get, cases), "no_result")
        yield {
            "resp_id": row["resp_id"],
            "verdict": verdict,
            "total": total,
            "entries": entries,
        }


def stream_fetch_health(tables):
    hourly_counts = defaultdict(Counter)
    for row, cases, _ in _classify_responses(tables):
        counts = hourly_counts[
            row["started_at"].replace(minute=0, second=0, microsecond=0),
            row["product_set"],
        ]
        counts.update(
            responses=1,
            good=int(cases["ok"]),
            failed=int(cases["failed"]),
            blocked=int(cases["blocked"]),
        )
    for (hour, product_set), counts in hourly_counts.items():
        is_alert = counts["good"] < counts["responses"] / 2
        yield {
            "hour_start": hour,
            "product_set": product_set,
            **counts,
            "is_alert": is_alert,
        }


def upserted_products(tables):
    """Yield the expected products after the upsert. Inserted rows have no ID because any unused ID is valid."""
    records = {
        row["name"]: omit(row, "page_id", "has_review_tab")
        for row in product_page_records(tables)
    }
    ids = get_min_product_ids(tables["products"])
    for row in tables["products"]:
        record = records.get(row["name"]) if ids[row["name"]] == row["prd_id"] else None
        yield {
            "stored_id": row["prd_id"],
            "action": "updated" if record else "kept",
            **(record or omit(row, "prd_id")),
        }
    yield from (
        {"stored_id": None, "action": "inserted", **row}
        for name, row in records.items()
        if name not in ids
    )


def _get_new_rows(tables, table, column, sightings):
    ids = get_min_product_ids(tables["products"])
    existing = group_rows(tables[table], "prd_id", column)
    new_rows = {}
    for name, values in sightings:
        if (ids.get(name), values[column]) not in existing:
            new_rows.setdefault(
                (name, values[column]),
                {"name": name, "stored_id": ids.get(name), **values},
            )
    return new_rows.values()


def product_option_load(tables):
    observations = []
    for _, root in pages(tables, "product"):
        for item in (
            () if get_product_reject_reason(root) else root.all("div.choices li")
        ):
            name, (price, currency, _) = item.text_of("span.opt-name"), (
                item.text_of("span.opt-price") or ""
            ).partition("원")
            if name and currency and parse_amount(price) is not None:
                observations.append(
                    (
                        root.text_of("div.summary h2"),
                        {"option_name": name, "option_price": parse_amount(price)},
                    )
                )
    return _get_new_rows(tables, "product_options", "option_name", observations)


def _parse_chart_points(chart, fetched_at):
    first, second = (
        re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})", chart[key] or "")
        for key in ("label_1", "label_2")
    )
    second = first if chart["label_2"] == "1" else second
    if not (first and second):
        return
    first, second = (tuple(map(int, label.groups())) for label in (first, second))
    year = fetched_at.year - (first > (fetched_at.month, fetched_at.day))
    start = date_or_none(year, *first)
    end = date_or_none(year + (second < first), *second)
    for index, tooltip in enumerate(chart["tooltips"] or ()):
        if start and end and parse_amount(tooltip) is not None:
            yield parse_amount(tooltip), start + timedelta(
                days=index * (end - start).days // 2
            )


def price_history_load(tables):
    observations = []
    for row, root in pages(tables, "product"):
        charts = (
            () if get_product_reject_reason(root) else filter(None, row["charts"] or ())
        )
        for price, day in sorted(
            point
            for chart in charts
            for point in _parse_chart_points(chart, row["fetched_at"])
        ):
            observations.append(
                (
                    root.text_of("div.summary h2"),
                    {"price_date": day, "lowest_price": price},
                )
            )
    return _get_new_rows(tables, "price_history", "price_date", observations)


def chart_price_conflicts(tables):
    existing = group_rows(tables["price_history"], "prd_id", "price_date")
    ids = get_min_product_ids(tables["products"])
    observations = []
    for row, root in pages(tables, "product"):
        charts = (
            () if get_product_reject_reason(root) else filter(None, row["charts"] or ())
        )
        points = sorted(
            (
                point
                for chart in charts
                for point in _parse_chart_points(chart, row["fetched_at"])
            ),
            reverse=True,
        )
        min_price_by_day = {day: price for price, day in points}
        observations += [
            (ids.get(root.text_of("div.summary h2")), *point)
            for point in min_price_by_day.items()
        ]
    for prd_id, day, chart_price in set(observations):
        rows = existing[prd_id, day]
        stored_price = min(
            (row["lowest_price"] for row in rows if (row["lowest_price"] or 0) > 0),
            default=None,
        )
        if rows and stored_price != chart_price:
            yield {
                **pick(rows[0], "prd_id", "price_date"),
                "stored_price": stored_price,
                "chart_price": chart_price,
                "pages": observations.count((prd_id, day, chart_price)),
                "conflict": "differs" if stored_price else "no_stored_price",
            }


def identity(row):
    return tuple(
        row[column] or (NULL_DATE_SENTINEL if column == "review_date" else "")
        for column in REVIEW_KEY
    )


def review_sightings(tables, products):
    ids = get_min_product_ids(products)
    fetch_times = capture_times(tables)
    for row in review_page_rows(tables):
        if row["name"] in ids:
            metadata = {
                "prd_id": ids[row["name"]],
                "crawling_date": fetch_times[row["page_id"]].date(),
            }
            yield {**metadata, **omit(row, "page_id", "item_no", "name")}


def get_new_reviews(tables, products):
    seen_keys = set(map(identity, tables["reviews"]))
    for row in review_sightings(tables, products):
        if identity(row) not in seen_keys:
            seen_keys.add(identity(row))
            yield row


def review_load(tables):
    yield from (
        {**omit(row, "review_id"), "is_new": False} for row in tables["reviews"]
    )
    yield from (
        {**row, "is_new": True} for row in get_new_reviews(tables, tables["products"])
    )


def crawled_brand_sentiment(tables):
    weights = {row["word"]: row["weight"] or 0 for row in tables["lexicon"]}
    brands = {row["prd_id"]: trim(row["brand"]).lower() for row in tables["products"]}
    new_reviews = [
        {**row, "brand": brands[row["prd_id"]]}
        for row in get_new_reviews(tables, tables["products"])
    ]
    for (brand,), rows in group_rows(
        [row for row in new_reviews if row["brand"]], "brand"
    ).items():
        scores = [
            sum(weights.get(word, 0) for word in words(row["review_text"]))
            for row in rows
        ]
        positive = sum(score > 0 for score in scores)
        negative = sum(score < 0 for score in scores)
        ratings = [
            row["review_rate"] for row in rows if 1 <= (row["review_rate"] or 0) <= 5
        ]
        yield {
            "brand_key": brand,
            "new_reviews": len(rows),
            "positive": positive,
            "negative": negative,
            "neutral": scores.count(0),
            "net_sentiment": (positive - negative) / len(rows),
            "avg_rate": sum(ratings) / len(ratings) if ratings else None,
        }


def _valid_store_pages(tables):
    return [row for row in store_page_counters(tables) if row["verdict"] == "ok"]


def get_new_readings(tables, products):
    valid_pages = group_rows(_valid_store_pages(tables), "url", "crawling_date")
    fetch_times = capture_times(tables)
    seen_keys = set(group_rows(tables["sales_counters"], *READING_KEY))
    products_by_url = group_rows(products, "url")
    for link in seller_links(tables):
        day = fetch_times[link["page_id"]].date()
        for product in products_by_url[link["product_url"],]:
            key = (product["prd_id"], day, link["store_url"], link["option_name"])
            if key not in seen_keys and valid_pages[link["store_url"], day]:
                seen_keys.add(key)
                yield {
                    **dict(zip(READING_KEY, key)),
                    **pick(valid_pages[link["store_url"], day][0], *COUNTER_COLUMNS),
                }


def sales_counter_load(tables):
    yield from ({**row, "is_new": False} for row in tables["sales_counters"])
    yield from (
        {**row, "is_new": True} for row in get_new_readings(tables, tables["products"])
    )


def sales_counter_resume(tables):
    readings = group_rows(sales_counter_load(tables), "prd_id")
    for index, prd_id in enumerate(sorted(row["prd_id"] for row in tables["products"])):
        flags = [row["is_new"] for row in readings[prd_id,]]
        yield {
            "prd_id": prd_id,
            "run_no": 1 if index < 400 else 2,
            "added": sum(flags),
            "total": len(flags),
        }


def stream_sales_capture(tables):
    valid_pages = group_rows(_valid_store_pages(tables), "url")
    fetch_times = capture_times(tables)
    read_times = {row["fetch_id"]: row["fetched_at"] for row in tables["store_pages"]}
    for link, *_ in group_rows(seller_links(tables), "page_id", "store_url").values():
        for reading in valid_pages[link["store_url"],]:
            read_at = read_times[reading["fetch_id"]]
            if (
                timedelta(0)
                <= read_at - fetch_times[link["page_id"]]
                <= timedelta(minutes=10)
            ):
                yield {
                    **omit(link, "cell_no"),
                    **pick(reading, "fetch_id", *COUNTER_COLUMNS),
                    "read_at": read_at,
                }


def crawl_refresh_run(tables):
    # Use the name as a placeholder ID for newly inserted products.
    products = [
        {**row, "prd_id": row["stored_id"] or row["name"]}
        for row in upserted_products(tables)
    ]
    inserted = {
        "products": [row["name"] for row in products if row["action"] == "inserted"],
        "product_options": [row["name"] for row in product_option_load(tables)],
        "price_history": [row["name"] for row in price_history_load(tables)],
        "reviews": [row["prd_id"] for row in get_new_reviews(tables, products)],
        "sales_counters": [row["prd_id"] for row in get_new_readings(tables, products)],
    }
    affected = {
        **inserted,
        "products": [row["name"] for row in products if row["action"] != "kept"],
    }
    for name, rows in inserted.items():
        counts = {
            "rows_before": len(tables[name]),
            "rows_added": len(rows),
            "rows_after": len(tables[name]) + len(rows),
        }
        yield {
            "table_name": name,
            **counts,
            "products_touched": len(set(affected[name])),
        }
