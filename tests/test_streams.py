"""Tests for file-based streaming jobs: late data, duplicates, and batch replay after a mid-batch failure."""

from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from shelfspark.plans.stored_keys import name_index
from shelfspark.sources.inputs import read_table
from shelfspark.sources.warehouse import REJECT_SCHEMA, Warehouse
from shelfspark.streaming import memory
from shelfspark.streaming.feeds import StreamJob, read_stream
from shelfspark.streaming.listings import FETCH_HEALTH, hourly_health_table
from shelfspark.streaming.products import PRODUCT_UPSERT, applied_pages_index
from shelfspark.streaming.reviews import (
    REVIEW_INSERT,
    WEEKLY_SENTIMENT,
    unrepeated_items,
    weekly_sentiment,
)
from shelfspark.streaming.sales import (
    COUNTER_CHANGES,
    SALES_CAPTURE,
    captured_sales,
    current_counters,
)
from tests.support.plans import capture_plan_activity
from tests.support.samples import (
    NOON,
    listing,
    offers_html,
    page,
    product,
    product_html,
    response,
    review,
    review_item,
    reviews_html,
    store_html,
    store_page,
)
from tests.support.stops import stopping_at
from tests.support.tables import make_arrow_table, make_df, collect_tuples


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(memory, "MERGE_FAN_IN", 2)


@pytest.fixture
def warehouse(spark, small_shop):
    return Warehouse.imported(
        spark, small_shop, "products", "reviews", "lexicon", "work_list"
    )


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that writes rows to a new Parquet file for a table and returns the landing directory."""
    file_numbers = count()

    def add_file(table_name, *rows):
        (tmp_path / table_name).mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(table_name, rows),
                tmp_path / table_name / f"{next(file_numbers)}.parquet",
            )
        return str(tmp_path)

    return add_file


def crash_and_restart(landing_dir, job, warehouse, table):
    with stopping_at(table.path):
        job.follow(landing_dir, warehouse)
    job.follow(landing_dir, warehouse)


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (3, False)])
def test_replay_delivers_each_row_once_across_labelled_batches(
    spark, small_shop, tmp_path, files, is_copied
):
    read_table(spark, small_shop, "shop_pages").repartition(files).write.parquet(
        f"{tmp_path}/shop_pages.parquet"
    )
    batches = {}

    def record_batch(batch_df, _, label):
        batches[label] = collect_tuples(batch_df, "page_id")

    for _ in range(2):
        StreamJob("remember", record_batch, ["shop_pages"]).replay(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert len(batches) == 3
    assert not any("None" in label for label in batches)
    assert sorted(sum(batches.values(), [])) == [(page_id,) for page_id in range(1, 9)]
    assert (tmp_path / "out/replays").exists() == is_copied


def test_product_upsert_keeps_latest_page_and_stable_id_with_out_of_order_input(
    warehouse, arrive
):
    def make_product_page(page_id, price, minute):
        return page(page_id, "product", product_html("pot", price), minute)

    def read_stored_prices():
        return collect_tuples(
            warehouse.table("products").read().filter("name = 'pot'"), "prd_id", "price"
        )

    landing_dir = arrive(
        "shop_pages", make_product_page(1, "10", 5), page(2, "product", None)
    )
    crash_and_restart(
        landing_dir, PRODUCT_UPSERT, warehouse, warehouse.table("products")
    )
    ((prd_id, _),) = read_stored_prices()
    PRODUCT_UPSERT.follow(
        arrive("shop_pages", make_product_page(3, "20", 4)), warehouse
    )
    assert read_stored_prices() == [(prd_id, 10)]
    PRODUCT_UPSERT.follow(
        arrive("shop_pages", make_product_page(4, "30", 5)), warehouse
    )
    assert read_stored_prices() == [(prd_id, 30)]
    assert collect_tuples(
        warehouse.rejects("products").read(), "page_id", "reason"
    ) == [(2, "empty")]


def test_review_insert_drops_late_duplicates(warehouse, arrive):
    def make_review_page(page_id, minute, name, *texts):
        return page(
            page_id,
            "review",
            reviews_html(name, *[review_item(text) for text in texts]),
            minute,
        )

    REVIEW_INSERT.follow(
        arrive("shop_pages", make_review_page(1, 0, "tea", "stored", "new")), warehouse
    )
    landing_dir = arrive(
        "shop_pages",
        make_review_page(2, -500_000, "tea", "new", "late"),
        make_review_page(3, 0, "lid", "new"),
    )
    crash_and_restart(
        landing_dir, REVIEW_INSERT, warehouse, warehouse.rejects("reviews")
    )
    assert collect_tuples(warehouse.table("reviews").read(), "review_text") == [
        ("late",),
        ("new",),
        ("stored",),
    ]
    assert collect_tuples(warehouse.rejects("reviews").read(), "page_id", "reason") == [
        (3, "unknown_product")
    ]


def test_late_responses_update_hourly_alert(warehouse, arrive):
    blocked_response = response(1, '<div class="halt-title">')
    FETCH_HEALTH.follow(arrive("listing_responses", blocked_response), warehouse)
    assert collect_tuples(hourly_health_table(warehouse).read()) == [
        (NOON, "model", 1, 0, 0, 1, True)
    ]
    landing_dir = arrive("listing_responses", blocked_response, response(2, listing()))
    crash_and_restart(
        landing_dir, FETCH_HEALTH, warehouse, hourly_health_table(warehouse)
    )
    assert collect_tuples(hourly_health_table(warehouse).read()) == [
        (NOON, "model", 2, 1, 0, 1, False)
    ]


def test_weekly_sentiment_counts_each_review_once_by_review_date(warehouse, arrive):
    WEEKLY_SENTIMENT.follow(
        arrive("reviews", review(1, "good", user_id="a")), warehouse
    )
    late_crawl_fields = {"crawling_date": date(2025, 6, 1), "user_id": "a"}
    landing_dir = arrive(
        "reviews",
        review(2, "good", **late_crawl_fields),
        review(3, "bad", **late_crawl_fields),
    )
    crash_and_restart(
        landing_dir, WEEKLY_SENTIMENT, warehouse, weekly_sentiment(warehouse)
    )
    assert collect_tuples(weekly_sentiment(warehouse).read()) == [
        ("acme", date(2024, 12, 2), 1, 1, 0, 1)
    ]


def test_sales_capture_joins_pages_regardless_of_arrival_order(warehouse, arrive):
    def write_pages(offers, stores):
        arrive("shop_pages", *offers)
        return arrive("store_pages", *stores)

    before_midnight = 719
    offers = [
        page(i, "offers", offers_html(f"store/{i}"), before_midnight) for i in range(3)
    ]
    stores = [
        store_page(i, f"store/{i}", store_html(i, 9), before_midnight + 10)
        for i in range(3)
    ]
    SALES_CAPTURE.follow(write_pages(offers[:1], stores[1:2]), warehouse)
    assert collect_tuples(captured_sales(warehouse).read()) == []
    crash_and_restart(
        write_pages(offers[1:], stores[::2]),
        SALES_CAPTURE,
        warehouse,
        captured_sales(warehouse),
    )
    assert collect_tuples(captured_sales(warehouse).read(), "page_id", "fetch_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_late_reading_updates_previous_counter(warehouse, arrive):
    def write_readings(*readings):
        return arrive(
            "sales_counters",
            *[
                (1, date(2025, 1, day), "store", "", 0, counter)
                for day, counter in readings
            ],
        )

    def read_current_counters():
        return collect_tuples(
            current_counters(warehouse).read(),
            "counter",
            "previous_date",
            "units",
            "is_reset",
        )

    COUNTER_CHANGES.follow(write_readings((1, 10), (9, 50), (20, None)), warehouse)
    assert read_current_counters() == [(50, date(2025, 1, 1), 40, False)]
    crash_and_restart(
        write_readings((5, 70), (9, 60), (3, 0)),
        COUNTER_CHANGES,
        warehouse,
        current_counters(warehouse),
    )
    assert read_current_counters() == [(60, date(2025, 1, 5), None, True)]


def test_batch_with_late_row_prunes_intermediate_day_partitions(
    warehouse, arrive, as_if_large
):
    def make_response(resp_id, day):
        return response(resp_id, listing(), crawl_date=date(1970, 1, 1 + day))

    FETCH_HEALTH.follow(
        arrive("listing_responses", *[make_response(day, day) for day in range(5)]),
        warehouse,
    )
    landing_dir = arrive("listing_responses", make_response(0, 0), make_response(9, 4))
    scan_counts = capture_plan_activity(
        lambda: FETCH_HEALTH.follow(landing_dir, warehouse)
    ).scans
    # Compacting the two batches scans every day partition once, so only additional scans are lookups.
    lookup_paths = [
        path
        for path, count in scan_counts.items()
        if "counted_responses/00000001" in path and count > 1
    ]
    assert sorted(path.rpartition("/")[2] for path in lookup_paths) == [
        "period=0",
        "period=4",
    ]
    assert collect_tuples(hourly_health_table(warehouse).read(), "responses") == [(6,)]


def test_incremental_review_batch_scans_one_bucket_per_index_and_no_base_tables(
    warehouse, arrive, as_if_large
):
    def write_review_page(page_id):
        html = reviews_html("tea", review_item(f"text {page_id}"), "<li></li>")
        return arrive("shop_pages", page(page_id, "review", html))

    warehouse.table("products").append(
        make_df("products", [product(i) for i in range(100, 200)])
    )
    warehouse.table("reviews").append(
        make_df("reviews", [review(i) for i in range(100, 200)])
    )
    warehouse.rejects("reviews").append(
        make_df(REJECT_SCHEMA, [(i, "page") for i in range(100, 200)])
    )
    REVIEW_INSERT.follow(write_review_page(1), warehouse)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(memory, "MERGE_FAN_IN", 8)
        activity = capture_plan_activity(
            lambda: REVIEW_INSERT.follow(write_review_page(2), warehouse)
        )
    for table, index in [
        ("products", "name"),
        ("reviews", "identity"),
        ("rejects/reviews", "page_id-part"),
    ]:
        assert activity.scans_of(f"{warehouse.root}/{table}/00000001") == 0
        assert (
            len(activity.buckets_of(f"{warehouse.root}/{table}.by-{index}/00000001"))
            == 1
        )


def test_incremental_product_batch_scans_only_matching_name_buckets(
    warehouse, arrive, as_if_large, monkeypatch
):
    def write_product_pages(minute, *product_numbers):
        pages = [
            page(1000 * minute + i, "product", product_html(f"pot {i}"), minute)
            for i in product_numbers
        ]
        return arrive("shop_pages", *pages)

    monkeypatch.setattr(memory, "MERGE_FAN_IN", 8)
    PRODUCT_UPSERT.follow(write_product_pages(1, *range(60)), warehouse)
    for index in (name_index(warehouse), applied_pages_index(warehouse)):
        index.build()
    activity = capture_plan_activity(
        lambda: PRODUCT_UPSERT.follow(write_product_pages(2, 7), warehouse)
    )
    assert (
        len(activity.buckets_of("/products.by-name/"))
        == len(activity.buckets_of("/product_updates.by-name/"))
        == 1
    )
    assert (
        activity.scans_of(f"{warehouse.root}/products/")
        == activity.scans_of("/product_updates/00000001")
        == 0
    )
    assert warehouse.table("products").read().count() == 63


def test_incremental_counter_batch_scans_only_matching_series_bucket(
    warehouse, arrive, as_if_large
):
    def write_readings(day, *prd_ids):
        return arrive(
            "sales_counters",
            *[(prd_id, date(2025, 1, day), "store", "", 0, day) for prd_id in prd_ids],
        )

    COUNTER_CHANGES.follow(write_readings(1, *range(100)), warehouse)
    activity = capture_plan_activity(
        lambda: COUNTER_CHANGES.follow(write_readings(5, 7), warehouse)
    )
    assert len(activity.buckets_of("/current_counters/")) == 1
    assert collect_tuples(
        current_counters(warehouse).read().dropna(subset="units"), "prd_id", "units"
    ) == [(7, 4)]


def test_incremental_sentiment_batch_scans_one_bucket_and_uses_updated_brand(
    warehouse, arrive, as_if_large
):
    products = warehouse.table("products")
    products.append(
        make_df("products", [product(i, brand="Old") for i in range(100, 200)])
    )
    WEEKLY_SENTIMENT.follow(arrive("reviews", review(1, "good", prd_id=107)), warehouse)
    products.append(make_df("products", [product(107, brand="New")]))
    activity = capture_plan_activity(
        lambda: WEEKLY_SENTIMENT.follow(
            arrive("reviews", review(2, "bad", prd_id=107)), warehouse
        )
    )
    assert len(activity.buckets_of("/products.by-prd_id/")) == 1
    assert (
        activity.scans_of("/products/00000001")
        == activity.scans_of("/products/00000002")
        == 0
    )
    assert collect_tuples(
        weekly_sentiment(warehouse).read(), "brand_key", "score_sum"
    ) == [("new", -1), ("old", 2)]


def run_stateful_stream(warehouse, landing_dir, horizon):
    """Process all available review pages and return the counts of dropped duplicate rows and dropped late rows."""
    job = REVIEW_INSERT._replace(prepare=partial(unrepeated_items, horizon=horizon))
    query = job.start(
        [read_stream(warehouse.spark, f"{landing_dir}/shop_pages", "shop_pages")],
        warehouse,
    )
    query.awaitTermination()
    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    duplicate_count = sum(
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in state_operators
    )
    return duplicate_count, sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    )


def review_page(page_id, minute, name, *texts):
    return page(page_id, "review", reviews_html(name, *map(review_item, texts)), minute)


def test_review_insert_deduplicates_after_watermark_and_retries_unmatched_reviews(
    warehouse, arrive
):
    def process_pages(*pages):
        return run_stateful_stream(warehouse, arrive("shop_pages", *pages), "0 seconds")

    process_pages(review_page(1, 0, "tea", "once"), review_page(2, 0, "lid", "early"))
    warehouse.table("products").append(make_df("products", [product(50, "lid")]))
    assert process_pages(review_page(3, 1, "tea", "once")) == (0, 0)
    stored_reviews = collect_tuples(
        warehouse.table("reviews").read(), "prd_id", "review_text"
    )
    assert stored_reviews == [(1, "once"), (1, "stored"), (50, "early")]
