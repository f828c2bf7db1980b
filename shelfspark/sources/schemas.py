"""Schema definitions for the raw crawl data and the warehouse tables."""

SCHEMAS = {
    "menu_nodes": "node_id bigint, parent_id bigint, label string, url string, visit_no int",
    "work_list": (
        "ctg_id bigint, product_set string, is_done boolean, ctg_name_eng string, ctg_fullname string, "
        "ctg_param1 string, ctg_param2 string"
    ),
    "listing_responses": (
        "resp_id bigint, ctg_id bigint, product_set string, crawl_date date, page_no int, attempt int, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status int, body string"
    ),
    "shop_pages": (
        "page_id bigint, kind string, url string, fetched_at timestamp_ntz, option_no int, html string, "
        "charts array<struct<span: string, label_1: string, label_2: string, tooltips: array<string>>>"
    ),
    "store_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "browser_log": "entry_id bigint, page_id bigint, entry string",
    "products": (
        "prd_id bigint, name string, url string, crawling_date date, registration_date date, company string, "
        "brand string, heart bigint, rate double, review_cnt bigint, price bigint, "
        "ctg_1 string, ctg_2 string, ctg_3 string, ctg_4 string"
    ),
    "product_options": "prd_id bigint, option_name string, option_price bigint",
    "price_history": "prd_id bigint, price_date date, lowest_price bigint",
    "sales_counters": (
        "prd_id bigint, crawling_date date, url string, option_name string, "
        "sales_3days bigint, sales_6months bigint"
    ),
    "reviews": (
        "review_id bigint, prd_id bigint, user_id string, crawling_date date, review_date date, "
        "review_option string, review_title string, review_text string, review_rate double, has_image boolean"
    ),
    "lexicon": "word string, weight int, aspect string",
}

# Tables populated by the load jobs. Each has a `prd_id` column.
STORED_TABLES = (
    "products",
    "product_options",
    "price_history",
    "reviews",
    "sales_counters",
)

CATEGORY_PATH = ["ctg_1", "ctg_2", "ctg_3", "ctg_4"]

# Upsert keys: in these tables, a later row replaces the existing row with the same key.
TABLE_KEYS = {"products": ["prd_id"]}
