-- The newest capture of each kind and address.
SELECT kind, url, page_id, fetched_at, length(html)::INT AS html_chars, count(*) OVER address AS captures,
       min(fetched_at) OVER address AS first_fetched_at
FROM shop_pages
WINDOW address AS (PARTITION BY kind, url)
QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, page_id DESC) = 1
