-- uses: browser_log_events
WITH starts AS (
    SELECT * FROM browser_log_events
    WHERE method = 'Network.requestWillBeSent' AND request_id IS NOT NULL AND logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, request_id ORDER BY logged_at, entry_id) = 1
), requests AS (
    SELECT s.url, e.method, epoch_ms(e.logged_at) - epoch_ms(s.logged_at) AS millis
    FROM starts s
    LEFT JOIN browser_log_events e
        ON e.page_id = s.page_id AND e.request_id = s.request_id AND e.logged_at >= s.logged_at
        AND e.method IN ('Network.responseReceived', 'Network.loadingFailed')
    QUALIFY row_number() OVER (PARTITION BY s.entry_id ORDER BY e.logged_at, e.entry_id) = 1
)
SELECT coalesce(nullif(lower(regexp_extract(url, '://([^/]*)', 1)), ''), 'unknown') AS host, count(*) AS requests,
       count(*) FILTER (method = 'Network.responseReceived') AS answered,
       count(*) FILTER (method = 'Network.loadingFailed') AS failed, count(*) FILTER (method IS NULL) AS unfinished,
       avg(millis) FILTER (method = 'Network.responseReceived') AS avg_ms
FROM requests
GROUP BY host
