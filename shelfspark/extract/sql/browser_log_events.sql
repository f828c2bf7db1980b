-- The log's entries, once each, with both layers of JSON unwrapped.
SELECT entry_id, page_id, wrapper ->> 'level' AS level, epoch_ms((wrapper ->> 'timestamp')::BIGINT) AS logged_at,
       event ->> 'method' AS method, event ->> '$.params.requestId' AS request_id,
       coalesce(event ->> '$.params.request.url', event ->> '$.params.response.url') AS url,
       (event ->> '$.params.response.status')::INT AS status
FROM (
    SELECT *, if(json_valid(wrapper ->> 'message'), wrapper ->> 'message', NULL) -> 'message' AS event
    FROM (SELECT DISTINCT entry_id, page_id, if(json_valid(entry), entry, NULL) AS wrapper FROM browser_log)
)
