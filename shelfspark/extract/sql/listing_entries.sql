-- uses: good_responses
SELECT resp_id, position::INT AS position, entry,
       entry ->> 'id' AS item_id, entry ->> 'title' AS title, entry ->> 'brand' AS brand,
       try_cast(regexp_extract(replace(trim(entry ->> 'lowPrice', E' \t\r\n'), ',', ''), '^[0-9]{1,18}$') AS BIGINT)
           AS low_price
FROM (SELECT resp_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM good_responses)
