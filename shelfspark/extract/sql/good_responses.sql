-- The responses, once each, with status 200 and a JSON body that has a total and a product list.
SELECT * EXCLUDE (body, result), (result ->> 'total')::BIGINT AS total, result -> '$.products[*]' AS entries
FROM (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) -> 'shoppingResult' AS result
    FROM listing_responses
    WHERE status = 200
)
WHERE json_type(result, 'total') IN ('BIGINT', 'UBIGINT') AND try_cast(result ->> 'total' AS BIGINT) >= 0
  AND json_type(result, 'products') = 'ARRAY'
