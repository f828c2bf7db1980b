-- The products that have a brand, with that brand trimmed and lower-cased.
SELECT *, lower(trim(brand, E' \t\r\n')) AS brand_key
FROM products
WHERE brand_key <> ''
