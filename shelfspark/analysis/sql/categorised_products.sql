-- The products that have a top category.
SELECT * FROM products WHERE trim(ctg_1, E' \t\r\n') <> ''
