-- The reviews whose date is known, with its week.
SELECT *, date_trunc('week', review_date)::DATE AS week_start
FROM reviews
WHERE review_date <> DATE '1900-01-01'
