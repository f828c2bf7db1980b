-- uses: day_prices
SELECT d.prd_id, d.price_date, d.price, min(earlier.price) AS prior_low, count(*) AS prior_days,
       (prior_low - d.price) / prior_low AS drop_share
FROM day_prices d
JOIN day_prices earlier ON earlier.prd_id = d.prd_id AND d.price_date - earlier.price_date BETWEEN 1 AND 28
GROUP BY d.prd_id, d.price_date, d.price
HAVING d.price::HUGEINT * 10 <= prior_low::HUGEINT * 9
