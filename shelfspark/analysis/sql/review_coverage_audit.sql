-- uses: identified_reviews
SELECT prd_id, if(review_cnt > 0, review_cnt, NULL) AS shown, count(DISTINCT review_key) AS stored,
       if(shown < stored, 0, shown - stored) AS shortfall, stored / shown AS coverage,
       max(nullif(review_date, DATE '1900-01-01')) AS newest_review
FROM products LEFT JOIN identified_reviews USING (prd_id)
GROUP BY prd_id, review_cnt
