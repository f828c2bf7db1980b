-- uses: good_responses, page_answers
SELECT ctg_id, product_set, crawl_date, page_no, count(*) AS tries, answer.resp_id, answer.attempt,
       CASE WHEN answer.resp_id IS NOT NULL THEN 'answered'
            WHEN bool_or(r.resp_id IN (SELECT resp_id FROM good_responses)) THEN 'too_late'
            ELSE 'given_up' END AS outcome,
       count(*) FILTER (r.attempt > answer.attempt) AS spare_tries
FROM (SELECT DISTINCT * FROM listing_responses) r
LEFT JOIN page_answers answer USING (ctg_id, product_set, crawl_date, page_no)
GROUP BY ctg_id, product_set, crawl_date, page_no, answer.resp_id, answer.attempt
