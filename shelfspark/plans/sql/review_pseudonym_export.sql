-- The reviews with pseudonyms for the salt 'demo'.
SELECT review_id, prd_id, if(trim(user_id, E' \t\r\n') <> '', sha256('demo:' || user_id), NULL) AS user_key,
       review_date, review_rate, review_text
FROM reviews
