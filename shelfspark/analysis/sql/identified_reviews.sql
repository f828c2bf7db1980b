-- The reviews with what makes each the same review when it is stored again.
SELECT *,
       struct_pack(prd_id, writer := coalesce(user_id, ''), written := coalesce(review_date, DATE '1900-01-01'),
                   title := coalesce(review_title, ''), body := coalesce(review_text, '')) AS review_key
FROM reviews
