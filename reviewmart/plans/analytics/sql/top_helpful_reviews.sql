-- uses: unrepeated_reviews
SELECT app_id, recommended,
       (row_number() OVER (PARTITION BY app_id, recommended ORDER BY votes_helpful DESC, row_no))::INT AS place,
       row_no, author_steamid, votes_helpful, review_text
FROM unrepeated_reviews
WHERE votes_helpful > 0
QUALIFY place <= 3
