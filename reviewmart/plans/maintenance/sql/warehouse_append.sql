-- uses: export_then_feed as game_reviews, joined_fact_keys
SELECT (review_id - (1::HUGEINT << 70))::BIGINT AS review_id, * EXCLUDE (review_id, percentage_played_after_review)
FROM joined_fact_keys k
WHERE k.review_id > 1::HUGEINT << 69
