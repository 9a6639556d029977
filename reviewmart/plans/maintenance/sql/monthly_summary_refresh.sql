-- uses: export_then_feed as game_reviews, clean_reviews
SELECT app_id, date_trunc('month', timestamp_created)::DATE AS month, count(*) AS reviews,
       count(*) FILTER (recommended) AS recommended_reviews,
       count(*) FILTER (row_no > 1::HUGEINT << 69) AS added_reviews,
       sum(votes_helpful)::BIGINT AS votes_helpful, avg(author_playtime_forever) AS avg_playtime
FROM clean_reviews
GROUP BY ALL
