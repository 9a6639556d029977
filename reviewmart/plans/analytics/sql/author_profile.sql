-- uses: clean_reviews
SELECT steam_id AS author_steamid, count(*) AS reviews, count(DISTINCT app_id) AS games,
       count(*) FILTER (recommended) AS recommended_reviews, sum(votes_helpful)::BIGINT AS votes_helpful,
       min(timestamp_created) AS first_review, max(timestamp_created) AS last_review,
       first(language ORDER BY in_language DESC, language) AS main_language,
       last(author_num_games_owned ORDER BY timestamp_created, row_no) AS games_owned
FROM (SELECT *, count(*) OVER (PARTITION BY steam_id, language) AS in_language FROM clean_reviews)
GROUP BY steam_id
