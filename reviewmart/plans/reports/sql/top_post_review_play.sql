-- uses: clean_reviews, entries, dim_game
SELECT g.id, g.name AS game_name,
       round(avg(percentage_played_after_review)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
           AS avg_percentage_played_after_review,
       ((20000 * count(*) FILTER (recommended) + count(*)) // (2 * count(*))) / 100 AS recommendation_percentage
FROM clean_reviews JOIN dim_game g ON g.steam_id = app_id
WHERE app_id IN (SELECT app_id FROM entries)
GROUP BY g.id, g.name
ORDER BY avg_percentage_played_after_review DESC, g.id
LIMIT 10
