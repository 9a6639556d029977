-- uses: clean_reviews
SELECT (1 + (10 * smaller) // game_reviews)::INT AS decile, count(*) AS reviews,
       avg(recommended::INT) AS recommended_share, avg(percentage_played_after_review) AS avg_played_after_review
FROM (
    SELECT *, rank() OVER (PARTITION BY app_id ORDER BY author_playtime_at_review) - 1 AS smaller,
           count(*) OVER (PARTITION BY app_id) AS game_reviews
    FROM clean_reviews
)
GROUP BY ALL
