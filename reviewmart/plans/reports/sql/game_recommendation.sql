-- uses: dashboard_extract
SELECT game_name AS name, year,
       ((20000 * count(*) FILTER (recommended) + count(*)) // (2 * count(*))) / 100 AS recommendation_percentage,
       count(*) AS total_reviews
FROM dashboard_extract
WHERE (game_name, year) = ('Quillmere Crew', 2020)
GROUP BY game_name, year
