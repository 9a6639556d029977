-- uses: dashboard_extract
SELECT year, game_name AS name, count(*) AS total_reviews
FROM dashboard_extract
GROUP BY year, game_name
QUALIFY total_reviews = max(total_reviews) OVER (PARTITION BY year)
