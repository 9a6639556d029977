-- uses: dashboard_extract
SELECT game_name AS name, year AS year_review, month(created)::INT AS month_review, count(*) AS total_reviews
FROM dashboard_extract
WHERE (game_name, year) = ('Quillmere Crew', 2020)
GROUP BY ALL
