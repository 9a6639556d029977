-- uses: clean_reviews
SELECT level, period, count(*) AS reviews, count(*) FILTER (recommended) AS recommended_reviews,
       count(DISTINCT steam_id) AS authors, count(DISTINCT app_id) AS games
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS level,
           unnest([strftime(timestamp_created, '%Y-%m-%d'), strftime(timestamp_created, '%Y-%m'),
                   strftime(timestamp_created, '%Y'), 'all']) AS period
    FROM clean_reviews
)
GROUP BY ALL
