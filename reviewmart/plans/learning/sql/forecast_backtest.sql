-- uses: clean_reviews, last_complete_month
WITH counts AS (
    SELECT app_id, year(timestamp_created) * 12 + month(timestamp_created) AS month_no, count(*) AS reviews
    FROM clean_reviews
    GROUP BY ALL
), series AS (
    SELECT app_id, month_no, coalesce(reviews, 0) AS reviews
    FROM (
        SELECT app_id, unnest(generate_series(min(month_no), (FROM last_complete_month))) AS month_no
        FROM counts
        GROUP BY app_id
    ) LEFT JOIN counts USING (app_id, month_no)
), levels AS (
    SELECT app_id, origin, retention, weighted_avg(reviews, pow(retention, origin - month_no)) AS level
    FROM (
        SELECT *, unnest([0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99])::DOUBLE AS retention
        FROM (SELECT *, (FROM last_complete_month) - unnest([3, 6, 9]) AS origin FROM series)
    )
    WHERE month_no <= origin
    GROUP BY app_id, origin, retention
)
SELECT retention, count(*) AS forecasts, avg(abs(level - reviews)) AS mean_absolute_error, avg(level - reviews) AS bias
FROM levels JOIN series USING (app_id)
WHERE month_no - origin BETWEEN 1 AND 3
GROUP BY retention
