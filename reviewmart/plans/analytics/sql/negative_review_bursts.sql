-- uses: clean_reviews
WITH days AS (
    SELECT app_id, timestamp_created::DATE AS day, count(*) AS reviews, count(*) FILTER (NOT recommended) AS negative
    FROM clean_reviews
    GROUP BY ALL
), burst_days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY app_id ORDER BY day) IS DISTINCT FROM 1 AS starts
    FROM days d
    WHERE negative >= 5 AND 7 * negative >= (
        SELECT coalesce(sum(negative), 0) FROM days WHERE app_id = d.app_id AND day BETWEEN d.day - 28 AND d.day - 1
    )
)
SELECT app_id, min(day) AS first_day, max(day) AS last_day,
       sum(negative)::BIGINT AS negative_reviews, sum(reviews)::BIGINT AS reviews
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY app_id ORDER BY day) AS burst FROM burst_days)
GROUP BY app_id, burst
