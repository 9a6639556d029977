-- uses: clean_reviews
WITH dated AS (
    SELECT app_id, date_trunc('month', timestamp_created)::DATE AS written, recommended::INT AS liked FROM clean_reviews
), months AS (
    SELECT app_id, unnest(generate_series(min(written), max(written), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY app_id
)
SELECT app_id, month, count(*) FILTER (written = month) AS reviews, count(*) AS reviews_to_date,
       avg(liked) AS share_to_date, avg(liked) FILTER (written >= month - INTERVAL 2 MONTH) AS recent_share
FROM months JOIN dated USING (app_id)
WHERE written <= month
GROUP BY app_id, month
