-- uses: clean_reviews
WITH dated AS (
    SELECT steam_id, timestamp_created,
           date_trunc('month', min(timestamp_created) OVER (PARTITION BY steam_id))::DATE AS cohort
    FROM clean_reviews
)
SELECT cohort, date_diff('month', cohort, timestamp_created)::INT AS months_since,
       count(DISTINCT steam_id) AS active_authors, cohort_authors, active_authors / cohort_authors AS retention
FROM dated JOIN (SELECT cohort, count(DISTINCT steam_id) AS cohort_authors FROM dated GROUP BY cohort) USING (cohort)
GROUP BY cohort, months_since, cohort_authors
