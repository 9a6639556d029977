-- uses: clean_reviews
SELECT app_id, spoken.language,
       count(*) FILTER (r.language = spoken.language) AS reviews,
       count(*) FILTER (r.language <> spoken.language) AS other_reviews,
       avg(recommended::INT) FILTER (r.language = spoken.language) AS share,
       avg(recommended::INT) FILTER (r.language <> spoken.language) AS other_share,
       (share - other_share) / nullif(sqrt(var_pop(recommended::INT) * (1 / reviews + 1 / other_reviews)), 0) AS z_score
FROM (SELECT DISTINCT app_id, language FROM clean_reviews) spoken JOIN clean_reviews r USING (app_id)
GROUP BY app_id, spoken.language
HAVING reviews >= 10 AND other_reviews >= 10
