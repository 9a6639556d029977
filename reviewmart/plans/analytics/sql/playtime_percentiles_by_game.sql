-- uses: clean_reviews
SELECT app_id, count(*) AS reviews,
       quantile_cont(author_playtime_forever, 0.25) AS p25, quantile_cont(author_playtime_forever, 0.5) AS p50,
       quantile_cont(author_playtime_forever, 0.75) AS p75, quantile_cont(author_playtime_forever, 0.95) AS p95
FROM clean_reviews
GROUP BY app_id
