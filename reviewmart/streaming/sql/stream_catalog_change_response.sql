-- uses: clean_feed, complete_changes
SELECT c.row_no, appid, changed_at, count(r.row_no) AS reviews, count(*) FILTER (NOT recommended) AS negative_reviews
FROM complete_changes c
LEFT JOIN clean_feed r
       ON app_id = appid
      AND make_timestamp(timestamp_created * 1000000) >= changed_at
      AND make_timestamp(timestamp_created * 1000000) < changed_at + INTERVAL 7 DAY
GROUP BY ALL
