-- uses: clean_feed
WITH paused AS (
    SELECT *,
           timestamp_created - lag(timestamp_created) OVER (PARTITION BY author_steamid ORDER BY timestamp_created)
               AS pause
    FROM clean_feed
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY author_steamid ORDER BY timestamp_created) AS sitting
    FROM paused
)
SELECT author_steamid, make_timestamp(min(timestamp_created) * 1000000) AS session_start,
       make_timestamp(max(timestamp_created) * 1000000) AS session_end,
       count(*) AS reviews, count(*) FILTER (NOT recommended) AS negative_reviews
FROM numbered
GROUP BY author_steamid, sitting
