-- uses: clean_feed, game_states
SELECT row_no, app_id, coalesce(name, 'Unknown') AS name, genres, changed_at
FROM clean_feed
LEFT JOIN game_states
       ON appid = app_id AND (changed_at IS NULL OR changed_at <= make_timestamp(timestamp_created * 1000000))
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC NULLS LAST) = 1
