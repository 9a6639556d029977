SELECT row_no, received_at, app_id, author_steamid, language, timestamp_created, recommended
FROM (SELECT * FROM game_reviews UNION ALL BY NAME SELECT * FROM review_feed)
