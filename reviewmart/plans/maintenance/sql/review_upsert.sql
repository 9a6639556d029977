-- uses: complete_reviews, complete_feed
SELECT author_steamid, app_id, row_no, timestamp_updated, recommended, votes_helpful, author_playtime_forever,
       CASE WHEN NOT delivered THEN 'kept'
            WHEN bool_and(delivered) OVER (PARTITION BY author_steamid, app_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS delivered FROM complete_reviews
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM complete_feed
)
QUALIFY row_number() OVER (PARTITION BY author_steamid, app_id ORDER BY timestamp_updated DESC, delivered, row_no) = 1
