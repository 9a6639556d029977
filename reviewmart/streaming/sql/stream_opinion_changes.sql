-- uses: complete_reviews, complete_feed
WITH versions AS (
    SELECT *, false AS delivered FROM complete_reviews
    UNION BY NAME
    SELECT *, true AS delivered FROM complete_feed
)
SELECT edit.row_no, author_steamid, app_id, edit.recommended, edit.timestamp_updated,
       earlier.timestamp_updated AS previous_updated
FROM versions edit JOIN versions earlier USING (author_steamid, app_id)
WHERE edit.delivered AND (NOT earlier.delivered OR earlier.row_no < edit.row_no)
QUALIFY row_number() OVER (
            PARTITION BY edit.row_no ORDER BY earlier.timestamp_updated DESC, earlier.delivered, earlier.row_no
        ) = 1
    AND edit.timestamp_updated > earlier.timestamp_updated
    AND edit.recommended <> earlier.recommended
