-- uses: complete_reviews, complete_feed
SELECT row_number() OVER (ORDER BY min((delivered, row_no))) AS id, author_steamid AS steam_id,
       bool_and(delivered) AS is_new
FROM (
    SELECT false AS delivered, row_no, author_steamid FROM complete_reviews
    UNION ALL
    SELECT true, row_no, author_steamid FROM complete_feed
)
GROUP BY author_steamid
