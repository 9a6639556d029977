-- uses: matched_reviews
SELECT source, raw_rows, raw_rows - complete_rows AS incomplete_rows, complete_rows - clean_rows AS repeated_rows,
       clean_rows, matched_rows
FROM (
    SELECT 'game_reviews' AS source,
           (SELECT count(*) FROM game_reviews) AS raw_rows,
           (SELECT count(*) FROM complete_reviews) AS complete_rows,
           (SELECT count(*) FROM unrepeated_reviews) AS clean_rows,
           (SELECT count(*) FROM matched_reviews) AS matched_rows
    UNION ALL
    SELECT 'game_catalog',
           (SELECT count(*) FROM game_catalog),
           (SELECT count(*) FROM complete_catalog),
           (SELECT count(*) FROM unrepeated_catalog),
           (SELECT count(DISTINCT app_id) FROM matched_reviews)
)
