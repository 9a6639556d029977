-- uses: clean_reviews, entries, dim_game, complete_changes
WITH late AS (
    SELECT *
    FROM complete_changes
    WHERE appid NOT IN (SELECT app_id FROM entries)
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY row_no) = 1
)
SELECT r.row_no + 1 AS author_playtime_id, g.id AS game_id, late.name,
       split_part(developers, ';', 1) AS developer, split_part(categories, ';', 1) AS category,
       split_part(genres, ';', 1) AS genre, author_playtime_forever AS playtime_forever
FROM clean_reviews r JOIN late ON appid = app_id JOIN dim_game g ON g.steam_id = app_id
