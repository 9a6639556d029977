-- uses: unrepeated_catalog, unrepeated_reviews
SELECT rival.row_no, appid, entry.row_no AS entry_row_no,
       [name FOR name IN [
           if(rival.name <> entry.name, 'name', NULL),
           if(rival.developers <> entry.developers, 'developers', NULL),
           if(rival.categories <> entry.categories, 'categories', NULL),
           if(rival.genres <> entry.genres, 'genres', NULL),
           if(rival.price <> entry.price, 'price', NULL),
           if(rival.about_the_game <> entry.about_the_game, 'about_the_game', NULL)
       ] IF name IS NOT NULL] AS differing,
       (SELECT count(*) FROM unrepeated_reviews WHERE app_id = appid) AS reviews
FROM unrepeated_catalog rival
JOIN (SELECT * FROM unrepeated_catalog QUALIFY row_no = min(row_no) OVER (PARTITION BY appid)) entry USING (appid)
WHERE rival.row_no <> entry.row_no
