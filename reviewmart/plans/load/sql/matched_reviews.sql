-- uses: unrepeated_reviews, clean_catalog
SELECT row_no, app_id, author_steamid FROM unrepeated_reviews WHERE app_id IN (SELECT appid FROM clean_catalog)
