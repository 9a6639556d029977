-- uses: unrepeated_reviews, entries
SELECT app_id, if(EXISTS (SELECT 1 FROM game_catalog WHERE appid = app_id), 'incomplete', 'absent') AS reason,
       count(*) AS reviews, count(DISTINCT author_steamid) AS authors, min(row_no) AS first_row_no
FROM unrepeated_reviews ANTI JOIN entries USING (app_id)
GROUP BY app_id
