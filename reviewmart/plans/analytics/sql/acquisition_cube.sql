-- uses: clean_reviews, entries
SELECT language, steam_purchase, received_for_free, written_during_early_access AS early_access, count(*) AS reviews,
       avg(recommended::INT) AS recommended_share, avg(author_playtime_forever) AS avg_playtime
FROM clean_reviews JOIN entries USING (app_id)
GROUP BY CUBE (language, steam_purchase, received_for_free, written_during_early_access)
HAVING count(*) > 0
