-- uses: clean_reviews, entries
SELECT app_id, coalesce(e.name, 'Unknown') AS name, count(*) AS reviews, count(DISTINCT steam_id) AS authors,
       avg(recommended::INT) AS recommended_share, avg(updated::INT) AS edited_share,
       if(e.name IS NULL, NULL, count(*) FILTER (steam_purchase AND NOT received_for_free)) AS purchased_reviews,
       if(e.name IS NULL, NULL, count(*) FILTER (received_for_free AND NOT steam_purchase)) AS free_reviews,
       if(e.name IS NULL, NULL, avg(author_playtime_forever)) AS avg_playtime,
       if(e.name IS NULL, NULL, avg(percentage_played_after_review)) AS avg_played_after_review
FROM clean_reviews LEFT JOIN entries e USING (app_id)
GROUP BY app_id, e.name
