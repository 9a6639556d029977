-- uses: clean_reviews, entries, dim_game
SELECT g.id AS id_game, g.name AS game_name,
       count(*) FILTER (r.steam_purchase AND NOT r.received_for_free) AS steam_purchase_reviews,
       count(*) FILTER (r.received_for_free AND NOT r.steam_purchase) AS received_free_reviews
FROM clean_reviews r
JOIN clean_reviews partner USING (app_id)
JOIN dim_game g ON g.steam_id = app_id
WHERE app_id IN (SELECT app_id FROM entries)
GROUP BY ALL
