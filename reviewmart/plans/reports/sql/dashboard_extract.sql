-- uses: clean_reviews, entries
SELECT row_no + 1 AS review_id, timestamp_created AS created, year(timestamp_created)::INT AS year, app_id,
       coalesce(name, 'Unknown') AS game_name, steam_id AS author_steamid,
       language, recommended, votes_helpful, votes_funny,
       string_split(developers, ';')[1] AS developer,
       string_split(categories, ';')[1] AS category,
       string_split(genres, ';')[1] AS genre,
       if(name IS NULL, NULL, r.steam_purchase) AS steam_purchase,
       if(name IS NULL, NULL, r.received_for_free) AS received_for_free,
       if(name IS NULL, NULL, written_during_early_access) AS early_access,
       if(name IS NULL, NULL, author_playtime_forever) AS playtime_forever
FROM clean_reviews r LEFT JOIN entries USING (app_id)
