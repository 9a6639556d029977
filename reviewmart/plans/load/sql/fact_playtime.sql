-- uses: clean_reviews, entries, dim_author, dim_game, dim_developer, dim_category, dim_genre, dim_acquisition
SELECT r.row_no + 1 AS author_playtime_id, a.id AS author_id, g.id AS game_id,
       d.id AS developer_id, c.id AS category_id, n.id AS genre_id, m.id AS method_of_acquisition_id,
       author_playtime_forever AS playtime_forever, author_playtime_last_two_weeks AS playtime_last_two_weeks,
       author_playtime_at_review AS playtime_at_review, author_last_played AS last_played,
       author_num_games_owned AS num_games_owned, author_num_reviews AS num_reviews,
       playtime_percentage_change, percentage_played_after_review
FROM clean_reviews r
JOIN entries e ON e.app_id = r.app_id
JOIN dim_author a ON a.steam_id = r.steam_id
JOIN dim_game g ON g.steam_id = r.app_id
JOIN dim_developer d ON d.name = split_part(e.developers, ';', 1)
JOIN dim_category c ON c.name = split_part(e.categories, ';', 1)
JOIN dim_genre n ON n.name = split_part(e.genres, ';', 1)
JOIN dim_acquisition m
  ON (m.steam_purchase, m.received_for_free, m.early_access)
   = (r.steam_purchase, r.received_for_free, r.written_during_early_access)
