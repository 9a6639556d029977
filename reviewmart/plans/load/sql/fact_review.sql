-- uses: clean_reviews, dim_author, dim_game, dim_language, dim_date
SELECT r.row_no + 1 AS review_id, a.id AS author_id, g.id AS game_id, l.id AS language_id, d.id AS date_id,
       r.steam_id, r.votes_helpful, r.votes_funny, r.updated, r.recommended
FROM clean_reviews r
JOIN dim_author a ON a.steam_id = r.steam_id
JOIN dim_game g ON g.steam_id = r.app_id
JOIN dim_language l ON l.name = r.language
JOIN dim_date d ON d.date = r.timestamp_created
