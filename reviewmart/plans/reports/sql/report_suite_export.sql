-- uses: playtime_by_genre, playtime_by_category, playtime_by_developer, sentiment_by_language, vote_summary
-- uses: reviews_by_acquisition, top_post_review_play, reviews_per_year, top_game_per_year
-- uses: game_monthly_reviews, game_recommendation
SELECT 'q01_playtime_by_genre' AS report, count(*) AS row_count FROM playtime_by_genre
UNION ALL SELECT 'q02_playtime_by_category', count(*) FROM playtime_by_category
UNION ALL SELECT 'q03_playtime_by_developer', count(*) FROM playtime_by_developer
UNION ALL SELECT 'q04_sentiment_by_language', count(*) FROM sentiment_by_language
UNION ALL SELECT 'q05_vote_summary', count(*) FROM vote_summary
UNION ALL SELECT 'q06_reviews_by_acquisition', count(*) FROM reviews_by_acquisition
UNION ALL SELECT 'q07_top_post_review_play', count(*) FROM top_post_review_play
UNION ALL SELECT 'q08_reviews_per_year', count(*) FROM reviews_per_year
UNION ALL SELECT 'q09_top_game_per_year', count(*) FROM top_game_per_year
UNION ALL SELECT 'q10_game_monthly_reviews', count(*) FROM game_monthly_reviews
UNION ALL SELECT 'q11_game_recommendation', count(*) FROM game_recommendation
