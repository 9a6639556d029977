-- uses: feed_as_export as game_reviews, sentiment_by_language
SELECT *
FROM (SELECT language, count(*) AS reviews FROM clean_feed GROUP BY language)
JOIN sentiment_by_language USING (language)
