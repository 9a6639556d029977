-- uses: feed_as_export as game_reviews, joined_fact_keys
SELECT review_id, author_id, game_id, language_id, date_id, name AS game_name, developer_id, method_of_acquisition_id
FROM joined_fact_keys JOIN dim_game ON id = game_id
