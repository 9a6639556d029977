-- uses: fact_review, fact_playtime
SELECT review_id, r.author_id, r.game_id, language_id, date_id,
       developer_id, category_id, genre_id, method_of_acquisition_id, percentage_played_after_review
FROM fact_review r LEFT JOIN fact_playtime ON author_playtime_id = review_id
