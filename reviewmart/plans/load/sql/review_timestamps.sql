-- uses: clean_reviews
SELECT row_no, timestamp_created, author_last_played FROM clean_reviews
