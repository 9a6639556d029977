-- uses: clean_reviews
SELECT row_no, percentage_played_after_review FROM clean_reviews
