-- uses: clean_reviews
SELECT row_no, playtime_percentage_change FROM clean_reviews
