-- uses: clean_reviews
SELECT row_no, updated FROM clean_reviews
