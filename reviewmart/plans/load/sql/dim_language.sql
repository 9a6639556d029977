-- uses: clean_reviews
SELECT row_number() OVER (ORDER BY min(row_no)) AS id, language AS name FROM clean_reviews GROUP BY language
