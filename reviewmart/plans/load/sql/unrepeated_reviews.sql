-- uses: complete_reviews
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM complete_reviews GROUP BY ALL
