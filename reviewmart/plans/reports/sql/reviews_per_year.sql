-- uses: clean_reviews
SELECT year(timestamp_created)::INT AS year_review, count(*) AS total_reviews FROM clean_reviews GROUP BY ALL
