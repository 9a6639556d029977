-- uses: clean_reviews
SELECT row_number() OVER (ORDER BY min(row_no)) AS id, steam_id FROM clean_reviews GROUP BY steam_id
