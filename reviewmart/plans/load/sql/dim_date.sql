-- uses: clean_reviews
SELECT row_number() OVER (ORDER BY min(row_no)) AS id, timestamp_created AS date,
       year(timestamp_created)::INT AS year, month(timestamp_created)::INT AS month, day(timestamp_created)::INT AS day
FROM clean_reviews
GROUP BY timestamp_created
