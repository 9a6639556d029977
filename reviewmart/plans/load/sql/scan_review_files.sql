-- uses: ingest_reviews_csv
SELECT * FROM ingest_reviews_csv
