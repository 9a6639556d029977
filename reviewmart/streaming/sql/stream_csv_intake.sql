-- uses: csv_header_check, ingest_reviews_csv, review_origins
WITH loaded AS (SELECT * FROM ingest_reviews_csv WHERE COLUMNS(*) IS NOT NULL)
SELECT file_no, usable, data_records, data_records - count(typed.row_no) AS refused,
       count(typed.row_no) - count(loaded.row_no) AS incomplete, count(loaded.row_no) AS loaded,
       max(loaded.timestamp_created) AS last_created
FROM csv_header_check
LEFT JOIN review_origins USING (file_no)
LEFT JOIN ingest_reviews_csv typed USING (row_no)
LEFT JOIN loaded USING (row_no)
WHERE source = 'review_csv'
GROUP BY file_no, usable, data_records
