-- uses: complete_feed
SELECT min(row_no) AS row_no, arg_min(received_at, row_no) AS received_at, * EXCLUDE (row_no, received_at)
FROM complete_feed
GROUP BY ALL
