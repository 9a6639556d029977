-- uses: complete_catalog
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM complete_catalog GROUP BY ALL
