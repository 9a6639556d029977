SELECT *,
       byte_offset = min(byte_offset) OVER (PARTITION BY source, file_no) AS is_header,
       [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (SELECT 'review_csv' AS source, * FROM review_csv UNION ALL SELECT 'catalog_csv', * FROM catalog_csv)
