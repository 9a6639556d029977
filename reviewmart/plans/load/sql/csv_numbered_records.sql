-- uses: csv_headers
SELECT *, row_number() OVER (PARTITION BY source ORDER BY file_no, byte_offset) - 1 AS row_no
FROM csv_split_records JOIN csv_headers USING (source, file_no)
WHERE usable AND NOT is_header
