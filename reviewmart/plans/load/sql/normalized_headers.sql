-- uses: csv_headers
SELECT source, file_no, (generate_subscripts(column_names, 1) - 1)::INT AS position, unnest(column_names) AS column_name
FROM csv_headers
