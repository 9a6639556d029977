-- uses: csv_expected_fields, csv_split_records
SELECT source, file_no, [translate(lower(field), '. ', '__') FOR field IN fields] AS column_names, expected,
       list_sort(column_names) = list_sort(expected) AS usable
FROM csv_split_records
JOIN (SELECT source, list(column_name) AS expected FROM csv_expected_fields GROUP BY source) USING (source)
WHERE is_header
