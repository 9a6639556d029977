-- uses: csv_headers
SELECT source, file_no, column_names,
       list_sort([name FOR name IN expected IF NOT list_contains(column_names, name)]) AS missing,
       list_sort(list_distinct([name FOR name IN column_names IF NOT list_contains(expected, name)])) AS unexpected,
       list_sort(list_distinct(
           [name FOR name IN column_names IF len([other FOR other IN column_names IF other = name]) > 1]
       )) AS repeated,
       usable, data_records
FROM csv_headers
JOIN (SELECT source, file_no, count(*) - 1 AS data_records FROM csv_split_records GROUP BY ALL) USING (source, file_no)
